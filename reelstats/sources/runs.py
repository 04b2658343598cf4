"""Tables kept as runs: a batch writes only its own rows, and readers merge what they read.

Every batch adds one run. After every eighth batch the last eight runs are
merged into one, after every 64th the last eight of those, and so on. So a table
of ``n`` batches is read from at most seven runs for each power of eight in
``n``, and a row is written again once for each. Runs are found by their
numbers: adding one looks at a few folders, however many batches came before.
Merged runs stay for those who are reading them, and for their owner to expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.batches import commit, newest_try, numbered

FAN = 8


def run_paths(spark: SparkSession, folder: str, end: int) -> list[str]:
    """The fewest runs that hold the batches before ``end``, oldest first."""
    paths, at = [], 0
    while at < end:
        level = 0
        while at % FAN ** (level + 1) == 0 and at + FAN ** (level + 1) <= end:
            level += 1
        # A merge that was stopped is made up for by the runs that it was to merge.
        while not (path := newest_try(spark, f"{folder}/level={level}", at + FAN ** level - 1)):
            if level == 0:
                raise FileNotFoundError(f"batch {at} of {folder} is missing; its rows would be lost")
            level -= 1
        paths.append(path)
        at += FAN ** level
    return paths


def read_runs(spark: SparkSession, folder: str, schema: str, end: int | None = None) -> DataFrame:
    """The rows of all runs, or of the batches before ``end``, not yet merged."""
    if end is None:
        end = max(numbered(spark, f"{folder}/level=0", "batch"), default=-1) + 1
        if end and not newest_try(spark, f"{folder}/level=0", end - 1):
            end -= 1  # being written
    paths = run_paths(spark, folder, end)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_run(rows: DataFrame, folder: str, batch: int, schema: str, merge: Callable[[DataFrame], DataFrame],
            *keys: str) -> None:
    """Store the rows of one batch, sorted by ``keys``, and merge runs where that is due.

    ``merge`` reduces rows with the same keys to one, whatever their order. A
    batch that is stored already is not written again.
    """
    spark = rows.sparkSession
    commit(rows.sortWithinPartitions(*keys), f"{folder}/level=0", batch)
    level = 1
    while (batch + 1) % FAN ** level == 0:
        size = FAN ** (level - 1)
        parts = [newest_try(spark, f"{folder}/level={level - 1}", batch - size * n) for n in range(FAN)]
        commit(merge(spark.read.schema(schema).parquet(*parts)).sortWithinPartitions(*keys), f"{folder}/level={level}", batch)
        level += 1
