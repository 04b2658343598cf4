"""Stored results of micro-batches: each batch is committed once, and nothing is overwritten.

Batch ``n`` lies in ``batch=n/try=m``. A write that was stopped leaves a try
without Spark's success mark, which no reader sees; the batch's next run writes
the next try. A batch that is already committed is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.folders import OWN, children, exists


def numbered(spark: SparkSession, folder: str, label: str) -> dict[int, str]:
    """The folders ``<label>=<number>`` below ``folder``, in order of their numbers."""
    found = {int(p.rsplit("=", 1)[1]): p for p in children(spark, folder) if p.rsplit("/", 1)[1].startswith(f"{label}=")}
    return dict(sorted(found.items()))


def newest_try(spark: SparkSession, folder: str, batch: int) -> str | None:
    """Where a batch lies, if it is committed."""
    complete = [p for p in numbered(spark, f"{folder}/batch={batch}", "try").values() if exists(spark, f"{p}/_SUCCESS")]
    return complete[-1] if complete else None


def committed(spark: SparkSession, folder: str) -> dict[int, str]:
    """Where each committed batch lies, in order of the batches."""
    found = {batch: newest_try(spark, folder, batch) for batch in numbered(spark, folder, "batch")}
    return {batch: path for batch, path in found.items() if path}


def commit(df: DataFrame, folder: str, batch: int, *partition_by: str) -> str | None:
    """Store the rows of one batch, unless that has been done; returns the folder written."""
    spark, path = df.sparkSession, f"{folder}/batch={batch}"
    tries = numbered(spark, path, "try")
    if any(exists(spark, f"{p}/_SUCCESS") for p in tries.values()):
        return None
    written = f"{path}/try={max(tries, default=-1) + 1}"
    df.write.partitionBy(*partition_by).parquet(written)
    return written


def commit_whole(df: DataFrame, folder: str, batch: int) -> None:
    """Store a batch that replaces all earlier ones.

    The one before stays for those who are reading it; still earlier ones are
    removed if this process wrote them.
    """
    if written := commit(df, folder, batch):
        OWN.discard(df.sparkSession, folder, keep_newest=True)
        OWN.add(folder, written)


def read_newest(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the last committed batch."""
    return spark.read.parquet(list(committed(spark, folder).values())[-1])


def read_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all committed batches together."""
    return spark.read.parquet(*committed(spark, folder).values())
