"""Tables stored by month, so that a late export rewrites only the months it touches.

Every delivery writes one version folder with the months that it touches. The
newest complete version of a month is the current one. Earlier versions stay
for their owner to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import month_of, year_of
from reelstats.sources.folders import children, exists

MONTH = ("rating_year", "month_number")


def with_month(rows: DataFrame, time: str = "rating_ts") -> DataFrame:
    return rows.withColumns({"rating_year": year_of(time), "month_number": month_of(time)})


def versions(spark: SparkSession, folder: str) -> list[int]:
    """All version numbers in ``folder``, those of stopped writes included."""
    return sorted(int(p.rsplit("v=", 1)[1]) for p in children(spark, folder) if "/v=" in p)


def write_months(rows: DataFrame, folder: str, time: str = "rating_ts") -> None:
    """Store ``rows`` as the newest version of all months that their column ``time`` falls into.

    Rebalancing gives a month few files of even size, and a busy month several.
    """
    spark = rows.sparkSession
    version = max(versions(spark, folder), default=-1) + 1
    with_month(rows, time).hint("rebalance", *MONTH).write.partitionBy(*MONTH).parquet(f"{folder}/v={version}")


def month_paths(spark: SparkSession, folder: str) -> dict[tuple[int, int], str]:
    """Where the current version of each month lies."""
    found = {}
    for version in versions(spark, folder):
        complete = exists(spark, f"{folder}/v={version}/_SUCCESS")
        for year in children(spark, f"{folder}/v={version}") if complete else []:
            if "rating_year=" in year:
                found |= {(int(year.rsplit("=", 1)[1]), int(p.rsplit("=", 1)[1])): p for p in children(spark, year)}
    return found


def read_months(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The current rows of all months."""
    paths = month_paths(spark, folder).values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def backfill(ratings: DataFrame, arrived: DataFrame, folder: str) -> None:
    """Rewrite the months that ``arrived`` touches with all their rows in ``ratings``.

    ``ratings`` holds the arrived rows too. The months are built from it and not
    from what is stored, so a repeated backfill leaves the same rows.
    """
    touched = with_month(arrived).select(*MONTH).distinct()
    write_months(with_month(ratings).join(F.broadcast(touched), list(MONTH), "left_semi").drop(*MONTH), folder)
