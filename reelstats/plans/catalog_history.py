"""Every version of each catalog entry, so that past reports can be repeated with the catalog of their day.

Each delivery is the complete catalog of its day. It stores the versions that it
ends and those that hold from it on; the versions ended by earlier deliveries
stay where they are. So a delivery writes about one catalog, however long the
history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.batches import commit, committed

ENTRY = ("movie_id", "title", "genres", "release_year")
VERSIONS = "movie_id int, title string, genres string, release_year int, valid_from date, valid_to date"


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of all entries, with the first day of each and the day from which on it held no longer."""
    paths = list(committed(spark, folder).values())
    if not paths:
        return spark.createDataFrame([], VERSIONS)
    read = spark.read.schema(VERSIONS).parquet
    return read(*paths).filter("valid_to IS NOT NULL").union(read(paths[-1]).filter("valid_to IS NULL"))


def catalog_on(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The catalog as it was on ``day``."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return read_history(spark, folder).filter(held).select(*ENTRY)


def apply_delivery(catalog: DataFrame, day: dt.date, folder: str) -> None:
    """Add the complete catalog of ``day`` to the history in ``folder``.

    ``catalog`` has one row per ``movie_id``. An entry goes on if title, genres and
    year are the same, NULLs included; else its version ends and a new one begins.
    An entry that comes back later gets a new version. Applying the latest
    delivery again changes nothing; an earlier day is an error.
    """
    spark = catalog.sparkSession
    known, number = committed(spark, folder), day.toordinal()
    if number in known:
        return
    if known and max(known) > number:
        raise ValueError(f"{day} comes after later deliveries")
    before = (spark.read.schema(VERSIONS).parquet(known[max(known)]).filter("valid_to IS NULL") if known
              else spark.createDataFrame([], VERSIONS))
    both = before.select(*ENTRY, "valid_from", F.lit(False).alias("now")).union(
        catalog.select(*ENTRY, F.lit(None).cast("date"), F.lit(True)))
    versions = both.groupBy(*ENTRY).agg(F.min("valid_from").alias("since"), F.max("now").alias("now"))
    commit(versions.select(*ENTRY, F.coalesce("since", F.lit(day)).alias("valid_from"),
                           F.when(~F.col("now"), F.lit(day)).alias("valid_to")), folder, number)
