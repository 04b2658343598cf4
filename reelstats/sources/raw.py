"""The three raw inputs: a movie catalog and two rating exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

MOVIES = "movies"
HISTORY = "user_rating_history"
ADDITIONAL = "ratings_for_additional_users"
RAW_TABLES = (MOVIES, HISTORY, ADDITIONAL)
RATING_TABLES = (HISTORY, ADDITIONAL)

# The declared layouts of the two rating exports, as streams read them.
RATING_SCHEMAS = {
    HISTORY: StructType([StructField("userId", LongType()), StructField("movieId", LongType()),
                         StructField("rating", DoubleType()), StructField("tstamp", StringType())]),
    ADDITIONAL: StructType([StructField("userId", StringType()), StructField("movieId", LongType()),
                            StructField("rating", StringType()), StructField("tstamp", StringType())]),
}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(raw_path(data_dir, name))


def read_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
