"""Jobs for the data-quality checks and their report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs.models import model
from reelstats.operators import quality


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for the 20 declared not-null columns."""
    return _checked(spark, data_dir, quality.null_counts)


def _checked(spark: SparkSession, data_dir: str, check: Callable[..., DataFrame]) -> DataFrame:
    """The few rows of a check over all relations, without the typed copy of the ratings that it ran on."""
    m = model(spark, data_dir).materialize(spark)
    result = check(m.relations(), shared=m.shared_null_sources())
    rows = result.collect()
    m.discard_staged(spark)
    return spark.createDataFrame(rows, result.schema)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids listed more than once in the cleaned catalog."""
    return quality.unique(model(spark, data_dir).stg_movies, "movie_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rating values off the half-step scale, with frequencies."""
    return quality.accepted_values(model(spark, data_dir).int_ratings_unified, "rating",
                                   quality.HALF_STEP_SCALE)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified ratings whose movie id is missing from the catalog."""
    m = model(spark, data_dir)
    return quality.relationships(m.int_ratings_unified, "movie_id", m.stg_movies, "movie_id")


def quality_report(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """All 23 declared checks with failures and status.

    With ``fail_on_error``, a failed check of error severity raises ``QualityGateError``.
    """
    report = _checked(spark, data_dir, quality.run_checks)
    if fail_on_error:
        quality.gate(report.collect())
    return report
