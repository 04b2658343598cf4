"""Jobs for the ten relations of the ratings model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.model import RatingModel
from reelstats.session import configure


def model(spark: SparkSession, data_dir: str) -> RatingModel:
    configure(spark)
    return RatingModel.from_dir(spark, data_dir)


def stg_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog, one row per raw record."""
    return model(spark, data_dir).stg_movies


def stg_user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed main-cohort ratings, one row per raw record."""
    return model(spark, data_dir).stg_user_rating_history


def stg_ratings_for_additional_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed additional-cohort ratings, one row per raw record."""
    return model(spark, data_dir).stg_ratings_for_additional_users


def int_ratings_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of both cohorts with a source tag; repeats kept."""
    return model(spark, data_dir).int_ratings_unified


def int_movie_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie count, mean, deviation, first and last time; orphans kept."""
    return model(spark, data_dir).int_movie_kpi


def movie_kpi_catalog_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie KPIs without orphan ratings."""
    m = model(spark, data_dir)
    from reelstats.plans.marts import movie_kpis
    return movie_kpis(m.int_ratings_unified, m.stg_movies, keep_orphans=False,
                      moments=m.movie_moments)


def mart_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best movies with at least 20 ratings."""
    return model(spark, data_dir).mart_top_movies


def mart_popularity_vs_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """All movies with at least 50 ratings, by rounded mean then count."""
    return model(spark, data_dir).mart_popularity_vs_quality


def mart_ratings_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per calendar month."""
    return model(spark, data_dir).mart_ratings_heatmap


def mart_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and deviation per genre token."""
    return model(spark, data_dir).mart_genre_performance


def mart_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity, most active first."""
    return model(spark, data_dir).mart_user_activity


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog row and genre token."""
    return model(spark, data_dir).movie_genre_bridge
