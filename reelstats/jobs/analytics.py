"""Jobs for the analyses built on the ratings model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs.models import model
from reelstats.plans import analytics as A
from reelstats.sources.raw import ADDITIONAL, HISTORY
from reelstats.session import new_workdir, stored


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best catalogued movies with at least 20 ratings in each genre."""
    return A.top_movies_per_genre(model(spark, data_dir).int_movie_kpi)


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count and mean per genre and month."""
    m = model(spark, data_dir)
    return A.genre_monthly_trend(m.int_ratings_unified, m.stg_movies)


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: ratings, mean and share."""
    m = model(spark, data_dir)
    return A.user_genre_affinity(m.int_ratings_unified, m.stg_movies)


def genre_affinity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: the user's genre share over the genre's overall share."""
    m = model(spark, data_dir)
    return A.genre_affinity_lift(m.int_ratings_unified, m.stg_movies)


def release_decade_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume and mean by the rated movie's release decade."""
    return A.release_decade_performance(model(spark, data_dir).int_movie_kpi)


def movie_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and rating year: count and mean."""
    return A.movie_yearly_trend(model(spark, data_dir).int_ratings_unified)


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, ratings and distinct movies per month."""
    return A.monthly_active_users(model(spark, data_dir).int_ratings_unified)


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and movies per month (HyperLogLog++, 1% rsd)."""
    return A.monthly_active_users(model(spark, data_dir).int_ratings_unified, approximate=True)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first rating and their later activity."""
    return A.user_cohort_retention(model(spark, data_dir).int_ratings_unified)


def rating_hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by weekday and hour of day."""
    return A.rating_hour_weekday_heatmap(model(spark, data_dir).int_ratings_unified)


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie and rating value."""
    return A.movie_rating_histogram(model(spark, data_dir).int_ratings_unified)


def movie_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and quartiles per movie."""
    return A.movie_rating_quantiles(model(spark, data_dir).int_ratings_unified)


def approx_genre_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles per genre from a value histogram."""
    m = model(spark, data_dir)
    return A.genre_rating_quantiles(m.int_ratings_unified, m.stg_movies)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows listing both genres, per genre pair."""
    return A.genre_cooccurrence(model(spark, data_dir).stg_movies)


def genre_token_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre token with its catalog rows and distinct ids."""
    return A.genre_token_catalog(model(spark, data_dir).stg_movies)


def popularity_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of count and rounded mean over popular movies."""
    return A.popularity_correlation(model(spark, data_dir).mart_popularity_vs_quality)


def genre_popularity_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same correlation within each genre."""
    return A.genre_popularity_correlation(model(spark, data_dir).mart_popularity_vs_quality)


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts as a year-by-month grid."""
    return A.seasonality_matrix(model(spark, data_dir).mart_ratings_heatmap)


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by number of ratings, in buckets of five."""
    return A.engagement_distribution(model(spark, data_dir).mart_user_activity)


def invalid_rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rating rows that unification drops, with the reason.

    Stores them next to the unified ratings and returns the stored rows.
    """
    m, folder = model(spark, data_dir), new_workdir(spark, "unification")
    m.int_ratings_unified.write.parquet(f"{folder}/ratings")
    m.quarantine.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def orphan_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog."""
    m = model(spark, data_dir)
    return A.orphan_movie_ids(m.int_ratings_unified, m.stg_movies)


def title_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles without exactly one closing year."""
    return A.title_year_anomalies(model(spark, data_dir).raw_movies)


def catalog_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids listed more than once."""
    return A.catalog_id_conflicts(model(spark, data_dir).raw_movies)


def exact_duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rating rows that occur more than once."""
    return A.exact_duplicate_ratings(model(spark, data_dir).int_ratings_unified)


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie pairs rated at several times."""
    return A.rerated_pairs(model(spark, data_dir).int_ratings_unified)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating per user and movie, as a stored table."""
    return stored(A.latest_rating_per_pair(model(spark, data_dir).int_ratings_unified), "current-ratings")


def cohort_overlap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present in both rating cohorts."""
    return A.cohort_overlap_users(model(spark, data_dir).int_ratings_unified)


def unparsed_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw time texts that do not parse, by shape."""
    m = model(spark, data_dir)
    return A.unparsed_timestamps({HISTORY: m.raw_history, ADDITIONAL: m.raw_additional})


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values per cohort and year with their share."""
    return A.rating_value_distribution(model(spark, data_dir).int_ratings_unified)


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, offset of their ratings from each movie's mean."""
    return A.user_rating_bias(model(spark, data_dir).int_ratings_unified)


def rolling_movie_mean_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating, the movie's trailing 90-day count and mean."""
    return A.rolling_movie_mean(model(spark, data_dir).int_ratings_unified, days=90)


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-rated movies, at most 100, each above a thousandth of all ratings."""
    return A.heavy_hitter_movies(model(spark, data_dir).int_ratings_unified)


def sampled_movie_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie count and mean estimated from a 1% row sample."""
    fraction = 0.01
    return A.sampled_movie_kpi(model(spark, data_dir).sampled(fraction).int_ratings_unified, fraction)


def user_session_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sittings (ratings less than 30 minutes apart): start, end, ratings, length."""
    return A.rating_sessions(model(spark, data_dir).int_ratings_unified, gap_minutes=30)


def user_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sittings, ratings per sitting and the share of ratings given in binges of 10 or more."""
    sessions = A.rating_sessions(model(spark, data_dir).int_ratings_unified, gap_minutes=30)
    return A.session_profile(sessions, binge_ratings=10)


def movie_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, mean of the first 20 ratings against the mean of the rest."""
    return A.movie_rating_drift(model(spark, data_dir).int_ratings_unified, first=20)


def genre_share_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a release year's movies and ratings per genre token."""
    m = model(spark, data_dir)
    return A.genre_share_by_release_year(m.int_ratings_unified, m.stg_movies)


def genre_transition_in_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-to-genre moves between consecutive ratings of one sitting (under 30 minutes apart)."""
    m = model(spark, data_dir)
    return A.genre_transitions_in_sessions(m.int_ratings_unified, m.stg_movies, gap_minutes=30)


def user_rating_scale_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct rating values, range, half-star use, mean and deviation."""
    return A.user_rating_scale_use(model(spark, data_dir).int_ratings_unified)


def user_normalised_movie_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: plain mean and the mean of each rating's z-score against its rater's mean and deviation."""
    return A.user_normalised_movie_kpi(model(spark, data_dir).int_ratings_unified)
