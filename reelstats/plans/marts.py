"""Per-movie KPIs and the five marts.

The ratings are reduced by key before any join: one row of mergeable moments
per movie (or per user and movie) is all a join or a second grouping needs.
This makes the catalog join and the genre fan-out cost O(movies) instead of
O(ratings), and the map-side partial aggregate absorbs a movie that holds a
large share of all ratings before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    MONTH_ABBREVIATIONS,
    month_of,
    round_scaled,
    split_literal,
    year_of,
)
from reelstats.operators.moments import mean_of, merged_moments, partial_moments, stddev_of
from reelstats.operators.relational import drop_empty, drop_placeholder, ordered, top_k
from reelstats.plans.staging import NO_GENRES

KPI_COLUMNS = ("movie_id", "title", "genres", "release_year", "total_rating", "avg_rating",
               "std_rating", "first_rating_ts", "last_rating_ts")
RANKED_COLUMNS = ("movie_id", "title", "genres", "release_year", "total_rating", "avg_rating")
CATALOG_KEY = ("movie_id", "title", "genres", "release_year")


def movie_moments(ratings: DataFrame) -> DataFrame:
    """One row per rated movie: n, sum, sum of squares, first and last time."""
    return ratings.groupBy("movie_id").agg(
        *partial_moments("rating"),
        F.min("rating_ts").alias("first_ts"),
        F.max("rating_ts").alias("last_ts"))


def catalog_versions(movies: DataFrame) -> DataFrame:
    """Distinct catalog records per id, with how many copies each has."""
    return (movies.filter(F.col("movie_id").isNotNull())
            .groupBy(*CATALOG_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("movie_id", F.col("movie_id").cast("bigint")))


def movie_kpis(ratings: DataFrame, movies: DataFrame, keep_orphans: bool = True,
               moments: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample deviation, first and last time per catalog record.

    Every rating is credited to every catalog record with its id, so an id
    listed twice identically counts each rating twice (the copies weight the
    moments), and an id listed under two titles gives two rows. Orphan
    ratings keep NULL attributes unless ``keep_orphans`` is false.
    """
    per_movie = movie_moments(ratings) if moments is None else moments
    joined = per_movie.join(catalog_versions(movies), "movie_id", "left")
    k = F.coalesce(F.col("copies"), F.lit(1)).cast("bigint")
    n, s, q = F.col("n") * k, F.col("s") * k, F.col("q") * k
    kpis = joined.select(
        "movie_id", "title", "genres", "release_year",
        n.alias("total_rating"),
        mean_of("n", "s").alias("avg_rating"),
        stddev_of(n, s, q).alias("std_rating"),
        F.col("first_ts").alias("first_rating_ts"),
        F.col("last_ts").alias("last_rating_ts"))
    if not keep_orphans:
        kpis = kpis.filter(F.col("title").isNotNull())
    return kpis


def ranked_movies(kpis: DataFrame, min_ratings: int) -> DataFrame:
    """KPI rows with enough ratings and a mean in range, mean rounded."""
    return (kpis.filter((F.col("total_rating") >= min_ratings)
                        & F.col("avg_rating").between(0, 5))
            .select("movie_id", "title", "genres", "release_year", "total_rating",
                    round_scaled("avg_rating").alias("avg_rating")))


def rank_order() -> list:
    """Rounded mean, then count, both descending; the catalog key breaks ties."""
    return [F.col("avg_rating").desc(), F.col("total_rating").desc(),
            *[F.col(c).asc_nulls_last() for c in CATALOG_KEY]]


def top_movies(kpis: DataFrame, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` best movies by rounded mean, then count; the key breaks ties."""
    return top_k(ranked_movies(kpis, min_ratings), rank_order(), k)


def popularity_vs_quality(kpis: DataFrame, min_ratings: int = 50) -> DataFrame:
    """All movies with at least ``min_ratings``, same order as the top list."""
    return ordered(ranked_movies(kpis, min_ratings), rank_order())


def month_label(month_number_col) -> F.Column:
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.element_at(names, month_number_col.cast("int"))


def ratings_heatmap(ratings: DataFrame) -> DataFrame:
    """Ratings per calendar month (UTC), oldest first; empty months absent."""
    counts = (ratings.groupBy(year_of("rating_ts").alias("rating_year"),
                              month_of("rating_ts").alias("month_number"))
              .agg(F.count(F.lit(1)).alias("total_ratings")))
    return ordered(counts.select("rating_year", "month_number",
                                 month_label(F.col("month_number")).alias("month_name"),
                                 "total_ratings"),
                   ["rating_year", "month_number"])


def genre_bridge(movies: DataFrame) -> DataFrame:
    """One row per catalog row and genre token (untrimmed, case kept, '' dropped)."""
    listed = drop_placeholder(movies, "genres", NO_GENRES)
    return drop_empty(listed.select("movie_id", "title",
                                    F.explode(split_literal("genres", "|")).alias("genre")),
                      "genre")


def genre_performance(ratings: DataFrame, movies: DataFrame,
                      moments: DataFrame | None = None) -> DataFrame:
    """Count, mean and sample deviation per genre token over catalogued movies.

    A rating counts once per token of its movie's catalog row. Per-movie
    moments are joined to the bridge, so the fan-out copies one row per movie
    and token rather than one per rating.
    """
    per_movie = movie_moments(ratings) if moments is None else moments
    bridge = genre_bridge(movies).select(F.col("movie_id").cast("bigint").alias("movie_id"), "genre")
    per_genre = (per_movie.select("movie_id", "n", "s", "q").join(bridge, "movie_id")
                 .groupBy("genre").agg(*merged_moments()))
    result = per_genre.select("genre", F.col("n").alias("total_ratings"),
                              mean_of().alias("avg_rating"), stddev_of().alias("std_rating"))
    return ordered(result, [F.col("total_ratings").desc(), F.col("avg_rating").desc(),
                            F.col("genre").asc()])


def user_movie_moments(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): moments and first and last time."""
    return ratings.groupBy("user_id", "movie_id").agg(
        *partial_moments("rating"),
        F.min("rating_ts").alias("first_ts"),
        F.max("rating_ts").alias("last_ts"))


def user_activity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Fold (user, movie) moments into per-user activity, unordered."""
    per_user = (pairs.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("distinct_movies_rated"), *merged_moments(),
                     F.min("first_ts").alias("first_activity_ts"),
                     F.max("last_ts").alias("last_activity_ts")))
    return per_user.select("user_id", F.col("n").alias("total_ratings"),
                           "distinct_movies_rated", mean_of().alias("avg_rating"),
                           stddev_of().alias("std_rating"),
                           "first_activity_ts", "last_activity_ts")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: count, exact distinct movies, mean, deviation, first and last.

    Two plain groupings replace a distinct aggregate: (user, movie) first,
    then user. Both are partially aggregated before their shuffle, so a very
    active user is spread over many tasks instead of landing in one.
    """
    result = user_activity_from_pairs(user_movie_moments(ratings))
    return ordered(result, [F.col("total_ratings").desc(), F.col("avg_rating").desc(),
                            F.col("user_id").asc()])
