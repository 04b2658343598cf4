"""How many different users rated each genre in any period, from small monthly summaries.

A summary holds the number of ratings and a sketch of the users, from which
their number can be estimated. Sketches of several months merge into one that
counts each user once, so every period is answered without the ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.relational import spread_join
from reelstats.plans.marts import genre_bridge
from reelstats.plans.months import month_paths, read_months, with_month, write_months
from reelstats.session import stored

SUMMARY = "genre string, rating_month date, n_ratings long, users binary"
#: Sketches have two to this power of registers (16 KB): the standard error of an estimate is 0.8%.
REGISTERS = 14


def monthly_summaries(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One summary for each genre and month; a rating counts once for each genre listed by its movie's catalog rows."""
    genres = genre_bridge(movies).groupBy(F.col("movie_id").cast("bigint").alias("movie_id"), "genre").agg(
        F.count(F.lit(1)).alias("copies"))
    rated = ratings.groupBy("user_id", "movie_id", F.trunc("rating_ts", "month").alias("rating_month")).agg(
        F.count(F.lit(1)).alias("n"))
    return (spread_join(rated, genres, "movie_id", by="user_id").groupBy("genre", "rating_month")
            .agg(F.sum(F.col("n") * F.col("copies")).alias("n_ratings"), F.hll_sketch_agg("user_id", REGISTERS).alias("users")))


def add_ratings(ratings: DataFrame, movies: DataFrame, folder: str) -> None:
    """Add new ratings to the summaries of their months in ``folder``; other months stay as they are.

    The ratings are read once: their own summaries tell which months they touch.
    """
    spark = ratings.sparkSession
    fresh = stored(monthly_summaries(ratings, movies), "new-summaries")
    touched = {(r["rating_year"], r["month_number"]) for r in with_month(fresh, "rating_month").select(
        "rating_year", "month_number").distinct().collect()}
    known = [path for month, path in month_paths(spark, folder).items() if month in touched]
    if known:
        fresh = fresh.unionByName(spark.read.schema(SUMMARY).parquet(*known))
    merged = fresh.groupBy("genre", "rating_month").agg(F.sum("n_ratings").alias("n_ratings"), F.hll_union_agg("users").alias("users"))
    write_months(merged, folder, "rating_month")


def reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and estimated users of each genre in every run of calendar years, from the summaries alone.

    Months are merged into years first; a genre then has one sketch for each
    year, and all of its periods are put together from those.
    """
    years = (read_months(spark, folder, SUMMARY).groupBy("genre", F.year("rating_month").cast("bigint").alias("year"))
             .agg(F.sum("n_ratings").alias("n"), F.hll_union_agg("users").alias("users")))
    span = years.agg(F.min("year"), F.max("year")).first()
    if span[0] is None:
        return spark.createDataFrame([], "genre string, first_year long, last_year long, total_ratings long, est_users double")
    genres = years.groupBy("genre").agg(F.array_sort(F.collect_list(F.struct("year", "n", "users"))).alias("years"))

    def period(first: Column, last: Column) -> Column:
        within = F.filter("years", lambda y: y["year"].between(first, last))
        users = F.aggregate(within, F.get(within, F.lit(0))["users"], lambda done, y: F.hll_union(done, y["users"]))
        return F.struct(first.alias("first_year"), last.alias("last_year"),
                        F.aggregate(within, F.lit(0).cast("long"), lambda done, y: done + y["n"]).alias("total_ratings"),
                        F.hll_sketch_estimate(users).cast("double").alias("est_users"))

    end = F.lit(span[1])
    periods = F.flatten(F.transform(F.sequence(F.lit(span[0]), end),
                                    lambda first: F.transform(F.sequence(first, end), lambda last: period(first, last))))
    return genres.select("genre", F.explode(periods).alias("p")).select("genre", "p.*").filter("total_ratings > 0")
