"""Structured Streaming versions of ingestion and the running marts.

Rating exports land as files under ``<landing>/<table>/``. Each source is read
with its declared schema (never inferred), cleaned with the batch staging
code and tagged with its table name. Every job keeps its progress and state
under a checkpoint folder, so it can be stopped at any point and started
again with the same folders:

* ingestion stores each micro-batch once, by batch id, so a batch replayed
  after a restart adds nothing;
* running aggregates keep their state in the state store (complete mode)
  and store their small result table anew with every batch;
* current and distinct ratings, user activity and burst alerts are kept as runs:
  each batch writes about its own size, and readers merge (``sources.runs``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.columns import month_of, year_of
from reelstats.operators.moments import merged_moments, partial_moments
from reelstats.plans import analytics, marts
from reelstats.plans.staging import RATING_COLUMNS, UNIFIED_COLUMNS, clean_ratings, rejection_reason, valid_rating
from reelstats.sources.batches import commit, commit_whole
from reelstats.sources.raw import ADDITIONAL, HISTORY, RATING_SCHEMAS
from reelstats.sources.runs import add_run, read_runs

CURRENT = "user_id long, movie_id long, rating double, rating_ts timestamp, src string"
PAIRS = "user_id long, movie_id long, n long, s double, q double, first_ts timestamp, last_ts timestamp"


# ----------------------------------------------------------------- sources


def rating_stream(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """One rating export folder as a stream of staged, tagged rows.

    A batch takes all files that have landed, so that an export in many files is
    read by many tasks at once, and its parts are not late to one another.
    """
    raw = spark.readStream.schema(RATING_SCHEMAS[name]).parquet(f"{landing.rstrip('/')}/{name}")
    return clean_ratings(raw).select(*RATING_COLUMNS).withColumn("src", F.lit(name))


def staged_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Both rating exports, staged and tagged, every row kept."""
    return rating_stream(spark, landing, HISTORY).unionByName(rating_stream(spark, landing, ADDITIONAL))


def valid_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Rows that enter the unified ratings."""
    return staged_stream(spark, landing).filter(valid_rating())


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; state stays in ``checkpoint``."""
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingestion

def ingest_ratings(spark: SparkSession, landing: str, target: str, quarantine: str,
                   checkpoint: str) -> None:
    """Append valid rows to ``target`` and rejected rows, with reasons, to ``quarantine``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", rejection_reason())
        commit(tagged.filter(F.col("reason").isNull()).select(*UNIFIED_COLUMNS), target, batch_id)
        commit(tagged.filter(F.col("reason").isNotNull()).select("src", *RATING_COLUMNS, "reason"), quarantine, batch_id)

    run_until_caught_up(staged_stream(spark, landing).writeStream.foreachBatch(each_batch), checkpoint)


# --------------------------------------------------------- running marts

def _complete(aggregated: DataFrame, target: str, checkpoint: str, result: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``result`` of the whole aggregate with every batch."""
    run_until_caught_up(aggregated.writeStream.outputMode("complete").foreachBatch(
        lambda state, batch_id: commit_whole(result(state), target, batch_id)), checkpoint)


def running_heatmap(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Monthly counts kept current; late rows update their month."""
    counts = (valid_stream(spark, landing)
              .groupBy(year_of("rating_ts").alias("rating_year"), month_of("rating_ts").alias("month_number"))
              .agg(F.count(F.lit(1)).alias("total_ratings")))
    _complete(counts, target, checkpoint, lambda b: b.select(
        "rating_year", "month_number", marts.month_label(F.col("month_number")).alias("month_name"), "total_ratings"))


def movie_moment_stream(spark: SparkSession, landing: str) -> DataFrame:
    return valid_stream(spark, landing).groupBy("movie_id").agg(
        *partial_moments("rating"), F.min("rating_ts").alias("first_ts"), F.max("rating_ts").alias("last_ts"))


def running_movie_kpi(spark: SparkSession, landing: str, movies: DataFrame, target: str,
                      checkpoint: str) -> None:
    """Per-movie KPIs kept current; the catalog is a static table."""
    _complete(movie_moment_stream(spark, landing), target, checkpoint,
              lambda b: marts.movie_kpis(None, movies, moments=b))


def running_top_movies(spark: SparkSession, landing: str, movies: DataFrame, target: str,
                       checkpoint: str, min_ratings: int = 20, k: int = 10) -> None:
    """The top-k list kept current from the running per-movie state."""
    _complete(movie_moment_stream(spark, landing), target, checkpoint,
              lambda b: marts.top_movies(marts.movie_kpis(None, movies, moments=b), min_ratings, k))


def _merged_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("user_id", "movie_id").agg(
        *merged_moments(), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def running_user_activity(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Per-user activity with exact distinct movies; read it with :func:`current_activity`.

    Figures are kept per (user, movie), so a re-rating updates its pair rather
    than counting a new movie.
    """
    run_until_caught_up(valid_stream(spark, landing).writeStream.foreachBatch(
        lambda batch, batch_id: add_run(marts.user_movie_moments(batch), target, batch_id, PAIRS, _merged_pairs,
                                        "user_id", "movie_id")), checkpoint)


def current_activity(spark: SparkSession, target: str) -> DataFrame:
    """The activity of all users after the last batch of :func:`running_user_activity`."""
    return marts.user_activity_from_pairs(_merged_pairs(read_runs(spark, target, PAIRS)))


def running_quality_counts(spark: SparkSession, landing: str, movies: DataFrame, target: str,
                           checkpoint: str) -> None:
    """Rows received per source and reason, with orphans counted beside accepted.

    Accepted rows are counted per movie first, so the catalog meets one row per
    movie however many ratings it has.
    """
    catalog = (movies.select(F.col("movie_id").cast("bigint").alias("catalog_id"))
               .filter(F.col("catalog_id").isNotNull()).distinct())
    reason = F.coalesce(rejection_reason(), F.lit("accepted"))
    counts = (staged_stream(spark, landing).select("src", reason.alias("reason"), "movie_id")
              .groupBy("src", "reason", F.when(F.col("reason") == "accepted", F.col("movie_id")).alias("movie_id"))
              .agg(F.count(F.lit(1)).alias("n")))

    def by_reason(batch: DataFrame) -> DataFrame:
        joined = batch.join(catalog, batch["movie_id"] == catalog["catalog_id"], "left")
        reasons = F.when((F.col("reason") == "accepted") & F.col("catalog_id").isNull(),
                         F.array(F.lit("accepted"), F.lit("orphan"))).otherwise(F.array("reason"))
        return (joined.select("src", F.explode(reasons).alias("reason"), "n")
                .groupBy("src", "reason").agg(F.sum("n").alias("n_rows")))

    _complete(counts, target, checkpoint, by_reason)


def dedup_ratings(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Each distinct valid rating once, across batches and restarts; read them with :func:`distinct_ratings`.

    What has been seen lies in the runs themselves, on disk, and is not kept in
    memory beside them.
    """
    run_until_caught_up(valid_stream(spark, landing).writeStream.foreachBatch(
        lambda batch, batch_id: add_run(batch.select(*UNIFIED_COLUMNS).distinct(), target, batch_id, CURRENT, DataFrame.distinct,
                                        "user_id", "movie_id")), checkpoint)


def distinct_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The distinct ratings after the last batch of :func:`dedup_ratings`."""
    return read_runs(spark, target, CURRENT).distinct()


def _latest(rows: DataFrame) -> DataFrame:
    return analytics.latest_rating_per_pair(rows).drop("n_versions")


def upsert_latest(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Keep the current rating of each (user, movie); read them with :func:`current_ratings`.

    The later time wins (then the larger value, then the main cohort), whatever
    the order of arrival, so late rows never replace newer ones.
    """
    run_until_caught_up(valid_stream(spark, landing).writeStream.foreachBatch(
        lambda batch, batch_id: add_run(_latest(batch), target, batch_id, CURRENT, _latest, "user_id", "movie_id")), checkpoint)


def current_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The current ratings after the last batch of :func:`upsert_latest`."""
    return _latest(read_runs(spark, target, CURRENT))


def daily_counts(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 delay: str = "7 days") -> None:
    """Daily counts over event-time windows, emitted once the watermark passes.

    Ratings older than the watermark when they arrive are dropped.
    """
    counts = (valid_stream(spark, landing).withWatermark("rating_ts", delay)
              .groupBy(F.window("rating_ts", "1 day")).agg(F.count(F.lit(1)).alias("n_ratings"))
              .select(F.to_date(F.col("window.start")).alias("day"), "n_ratings"))
    run_until_caught_up(counts.writeStream.outputMode("append").format("parquet").option("path", target),
                        checkpoint)
