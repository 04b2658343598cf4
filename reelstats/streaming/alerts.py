"""Alerts on sudden rushes of ratings on one movie, kept right as late ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.relational import spread_join
from reelstats.sources.runs import add_run, read_runs
from reelstats.streaming.jobs import run_until_caught_up, valid_stream

CELLS = "movie_id long, alert_day date, user_id long, n long, s double"
FIGURES = ("n_users", "baseline", "avg_rating")
EVENTS = "movie_id long, alert_day date, n_users long, baseline double, avg_rating double, live boolean, batch long"


def _cells(rows: DataFrame) -> DataFrame:
    """One row for each movie, day and user, so that users are counted once however their ratings arrive."""
    return rows.groupBy("movie_id", "alert_day", "user_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))


def cells_of(movies: DataFrame, cells: DataFrame) -> DataFrame:
    """The merged cells of ``movies``; those of one movie are spread over many tasks, however often it is rated."""
    return _cells(spread_join(cells, movies, "movie_id", by="user_id", how="left_semi"))


def _newest_events(events: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(*FIGURES, "live", "batch"), "batch").alias("e")
    return events.groupBy("movie_id", "alert_day").agg(newest).select("movie_id", "alert_day", "e.*")


def bursts(cells: DataFrame, min_users: int = 5, factor: float = 5, days: int = 28) -> DataFrame:
    """Days on which a movie had at least ``min_users`` users and ``factor`` times its usual number.

    The usual number is the mean over the ``days`` days before; days without
    ratings count as zero. A movie has one row per day when days are compared.
    """
    daily = cells.groupBy("movie_id", "alert_day").agg(
        F.count(F.lit(1)).alias("n_users"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    before = Window.partitionBy("movie_id").orderBy(F.unix_date("alert_day")).rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("n_users").over(before), F.lit(0))
    return (daily.withColumn("usual", usual)
            .filter((F.col("n_users") >= min_users) & (F.col("n_users") * days >= factor * F.col("usual")))
            .select("movie_id", "alert_day", "n_users", (F.col("usual") / days).alias("baseline"), "avg_rating"))


def watch_bursts(spark: SparkSession, landing: str, target: str, checkpoint: str, min_users: int = 5,
                 factor: float = 5, days: int = 28) -> None:
    """Raise, correct and withdraw alerts as ratings stream in; read them with :func:`current_alerts`.

    A late rating counts on its own day: it may raise that day's alert, or
    withdraw a later one by lifting what is usual. Each batch looks again only at
    the movies that it brings ratings for, and stores only the alerts that changed.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _cells(batch.select("movie_id", F.to_date("rating_ts").alias("alert_day"), "user_id",
                                    F.lit(1).cast("long").alias("n"), F.col("rating").alias("s")))
        add_run(fresh, f"{target}/cells", batch_id, CELLS, _cells, "movie_id", "alert_day", "user_id")
        seen = read_runs(spark, f"{target}/cells", CELLS, batch_id + 1)
        touched = batch.select("movie_id").distinct()
        now = bursts(cells_of(touched, seen), min_users, factor, days)
        before = current_alerts(spark, target, batch_id).join(touched, "movie_id", "left_semi")
        key = ["movie_id", "alert_day"]
        both = (now.select(*key, F.struct(*FIGURES).alias("now"))
                .join(before.select(*key, F.struct(*FIGURES).alias("before")), key, "full")
                .filter(~F.col("now").eqNullSafe(F.col("before"))))
        events = both.select(*key, F.coalesce("now", "before").alias("e"), F.col("now").isNotNull().alias("live")).select(
            *key, "e.*", "live", F.lit(batch_id).cast("long").alias("batch"))
        add_run(events, f"{target}/events", batch_id, EVENTS, _newest_events, *key)

    run_until_caught_up(valid_stream(spark, landing).writeStream.foreachBatch(each_batch), checkpoint)


def current_alerts(spark: SparkSession, target: str, end: int | None = None) -> DataFrame:
    """The alerts that stand after the last batch, or after the batches before ``end``."""
    events = _newest_events(read_runs(spark, f"{target}/events", EVENTS, end))
    return events.filter("live").drop("live", "batch")
