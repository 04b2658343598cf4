"""What deliveries change: marts, the catalog's history, runs of batches, burst alerts, and the dataset for others."""

import datetime as dt
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.plans import analytics, catalog_history as history, changes, sharing
from reelstats.plans.model import RatingModel
from reelstats.sources import runs
from reelstats.streaming import alerts
from tests.helpers import data_dir

CATALOG = "movie_id int, title string, genres string, release_year int"
HISTORY_ROW = "userId long, movieId long, rating double, tstamp string"
ADDITIONAL_ROW = "userId string, movieId long, rating string, tstamp string"


def test_row_changes_match_null_keys_and_close_doubles(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k string, x double, y int")
    rows = changes.row_changes(table((None, 1.0, None), ("a", 1.0, 1), ("b", None, 1), ("c", 1.0, 1)),
                               table((None, 1.0 + 1e-12, None), ("a", 1.1, 1), ("b", 1.0, 1), ("d", 1.0, 1)), ["k"])
    assert {r.k: r.change for r in rows.collect()} == {None: "unchanged", "a": "changed", "b": "changed", "c": "removed", "d": "added"}


def test_catalog_history_keeps_versions(spark, tmp_path):
    days = [dt.date(2024, month, 1) for month in (1, 2, 3)]
    deliveries = [[(1, "One", None, 2000), (2, "Two", "A", None), (3, "Three", "A", 2001)],
                  [(1, "One", None, 2000), (2, "Two", "B", None)],
                  [(1, "One", None, 2000), (2, "Two", "A", None), (3, "Three", "A", 2001)]]
    folder = str(tmp_path)
    assert history.read_history(spark, folder).collect() == []
    for day, rows in zip(days, deliveries):
        for _ in range(2):
            history.apply_delivery(spark.createDataFrame(rows, CATALOG), day, folder)
    a, b, c = days
    assert sorted((r.movie_id, r.genres, r.valid_from, r.valid_to) for r in history.read_history(spark, folder).collect() if r.movie_id > 1) == [
        (2, "A", a, b), (2, "A", c, None), (2, "B", b, c), (3, "A", a, b), (3, "A", c, None)]
    for day, rows in zip(days, deliveries):
        for later in (0, 20):
            found = history.catalog_on(spark, folder, day + dt.timedelta(later)).collect()
            assert sorted(map(tuple, found)) == rows
    assert history.catalog_on(spark, folder, dt.date(2023, 1, 1)).collect() == []
    with pytest.raises(ValueError):
        history.apply_delivery(spark.createDataFrame(deliveries[0], CATALOG), dt.date(2024, 2, 2), folder)


def test_runs_are_merged_and_found_by_number(spark, tmp_path):
    total = lambda rows: rows.groupBy("k").agg({"n": "sum"}).toDF("k", "n")
    folder, schema = str(tmp_path), "k long, n long"
    for batch in range(19):
        for _ in range(2):  # a batch that is run again adds nothing
            runs.add_run(spark.createDataFrame([(batch % 3, 1), (7, batch)], schema), folder, batch, schema, total, "k")
    names = [p.split("level=")[1].split("/try")[0] for p in runs.run_paths(spark, folder, 19)]
    assert names == ["1/batch=7", "1/batch=15", "0/batch=16", "0/batch=17", "0/batch=18"]
    assert dict(map(tuple, total(runs.read_runs(spark, folder, schema)).collect())) == {0: 7, 1: 6, 2: 6, 7: 171}
    assert dict(map(tuple, total(runs.read_runs(spark, folder, schema, 2)).collect())) == {0: 1, 1: 1, 7: 1}
    assert runs.read_runs(spark, str(tmp_path / "none"), schema).collect() == []
    (tmp_path / "level=1" / "batch=15" / "try=0" / "_SUCCESS").unlink()  # as after a stop while merging
    assert len(runs.run_paths(spark, folder, 19)) == 12
    (tmp_path / "level=0" / "batch=17" / "try=0" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        runs.run_paths(spark, folder, 19)


def test_late_ratings_raise_and_withdraw_burst_alerts(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / x) for x in ("landing", "target", "checkpoint"))

    def arrive(*days):
        """Users who rate movie 1 on the given days, each with one repeated row."""
        rows = [(user, 1, 4.0, f"2020-03-{day:02d} 10:00:00") for day, users in days for user in [*users, users[0]]]
        spark.createDataFrame(rows, HISTORY_ROW).coalesce(1).write.mode("append").parquet(f"{landing}/user_rating_history")
        spark.createDataFrame([], ADDITIONAL_ROW).coalesce(1).write.mode("append").parquet(f"{landing}/ratings_for_additional_users")
        alerts.watch_bursts(spark, landing, target, checkpoint)
        return {r.alert_day.day: (r.n_users, r.baseline, r.avg_rating) for r in alerts.current_alerts(spark, target).collect()}

    assert arrive((20, range(6))) == {20: (6, 0.0, 4.0)}
    assert arrive((5, range(5)), (20, [0, 9])) == {5: (5, 0.0, 4.0), 20: (7, 5 / 28, 4.0)}
    many = [(day, range(4)) for day in range(8, 18)]
    assert arrive(*many) == {5: (5, 0.0, 4.0)}
    assert arrive((21, range(60))) == {5: (5, 0.0, 4.0), 21: (60, 52 / 28, 4.0)}


def peeled(rows, least):
    """Remove the rows of rare users and movies until none is left."""
    while True:
        users, movies = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        kept = [r for r in rows if users[r[0]] >= least and movies[r[1]] >= least]
        if len(kept) == len(rows):
            return rows
        rows = kept


@pytest.mark.parametrize("least", [5, 20, 10_000])
def test_shared_ratings_are_the_largest_set_without_rare_users_and_movies(spark, tmp_path, least):
    current = analytics.latest_rating_per_pair(RatingModel.from_dir(spark, data_dir("sf0.001")).int_ratings_unified)
    shared = sharing.release_ratings(spark, current, "made up", str(tmp_path), least)
    assert shared.columns == ["user_token", "movie_id", "rating", "rating_month"]
    token = lambda user: hashlib.sha256(f"made up:{user}".encode()).hexdigest()
    rows = peeled([(r.user_id, r.movie_id, r.rating, r.rating_ts.date().replace(day=1)) for r in current.collect()], least)
    assert bool(rows) == (least < 10_000)
    found = list(map(tuple, shared.collect()))
    assert sorted(found) == sorted((token(r[0]), *r[1:]) for r in rows) and spark.table("shared.ratings").count() == len(rows)


@pytest.mark.parametrize("few", [sharing.FEW, 0])
def test_rare_users_and_movies_are_found_without_storing_the_ratings_again(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(sharing, "FEW", few)
    chain = [(n + k, n) for n in range(8) for k in (0, 1)] + [(user, movie) for user in (20, 21) for movie in (20, 21)]
    folder = tmp_path / "often-rated"
    kept = sharing.often_rated(spark.createDataFrame(chain, "user_id long, movie_id long"), 2, str(folder))
    assert sorted(map(tuple, kept.collect())) == [(20, 20), (20, 21), (21, 20), (21, 21)]
    ids = [spark.read.parquet(str(path)).count() for key in ("user_id", "movie_id") for path in (folder / key).iterdir()]
    assert sum(ids) == 16 and spark.read.parquet(str(folder / "rows")).count() == len(chain)
    assert {path.name for path in folder.iterdir()} == {"rows", "user_id", "movie_id"}


def test_one_movies_cells_are_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        cells = spark.range(4000).selectExpr("1L + id % 2 movie_id", "DATE'2020-03-01' alert_day", "id user_id", "1L n", "4D s")
        found = alerts.cells_of(spark.createDataFrame([(1,)], "movie_id long"), cells)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(sizes) == 2000 and max(sizes) < 1000
