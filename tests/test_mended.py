"""Cases that once went wrong, on small rows made up for the tests."""

import datetime as dt

import pytest

from reelstats.functions.columns import parse_timestamp
from reelstats.operators.relational import spread_join
from reelstats.plans import analytics
from reelstats.sources import batches, runs
from reelstats.streaming import jobs as streams
from pyspark.sql import functions as F

RATINGS = "user_id bigint, movie_id bigint, rating double, rating_ts timestamp, src string"


def at(day, second=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, seconds=second)


def test_one_move_between_genres_counts_once_however_often_a_movie_is_listed(spark):
    movies = spark.createDataFrame([(1, "A", "t"), (1, "A", "t"), (2, "B", "t"), (2, "B", "t")], "movie_id int, genres string, title string")
    ratings = spark.createDataFrame([(1, 1, 3.0, at(0), "s"), (1, 2, 3.0, at(0, 60), "s")], RATINGS)
    assert [r.n_transitions for r in analytics.genre_transitions_in_sessions(ratings, movies).collect()] == [1]


def test_raters_with_one_value_have_no_deviation(spark):
    ratings = spark.createDataFrame([(u, m, 3.7, at(m), "s") for u in range(5) for m in range(9)], RATINGS)
    assert {r.n_scored for r in analytics.user_normalised_movie_kpi(ratings).collect()} == {0}


def test_a_line_break_after_a_time_is_not_a_time(spark):
    frame = spark.createDataFrame([("2019-01-01 00:00:00+02:00\n",), ("2019-01-01 00:00:00",)], "t string")
    assert [r.ts is None for r in frame.select(parse_timestamp(F.col("t")).alias("ts")).collect()] == [True, False]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_plain_join(spark, how):
    rows = spark.createDataFrame([(i, 7 if i % 2 else i) for i in range(200)] + [(None, 7), (1, None)], "u bigint, k bigint")
    keyed = spark.createDataFrame([(7, "hot"), (8, "rare"), (999, "none")], "k bigint, v string")
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, spread_join(rows, keyed, "k", "u", how).collect()), key=key) == sorted(
        map(tuple, rows.join(keyed, "k", how).collect()), key=key)


def test_a_batch_of_current_ratings_writes_only_its_own_rows(spark, tmp_path):
    target = str(tmp_path)

    def write(batch, rows):
        rows = spark.createDataFrame([(u, 1, r, dt.datetime(2020, 1, day), "s") for u, r, day in rows], streams.CURRENT)
        runs.add_run(rows, target, batch, streams.CURRENT, analytics.latest_rating_per_pair, "user_id", "movie_id")

    write(0, [(u, 1.0, 5) for u in range(50)])
    before = runs.run_paths(spark, target, 1)
    write(1, [(3, 2.0, 6), (4, 2.0, 4)])  # a newer rating and a late one
    after = runs.run_paths(spark, target, 2)
    assert after[:1] == before and spark.read.parquet(after[1]).count() == 2
    assert {r.user_id: r.rating for r in streams.current_ratings(spark, target).collect()} == {u: 2.0 if u == 3 else 1.0 for u in range(50)}


def test_a_batch_is_stored_once_and_a_stopped_write_is_not_seen(spark, tmp_path):
    target = str(tmp_path)
    (tmp_path / "batch=0" / "try=0").mkdir(parents=True)  # left by a stopped write
    for _ in range(2):
        batches.commit(spark.range(5), target, 0)
    batches.commit(spark.range(3), target, 1)
    assert batches.read_all_batches(spark, target).count() == 8
    assert (tmp_path / "batch=0" / "try=0").exists() and not (tmp_path / "batch=0" / "try=2").exists()


def test_only_folders_of_this_process_are_removed(spark, tmp_path):
    target = str(tmp_path)
    batches.commit(spark.range(5), target, 0)  # stands for another run's batch
    for batch in (0, 1, 2, 3):
        batches.commit_whole(spark.range(batch), target, batch)
    assert list(batches.committed(spark, target)) == [0, 2, 3]
    assert batches.read_newest(spark, target).count() == 3


def test_times_are_cast_and_read_as_by_their_pattern(spark):
    days = ["2020-02-29", "2020-02-30", "0000-01-01", "1582-10-10", "9999-12-31", "2020-13-01"]
    texts = [(f"{day} {time}{offset}",) for day in days for time in ("00:00:00", "23:59:59", "24:00:00", "23:59:60")
             for offset in ("", "+00", "-0530", "+05:60", "+18:00", "+18:01", "-19", "Z")]
    offset = F.regexp_replace(F.regexp_replace(F.substring("t", 20, 6), r"^([+-]..)$", "$1:00"), r"^([+-]..)(..)$", "$1:$2")
    by_pattern = F.try_to_timestamp(F.concat(F.substring("t", 1, 19), F.when(offset == "", "+00:00").when(offset != "Z", offset)),
                                    F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    rows = spark.createDataFrame(texts, "t string")
    read = rows.select(parse_timestamp("t").alias("ts"))
    assert "gettimestamp" not in read._jdf.queryExecution().toString()
    micros = lambda c: F.unix_micros(c).alias("m")
    assert rows.select(micros(parse_timestamp("t"))).collect() == rows.select(micros(by_pattern)).collect()


def test_sittings_shuffle_one_row_for_each_user_and_bucket(spark):
    minutes = {1: [0, 29, 58, 88, 90, 119, 149], 2: [15, 15, 44.99, 75]}
    rows = [(user, 1.5e9 + 60 * m) for user, times in minutes.items() for m in times]
    ratings = spark.createDataFrame(rows, "user_id long, s double").selectExpr("user_id", "timestamp_micros(CAST(s * 1e6 AS LONG)) rating_ts")
    sittings = analytics.rating_sessions(ratings)
    found = sorted((r.user_id, r.n_ratings, round(r.duration_seconds / 60, 2)) for r in sittings.collect())
    assert found == [(1, 1, 0.0), (1, 3, 31.0), (1, 3, 58.0), (2, 1, 0.0), (2, 3, 29.99)]
    plan = sittings._jdf.queryExecution().sparkPlan().toString()
    assert "Generate" not in plan and plan.count("Window [") == 2
