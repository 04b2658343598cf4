"""Audience figures, listings and the monthly store, against SQL and against small results worked out by hand."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from reelstats.plans import listings, months
from tests.helpers import assert_same_rows, spark_rows

RATINGS = "user_id bigint, movie_id bigint, rating double, rating_ts timestamp, src string"
CATALOG = "movie_id int, title string, genres string, release_year int"


def rated(spark, *rows):
    return spark.createDataFrame([(u, m, r, dt.datetime(2020 + month // 12, month % 12 + 1, 5), "s") for u, m, r, month in rows],
                                 RATINGS)


def test_films_listed_twice_are_found_whatever_their_article_and_marks(spark):
    movies = spark.createDataFrame([(1, "Orchard, The", "A", 2000), (2, "THE  orchard!", "A", 2000), (3, "The Orchard", "A", 2001),
                                    (4, "Café", "A", 2000), (5, "Cafe", "A", 2000), (6, "!", "A", 2000), (7, "?", "A", 2000)], CATALOG)
    rows = listings.merged_films(rated(spark, (1, 1, 4.0, 0), (1, 2, 2.0, 0), (2, 2, 3.0, 1), (2, 3, 5.0, 1)), movies)
    assert spark_rows(rows) == [("the orchard", 2000, [1, 2], 3, 2, 3.0)]


def test_profile_takes_values_as_they_are(spark):
    table = spark.createDataFrame([(1.5, " a"), (1.5, ""), (float("nan"), None), (None, "a"), (-1.0, "a")], "x double, t string")
    profile = {r.column_name: tuple(r)[2:] for r in listings.column_profile({"raw": table, "none": table.limit(0)}).collect()
               if r.table_name == "raw"}
    assert profile["t"] == (5, 1, 3, 2, "a", 0, 2, None, None)
    assert profile["x"][:8] == (5, 1, 3, 2, "1.5", None, None, -1.0) and profile["x"][8] != profile["x"][8]
    empty = listings.column_profile({"none": table.limit(0)}).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0, 0, None, None, None, None, None)] * 2


def test_backfill_leaves_other_months_untouched(spark, tmp_path):
    old, new = rated(spark, (1, 1, 3.0, 0), (1, 2, 3.0, 1), (1, 2, 3.0, 1)), rated(spark, (2, 1, 4.0, 1), (2, 1, 4.0, 2))
    months.write_months(old, str(tmp_path))
    before = months.month_paths(spark, str(tmp_path))
    (tmp_path / "v=1" / "rating_year=2020" / "month_number=1").mkdir(parents=True)  # left by a stopped write
    for _ in range(2):
        months.backfill(old.union(new), new, str(tmp_path))
    after = months.month_paths(spark, str(tmp_path))
    assert {m for m in after if after[m] != before.get(m)} == {(2020, 2), (2020, 3)}
    assert_same_rows(spark_rows(months.read_months(spark, str(tmp_path), RATINGS)), spark_rows(old.union(new)))
