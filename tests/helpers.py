"""Shared test helpers: data folders, DuckDB statements and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("movies", "user_rating_history", "ratings_for_additional_users")


def data_dir(scale: str) -> str:
    """Folder of one data scale (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), places)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, places: int = 6, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), doubles to ``places`` decimals."""
    a, e = normalise(actual, places), normalise(expected, places)
    if ordered:
        assert a == e, _diff(a, e)
        return
    ca, ce = Counter(a), Counter(e)
    assert ca == ce, _diff(a, e)


def _diff(a, e) -> str:
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:5]
    missing = list((ce - ca).elements())[:5]
    return f"{len(a)} vs {len(e)} rows; unexpected {extra}; missing {missing}"
