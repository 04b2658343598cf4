"""Cleaning: typed staging relations and the unified ratings.

Staging never drops a row: malformed values become NULL. Unification keeps
complete ratings in range, with repeats, and tags each with its input.
All of it is row-local (no shuffle), so it fuses into the scan's stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    parse_timestamp,
    strip_year,
    to_double,
    to_integer,
    trailing_year,
    trim_spaces,
)
from reelstats.operators.relational import conform, require, tag_source, union_all, within

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rating_ts")
UNIFIED_COLUMNS = RATING_COLUMNS + ("src",)
NO_GENRES = "(no genres listed)"


def clean_movies(raw: DataFrame) -> DataFrame:
    """Catalog: 32-bit id, title without its first year, trimmed genres, year.

    Title and release year both read the raw title: the year is taken only
    from parentheses that close it, the title loses only the first
    parenthesised four-digit number.
    """
    return conform(raw, {
        "movie_id": ("movieId", lambda c, t: to_integer(c, t, "int")),
        "title": ("title", lambda c, t: trim_spaces(strip_year(c))),
        "genres": ("genres", lambda c, t: trim_spaces(c)),
        "release_year": ("title", lambda c, t: trailing_year(c)),
    })


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Ratings typed with lenient conversions; columns may arrive as text."""
    return conform(raw, {
        "user_id": ("userId", lambda c, t: to_integer(c, t, "bigint")),
        "movie_id": ("movieId", lambda c, t: to_integer(c, t, "bigint")),
        "rating": ("rating", lambda c, t: to_double(c, t)),
        "rating_ts": ("tstamp", lambda c, t: parse_timestamp(c)),
    })


def valid_rating(lo: float = 0, hi: float = 5) -> Column:
    """The unification filter as one predicate."""
    cond = F.col("rating").between(lo, hi)
    for c in RATING_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def counted(df: DataFrame, label: str) -> DataFrame:
    """Record how many staged rows a cohort delivered, as a query metric.

    The metric node also fixes where the validity filter runs: above it, on
    the already converted columns. Without it the optimizer would substitute
    the conversion expressions into the filter and push that below the
    projection, so every timestamp would be parsed twice.
    """
    return df.observe(f"staged_rows_{label}_{uuid.uuid4().hex[:8]}",
                      F.count(F.lit(1)).alias("rows"))


def unify_ratings(cohorts: Mapping[str, DataFrame], lo: float = 0, hi: float = 5) -> DataFrame:
    """Tag each cleaned cohort with its name, concatenate, keep valid rows.

    No deduplication: repeated rows and re-ratings stay.
    """
    tagged = [counted(tag_source(df.select(*RATING_COLUMNS), label), label)
              for label, df in cohorts.items()]
    return within(require(union_all(tagged), RATING_COLUMNS), "rating", lo, hi)


def rejection_reason(lo: float = 0, hi: float = 5) -> Column:
    """Why unification drops a row; NULL when the row is kept."""
    return (F.when(F.col("user_id").isNull(), "null_user_id")
            .when(F.col("movie_id").isNull(), "null_movie_id")
            .when(F.col("rating").isNull(), "null_rating")
            .when(F.col("rating_ts").isNull(), "null_rating_ts")
            .when((F.col("rating") < lo) | (F.col("rating") > hi), "rating_out_of_range"))


def quarantine(cohorts: Mapping[str, DataFrame], lo: float = 0, hi: float = 5) -> DataFrame:
    """Staging rows that unification drops, each with the first reason."""
    tagged = union_all([counted(tag_source(df.select(*RATING_COLUMNS), label), label)
                        for label, df in cohorts.items()])
    return (tagged.withColumn("reason", rejection_reason(lo, hi))
            .filter(F.col("reason").isNotNull())
            .select("src", *RATING_COLUMNS, "reason"))
