"""Mergeable rating moments.

Counts, sums and sums of squares add up across groups, so ratings can be
reduced to one row per movie (or per user and movie) before a join or a
second grouping. That keeps a fan-out join (one rating credited to several
genres or catalog rows) from copying every rating, and it absorbs hot keys in
the map-side partial aggregate before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_moments(value: str = "rating", prefix: str = "") -> list[Column]:
    """Aggregates for a first-level group: n, sum and sum of squares."""
    v = F.col(value)
    return [F.count(F.lit(1)).alias(f"{prefix}n"),
            F.sum(v).alias(f"{prefix}s"),
            F.sum(v * v).alias(f"{prefix}q")]


def merged_moments(prefix: str = "", weight: Column | None = None) -> list[Column]:
    """Aggregates that combine partial moments; ``weight`` repeats a row."""
    n, s, q = F.col(f"{prefix}n"), F.col(f"{prefix}s"), F.col(f"{prefix}q")
    if weight is not None:
        n, s, q = n * weight, s * weight, q * weight
    return [F.sum(n).alias(f"{prefix}n"), F.sum(s).alias(f"{prefix}s"), F.sum(q).alias(f"{prefix}q")]


def mean_of(n: Column | str = "n", s: Column | str = "s") -> Column:
    n, s = F.col(n) if isinstance(n, str) else n, F.col(s) if isinstance(s, str) else s
    return s / n


def stddev_of(n: Column | str = "n", s: Column | str = "s", q: Column | str = "q") -> Column:
    """Sample (n - 1) deviation from moments; NULL for a single row.

    Ratings are multiples of a quarter in practice, so the sums are exact and
    the subtraction loses nothing; it is floored at zero against rounding.
    """
    n = F.col(n) if isinstance(n, str) else n
    s = F.col(s) if isinstance(s, str) else s
    q = F.col(q) if isinstance(q, str) else q
    m2 = F.greatest(q - s * s / n, F.lit(0.0))
    return F.when(n > 1, F.sqrt(m2 / (n - 1)))
