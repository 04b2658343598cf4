"""Relational building blocks: projection, filters, joins, grouping, sorting.

Each takes and returns DataFrames and only adds nodes to the logical plan;
Catalyst decides pushdown, pruning, join strategy and partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType



def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve(df: DataFrame, name: str) -> str:
    """The column of ``df`` named ``name``, ignoring case."""
    for field in df.schema.fields:
        if field.name.lower() == name.lower():
            return field.name
    raise KeyError(f"no column {name!r} in {df.columns}")


def conform(df: DataFrame,
            spec: Mapping[str, tuple[str, Callable[[Column, DataType], Column]]]) -> DataFrame:
    """Select, convert and rename: ``{out: (source, convert)}``; others are dropped.

    Source names match case-insensitively; ``convert`` receives the column and
    its arrival type, so text and numeric inputs can both be handled.
    """
    cols = []
    for out, (src, convert) in spec.items():
        name = resolve(df, src)
        cols.append(convert(F.col(name), df.schema[name].dataType).alias(out))
    return df.select(*cols)


def tag_source(df: DataFrame, label: str, col: str = "src") -> DataFrame:
    """Add a constant column naming the row's input."""
    return df.withColumn(col, F.lit(label))


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(cond)


def within(df: DataFrame, col: str, lo: float = 0, hi: float = 5) -> DataFrame:
    """Keep values in ``[lo, hi]``, both ends inclusive."""
    return df.filter(F.col(col).between(lo, hi))


def drop_placeholder(df: DataFrame, col: str, value: str = "(no genres listed)") -> DataFrame:
    """Drop rows whose whole value is NULL or the placeholder."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != value))


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop the empty token that stray delimiters leave."""
    return df.filter(F.col(col) != "")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate same-shaped inputs by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def ordered(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Global sort (range-partitioned, so it scales past one task)."""
    return df.orderBy(*[_as_col(k) for k in keys])


def top_k(df: DataFrame, keys: Sequence[Column | str], k: int = 10) -> DataFrame:
    """First ``k`` rows of a sort; planned as a per-partition top-k merge."""
    return df.orderBy(*[_as_col(k) for k in keys]).limit(k)


def spread_join(rows: DataFrame, keyed: DataFrame, on: str, by: str, how: str = "inner", parts: int = 16) -> DataFrame:
    """Join ``rows`` with the few rows that ``keyed`` has for each key, when one key may hold much of ``rows``.

    The rows of a key are dealt into ``parts`` by column ``by``, and ``keyed`` is
    repeated for each part, so no task gets all rows of a frequent key. ``how``
    may be inner, left, left_semi or left_anti.
    """
    left = rows.withColumn("_part", F.coalesce(F.pmod(F.xxhash64(by), F.lit(parts)), F.lit(0)).cast("int"))
    right = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return left.join(right, [on, "_part"], how).drop("_part")
