"""Declarative data-quality checks and the report that gates a run.

A check names a relation, a column, a kind and a severity. Each kind has an
operator that returns its violations as a DataFrame, and a counting form used
by the report: all not-null checks of one relation share a single
aggregation pass, and the relationship check counts orphan ratings from
per-movie counts instead of joining every rating to the catalog.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.relational import spread_join

# The accepted rating scale: half steps from 0.5 to 5.0.
HALF_STEP_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


@dataclass(frozen=True)
class Check:
    relation: str
    column: str
    kind: str
    severity: str = "error"
    values: tuple = ()
    parent: tuple[str, str] | None = None


def _not_null(relation: str, *columns: str) -> list[Check]:
    return [Check(relation, c, "not_null") for c in columns]


# The project's declared checks: 20 not-null, one unique, one accepted-values
# and one relationship check, which only warns.
DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _not_null("stg_movies", "movie_id")
    + [Check("stg_movies", "movie_id", "unique")]
    + _not_null("stg_user_rating_history", "movie_id", "user_id", "rating_ts")
    + _not_null("stg_ratings_for_additional_users", "movie_id", "user_id", "rating_ts")
    + _not_null("int_ratings_unified", "movie_id", "user_id", "rating_ts", "rating")
    + [Check("int_ratings_unified", "rating", "accepted_values", values=HALF_STEP_SCALE),
       Check("int_ratings_unified", "movie_id", "relationships", severity="warn",
             parent=("stg_movies", "movie_id"))]
    + _not_null("int_movie_kpi", "movie_id")
    + _not_null("mart_top_movies", "movie_id")
    + _not_null("mart_popularity_vs_quality", "movie_id")
    + _not_null("mart_ratings_heatmap", "rating_year", "month_number", "month_name", "total_ratings")
    + _not_null("mart_user_activity", "user_id")
    + _not_null("mart_genre_performance", "genre")
)

REPORT_COLUMNS = ("relation", "column_name", "check_name", "severity", "failures", "status")


class QualityGateError(RuntimeError):
    """Raised when an error-severity check has violations."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        names = ", ".join(f"{r}.{c} {k} ({n})" for r, c, k, n in failed)
        super().__init__(f"data-quality checks failed: {names}")


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted set, with row counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


def parent_keys(parent: DataFrame, field: str) -> DataFrame:
    return parent.select(F.col(field).cast("bigint").alias("_key")).filter(F.col("_key").isNotNull()).distinct()


def missing_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys without a parent, with their row counts.

    Child rows are counted per key before the anti join, so the join sees
    one row per key however skewed the keys are.
    """
    counts = (child.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(parent_keys(parent, field), F.col(col) == F.col("_key"), "left_anti")


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, repeats kept.

    The orphan keys are found on per-key counts first; the rows are then
    picked with a semi join against that key set, in which no task gets all
    rows of a frequent key.
    """
    return spread_join(child, missing_keys(child, col, parent, field).select(col), col,
                       by=next((c for c in child.columns if c != col), col), how="left_semi").select(child.columns)


def null_counts(relations: Mapping[str, DataFrame],
                checks: Sequence[Check] = DECLARED_CHECKS,
                shared: Mapping[str, tuple[DataFrame, Column]] | None = None) -> DataFrame:
    """(relation, column_name, null_rows) for every not-null check.

    One aggregation per relation counts all its declared columns at once.
    Relations listed in ``shared`` as (base, condition) are row filters over a
    common base; all of them are counted in a single pass over that base.
    """
    by_relation: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_relation.setdefault(c.relation, []).append(c.column)
    shared = shared or {}
    groups: list[tuple[DataFrame, list[tuple[str, str, Column]]]] = []
    bases: dict[int, int] = {}
    for relation, columns in by_relation.items():
        if relation in shared:
            base, cond = shared[relation]
            if id(base) not in bases:
                bases[id(base)] = len(groups)
                groups.append((base, []))
            groups[bases[id(base)]][1].extend((relation, c, cond) for c in columns)
        else:
            groups.append((relations[relation], [(relation, c, F.lit(True)) for c in columns]))
    parts = []
    for base, items in groups:
        counts = base.agg(*[F.count_if(cond & F.col(c).isNull()).alias(f"n{i}")
                            for i, (_, c, cond) in enumerate(items)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("relation"), F.lit(c).alias("column_name"),
                     F.col(f"n{i}").cast("bigint").alias("null_rows"))
            for i, (r, c, _) in enumerate(items)])).alias("r")).select("r.*"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _failures(check: Check, relations: Mapping[str, DataFrame]) -> DataFrame:
    df = relations[check.relation]
    if check.kind == "unique":
        n = unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "accepted_values":
        n = accepted_values(df, check.column, check.values).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "relationships":
        parent_rel, field = check.parent
        n = missing_keys(df, check.column, relations[parent_rel], field).agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("failures"))
    else:
        raise ValueError(f"unknown check kind {check.kind}")
    return n.select(F.lit(check.relation).alias("relation"), F.lit(check.column).alias("column_name"),
                    F.lit(check.kind).alias("check_name"), F.lit(check.severity).alias("severity"),
                    F.col("failures").cast("bigint").alias("failures"))


def run_checks(relations: Mapping[str, DataFrame],
               checks: Sequence[Check] = DECLARED_CHECKS,
               shared: Mapping[str, tuple[DataFrame, Column]] | None = None) -> DataFrame:
    """One row per check: failures and pass / warn / fail status."""
    nulls = (null_counts(relations, checks, shared)
             .select("relation", "column_name", F.lit("not_null").alias("check_name"),
                     F.lit("error").alias("severity"), F.col("null_rows").alias("failures")))
    others = [_failures(c, relations) for c in checks if c.kind != "not_null"]
    report = reduce(lambda a, b: a.unionByName(b), [nulls] + others)
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return report.withColumn("status", status).select(*REPORT_COLUMNS)


def gate(report_rows: Sequence) -> None:
    """Fail on any error-severity violation; warnings pass."""
    failed = [(r["relation"], r["column_name"], r["check_name"], r["failures"])
              for r in report_rows if r["status"] == "fail"]
    if failed:
        raise QualityGateError(failed)
