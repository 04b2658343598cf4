"""What a delivery changes in the marts, told before dashboards show it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reelstats.plans.marts import CATALOG_KEY
from reelstats.plans.model import RatingModel
from reelstats.sources.files import point_table, publish_table, write_version

MART_KEYS = {
    "mart_top_movies": CATALOG_KEY, "mart_popularity_vs_quality": CATALOG_KEY,
    "mart_ratings_heatmap": ("rating_year", "month_number"), "mart_genre_performance": ("genre",),
    "mart_user_activity": ("user_id",),
}
KINDS = ("added", "removed", "changed", "unchanged")
#: Doubles that are closer than this count as equal: sums may be added up in another order.
TOLERANCE = 1e-9


def _equal(kind, old: Column, new: Column) -> Column:
    same = old.eqNullSafe(new)
    return same | F.coalesce(F.abs(old - new) < TOLERANCE, F.lit(False)) if isinstance(kind, DoubleType) else same


def row_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of both tables, the other columns as ``old`` and ``new``, and what happened to the row.

    NULL keys match each other. ``change`` is added, removed, changed or
    unchanged. Keys must be unique in each table.
    """
    values = [f for f in new.schema.fields if f.name not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*[f.name for f in values]).alias(name))
    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True)
    rows = both.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    equal = F.lit(True)
    for f in values:
        equal = equal & _equal(f.dataType, F.col("old")[f.name], F.col("new")[f.name])
    return rows.withColumn("change", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                           .when(equal, "unchanged").otherwise("changed"))


def publish_with_report(spark: SparkSession, model: RatingModel, warehouse: str) -> DataFrame:
    """Build new marts, report what they change, and then let them replace the published ones.

    Every mart is written first and compared as stored, while readers still see
    the published version. Each changed row goes to the table of the mart's name
    in ``mart_changes``, with its old and new values. All marts are replaced at
    the end, so a failure before leaves all of them as they were. Returns
    ``relation, rows_added, rows_removed, rows_changed, rows_unchanged``.
    """
    run_id, paths, report = uuid.uuid4().hex[:12], {}, []
    model.materialize(spark)
    for name, keys in MART_KEYS.items():
        paths[name] = write_version(model.relation(name), "marts", name, warehouse, run_id)
        rows = row_changes(spark.table(f"marts.{name}"), spark.read.parquet(paths[name]), keys)
        publish_table(spark, rows.filter(F.col("change") != "unchanged"), "mart_changes", name, warehouse, run_id)
        counts = {r["change"]: r["count"] for r in rows.groupBy("change").count().collect()}
        report.append((name, *[counts.get(kind, 0) for kind in KINDS]))
    model.discard_staged(spark)
    for name, path in paths.items():
        point_table(spark, "marts", name, warehouse, path)
    return spark.createDataFrame(report, ", ".join(["relation string", *[f"rows_{kind} bigint" for kind in KINDS]]))
