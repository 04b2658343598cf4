"""Quality checks agree with their SQL statements, and the gate fails on errors."""

import os

import pytest

from reelstats.jobs import checks
from reelstats.operators import quality
from reelstats.plans import oracle_sql
from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows

CASES = [
    ("check_not_null", oracle_sql.CHECK_NOT_NULL_SQL),
    ("check_unique", oracle_sql.CHECK_UNIQUE_SQL),
    ("check_accepted_values", oracle_sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", oracle_sql.CHECK_RELATIONSHIPS_SQL),
    ("quality_report", oracle_sql.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    df = getattr(checks, name)(spark, folder)
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


def test_report_has_23_rows_and_gate_fails(spark):
    rows = checks.quality_report(spark, data_dir("odd")).collect()
    assert len(rows) == 23
    statuses = {r["status"] for r in rows}
    assert "fail" in statuses and "pass" in statuses
    with pytest.raises(quality.QualityGateError):
        quality.gate(rows)


def test_gate_passes_on_warnings_only():
    rows = [{"relation": "r", "column_name": "c", "check_name": "relationships",
             "failures": 3, "status": "warn"}]
    quality.gate(rows)


@pytest.mark.parametrize("check", [checks.check_not_null, checks.quality_report])
def test_no_copy_of_the_ratings_stays(spark, check):
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file://")
    copies = lambda: {name for name in os.listdir(root) if name.startswith("staged-ratings")}
    before = copies()
    assert check(spark, data_dir("sf0.001")).count() >= 20
    assert copies() == before
