"""Request validation rules and the shape of the physical plans."""

from __future__ import annotations

from centrum.plans import models, reports

# Made-up requests, one per rule.
REQUESTS = [
    (1, 7, "centres", 3, None, None, None, None, ["a", "b"]),
    (2, 99, "centres", 3, None, None, None, None, ["a", "b"]),
    (3, 7, "centres", 3, None, None, None, None, ["a", "a"]),
    (4, 7, "centres", 3, None, None, None, None, ["a", "z"]),
    (5, None, "hotspots", 1, None, None, 0.4, "Fatal", ["a", "b", "label"]),
    (6, 7, "elbow", None, 1, 5, None, None, ["a", "b"]),
    (7, 7, "scaled_centres", 3, None, None, None, None, ["a", "b"]),
    (8, 7, "hotspots", 3, None, None, 0.4, "  ", ["a", "b", "label"]),
    (9, 7, "elbow", None, 6, 3, None, None, ["a", "b"]),
    (10, 7, "centres", 3, None, None, None, None, []),
]


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scoring_stays_in_the_jvm_and_prunes_the_scan(spark, sf0001):
    plan = _plan(models.score_readings(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan


def test_profiles_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.column_stats(spark, sf0001))
    assert "ReadSchema: struct<reading_id:bigint,a:double,b:double,c:double>" in plan


def test_usable_filters_reach_parquet(spark, sf0001):
    plan = _plan(reports.describe_features(spark, sf0001))
    assert "LessThan(a,Infinity)" in plan and "IsNotNull(c)" in plan
