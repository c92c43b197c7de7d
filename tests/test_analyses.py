"""The clustering analyses on an eight-point table whose answers can be worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from centrum.functions.columns import fatal_flag
from centrum.operators.features import index_labels
from centrum.operators.kmeans import check_k
from centrum.operators.stats import column_stats, describe
from centrum.plans.tasks import cluster_points, cluster_scaled, elbow_curve_of, label_hotspots, pick_elbow

# Two well separated groups of four points; three of the far group are Fatal.
ROWS = [(1, 0.0, 0.0, 10.0, "Ok"), (2, 0.0, 2.0, 20.0, "Ok"), (3, 2.0, 0.0, 30.0, "Ok"), (4, 2.0, 2.0, 40.0, "Ok"),
        (5, 10.0, 10.0, 70.0, "Fatal"), (6, 10.0, 12.0, 80.0, "Fatal"), (7, 12.0, 10.0, 90.0, "Fatal"),
        (8, 12.0, 12.0, 100.0, "Ok")]


@pytest.fixture(scope="module")
def points(spark):
    df = spark.createDataFrame(ROWS, "reading_id long, a double, b double, c double, label string")
    return df.withColumn("f", fatal_flag("label"))


def _sorted(df, cols):
    return sorted(tuple(round(r[c], 6) for c in cols) for r in df.collect())


def test_plain_centres(points):
    assert _sorted(cluster_points(points, ("a", "b"), 2), ["a", "b"]) == [(1.0, 1.0), (11.0, 11.0)]


def test_scaled_centres_restore_c_exactly(points):
    got = _sorted(cluster_scaled(points, 2), ["a", "b", "c"])
    assert got == [(1.0, 1.0, 25.0), (11.0, 11.0, 85.0)]


def test_stretched_centres_pin_the_extremes(points):
    got = _sorted(cluster_scaled(points, 2, restore="stretch", stretch_to=(10.0, 100.0)), ["a", "b", "c"])
    assert got == [(1.0, 1.0, 10.0), (11.0, 11.0, 100.0)]


def test_hotspots_report_the_fatal_share(points):
    got = _sorted(label_hotspots(points, 2), ["a", "b", "share"])
    assert got == [(11.0, 11.0, 0.75)]
    assert label_hotspots(points, 2, threshold=0.75).count() == 0


def test_elbow_cost_includes_the_label_coordinate(points):
    rows = elbow_curve_of(points, ("a", "b", "f"), 2, 2).collect()
    assert [(r["k"], round(r["cost"], 6)) for r in rows] == [(2, 16.75)]
    assert elbow_curve_of(points, ("a", "b", "f"), 5, 4).count() == 0


def test_k_below_two_is_refused():
    with pytest.raises(ValueError):
        check_k(1)


def test_column_stats_by_hand(points):
    row = column_stats(points, ["a"]).collect()[0]
    assert (row["count"], row["min"], row["max"], row["mean"]) == (8, 0.0, 12.0, 6.0)
    assert math.isclose(row["stddev"], math.sqrt(208 / 7))


def test_describe_is_typed(points):
    rows = {r["summary"]: r for r in describe(points, ["a", "b"]).collect()}
    assert rows["count"]["a"] == 8.0 and rows["max"]["b"] == 12.0


def test_labels_indexed_by_frequency(spark):
    # Made-up labels with padding, an empty value and a tie broken by text.
    df = spark.createDataFrame([(" Ok",), ("Ok ",), ("Fatal",), ("",), (None,), ("Zed",), ("Fatal",), ("Ok",)],
                               "label string")
    got = {r["label"]: r["idx"] for r in index_labels(df).collect()}
    assert got == {"Ok": 0.0, "Fatal": 1.0, "Zed": 2.0}


def test_constant_column_scales_to_the_middle_and_back(spark):
    df = spark.createDataFrame([(1, float(i), float(i % 2), 5.0) for i in range(6)],
                               "reading_id long, a double, b double, c double")
    got = cluster_scaled(df, 2).select("c").distinct().collect()
    assert [r["c"] for r in got] == [5.0]


def test_elbow_pick():
    assert pick_elbow([(2, 100.0), (3, 20.0), (4, 15.0), (5, 12.0)]) == 3
    assert pick_elbow([]) is None


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(i, float(i % 3), 0.0) for i in range(30)], "reading_id long, a double, b double")
    assert cluster_points(df.select("a", "b"), ("a", "b"), 5).count() == 3
    assert df.where(F.col("a") > 10).count() == 0
