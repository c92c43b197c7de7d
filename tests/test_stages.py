"""The operator-level jobs on the smallest sample tables."""

from __future__ import annotations

import math

from centrum.operators import features
from centrum.operators.clean import drop_missing


def test_vectors_hold_the_features_in_order(spark):
    points = spark.createDataFrame([(1.0, 2.0, 3.0), (4.0, 5.0, 6.0)], "a double, b double, c double")
    assert [r[-1] for r in features.assemble(points, ["a", "b", "c"]).collect()] == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]


def test_missing_values_and_infinities(spark):
    rows = [(1, 1.0), (2, None), (3, float("nan")), (4, float("inf")), (5, float("-inf"))]
    assert [r.i for r in drop_missing(spark.createDataFrame(rows, "i int, a double"), ["a"]).orderBy("i").collect()] == [1, 4, 5]


def test_one_number_becomes_a_vector(spark):
    found = features.scalar_to_vector(spark.createDataFrame([(2.5,)], "c double"), "c").first()
    assert found.c_vec == [2.5]
