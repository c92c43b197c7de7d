"""The CSV reader on padded files with a header."""

from __future__ import annotations

from centrum.sources.csv_text import csv_scan


def test_types_are_inferred_and_padding_goes(spark, tmp_path):
    (tmp_path / "points.csv").write_text("a,b,LABEL\n0.1000, 2.0000 , Ok\n-0.5000, 3.2500 , Fatal\n")
    found = csv_scan(spark, str(tmp_path))
    assert found.dtypes == [("a", "double"), ("b", "double"), ("LABEL", "string")]
    assert sorted(map(tuple, found.collect())) == [(-0.5, 3.25, "Fatal"), (0.1, 2.0, "Ok")]


def test_a_given_schema_turns_bad_numbers_into_null(spark, tmp_path):
    (tmp_path / "points.csv").write_text("a, b, LABEL\nx, 2.0 , Ok\n")
    assert [tuple(r) for r in csv_scan(spark, str(tmp_path), "a double, b double, LABEL string").collect()] == [
        (None, 2.0, "Ok")]
