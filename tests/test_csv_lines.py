"""Parsing and classifying landed CSV lines, with made-up dirty lines."""

from __future__ import annotations

from centrum.plans.files import classified_lines, resent
from centrum.sources import csv_text
from centrum.sources.csv_text import inferred_types

# Made-up landed files: a padded 2-column file with dirty lines, a 3-column file, and a re-send.
FILES = [(1, 10, "landing/x/batch-1.csv", 2, "2025-03-01 00:00:00"),
         (2, 10, "landing/x/batch-2.csv", 3, "2025-03-02 00:00:00"),
         (3, 11, "landing/x/batch-3-resend.csv", 2, "2025-03-03 00:00:00")]
LINES_1 = ["a, b, LABEL\r", "0.1000, 2.0000 , Ok\r", "x, 2.0 , Ok", "NaN, 1.0 , Fatal", ", 1.0 , Ok",
           "0.5, 1.5", "0.5, 1.5 , Ok, extra", "", "a,b,LABEL", "# junk " + "z" * 50, "0.2, 3.0 , Fatal",
           "0.2, 3.0 , Fatal", "1e999, 1.0 , Ok", "0.3, 4.0 ,  "]
LINES_2 = ["a,b,c,LABEL", "0.1, 2.0, 300.0 , Fatal", "0.1, 2.0, Infinity , Fatal", "0.4, 5.0, 10 , Ok"]


def _tables(spark):
    files = spark.createDataFrame(FILES, "file_id long, source_id long, path string, dims int, landed_at string") \
        .selectExpr("file_id", "source_id", "path", "dims", "cast(landed_at as timestamp) as landed_at")
    rows = [(1, i + 1, line) for i, line in enumerate(LINES_1)] + [(2, i + 1, line) for i, line in enumerate(LINES_2)]
    rows += [(3, i + 1, line) for i, line in enumerate(LINES_1)]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    return files, lines


def test_line_classes(spark):
    files, lines = _tables(spark)
    got = {(r["file_id"], r["line_no"]): r for r in classified_lines(files, lines).collect()}
    classes = [got[(1, n)]["class"] for n in range(1, len(LINES_1) + 1)]
    assert classes == ["header", "accepted", "rejected", "rejected", "rejected", "rejected", "rejected",
                       "skipped", "skipped", "skipped", "accepted", "accepted", "rejected", "rejected"]
    first = got[(1, 2)]
    assert (first["a"], first["b"], first["c"], first["label"]) == (0.1, 2.0, None, "Ok")
    assert [got[(2, n)]["class"] for n in range(1, 5)] == ["header", "accepted", "rejected", "accepted"]
    assert got[(2, 4)]["c"] == 10.0
    assert got[(1, 6)]["reason"] == "field_count" and got[(1, 3)]["reason"] == "bad_number"
    assert got[(1, 14)]["reason"] == "empty_label"


def test_resent_file_found_and_confirmed(spark):
    files, lines = _tables(spark)
    assert [(r["file_id"], r["original_id"]) for r in resent(files, lines).collect()] == [(3, 1)]


def test_inferred_types(spark):
    _, lines = _tables(spark)
    got = {(r["file_id"], r["pos"]): (r["name"], r["type"]) for r in inferred_types(lines).collect()}
    assert got[(2, 1)] == ("a", "DOUBLE") and got[(2, 3)] == ("c", "DOUBLE")
    assert got[(2, 4)] == ("LABEL", "STRING")
    assert got[(1, 1)] == ("a", "STRING")


def test_files_with_text_in_a_feature_are_reported_and_not_loaded(spark):
    files = spark.createDataFrame([(1, 2), (2, 2), (3, 3)], "file_id long, dims int")
    # made-up files: columns in another order, a text value, a missing column
    texts = {1: ["b, a ,LABEL", "1.5, NaN , Ok\r", "", "# note", "2.5", "3, , "], 2: ["a,b,LABEL", "x,1,Ok"],
             3: ["a,b,LABEL", "1,2,Fatal"]}
    lines = spark.createDataFrame([(f, i + 1, t) for f, ts in texts.items() for i, t in enumerate(ts)],
                                  "file_id long, line_no int, line string")
    bad = csv_text.unloadable(files, csv_text.inferred_types(lines))
    assert {r.file_id: (r.missing, r.not_numeric) for r in bad.collect()} == {2: ([], ["a"]), 3: (["c"], [])}
    heads = csv_text.headers(lines, files).where("file_id = 1")
    rows = csv_text.typed_rows(lines, heads).orderBy("line_no").collect()
    assert [(r.line_no, str(r.a), r.b, r.c, r.label) for r in rows] == [
        (2, "nan", 1.5, None, "Ok"), (5, "None", 2.5, None, None), (6, "None", 3.0, None, None)]
