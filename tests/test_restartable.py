"""Restart guarantees of the incremental jobs, on the smallest sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from centrum.plans import files, incremental
from centrum.sources.csv_text import accepted_points


def _tables(spark, root, *names):
    return [spark.read.parquet(f"{root}/{n}.parquet") for n in names]


def test_resumed_run_skips_finished_tasks(spark, sf0001, tmp_path):
    (m,) = _tables(spark, sf0001, "measurements")
    first = {r["task"]: r for r in incremental.run_tasks(spark, m, str(tmp_path)).collect()}
    again = {r["task"]: r for r in incremental.run_tasks(spark, m, str(tmp_path)).collect()}
    assert not any(r["resumed"] for r in first.values())
    assert all(r["resumed"] for r in again.values())
    assert {t: r["rows"] for t, r in first.items()} == {t: r["rows"] for t, r in again.items()}


def test_merging_the_same_window_twice_adds_nothing(spark, sf0001, tmp_path):
    (m,) = _tables(spark, sf0001, "measurements")
    upper = m.agg(F.max("ingested_at")).first()[0]
    added = incremental.merge_run(spark, m, str(tmp_path), upper)
    assert added > 0
    assert incremental.merge_run(spark, m, str(tmp_path), upper) == 0
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.count() == table.select("reading_id").distinct().count() == added


def test_a_stopped_load_is_redone_without_duplicates(spark, sf0001, tmp_path):
    pf, pl = _tables(spark, sf0001, "point_files", "point_lines")
    state = str(tmp_path)
    # A batch that wrote part of its points and stopped before recording its files.
    partial = accepted_points(files.classified_lines(pf, pl)).limit(5)
    partial.write.parquet(f"{state}/points/batch=0")
    upper = pf.agg(F.max("landed_at")).first()[0]
    assert incremental.ingest_run(spark, pf, pl, state, upper) == pf.count()
    assert incremental.ingest_run(spark, pf, pl, state, upper) == 0
    got = incremental.loaded_points(spark, state)
    want = accepted_points(files.classified_lines(pf, pl))
    assert got.count() == want.count()
    assert got.select("file_id", "line_no").distinct().count() == want.count()
