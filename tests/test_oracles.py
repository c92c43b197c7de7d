"""Every deterministic job against its DuckDB statement, on a sample scale and on the odd tables."""

from __future__ import annotations

import pytest

from centrum.plans import ( files_sql, incremental,
                           reports_sql)
from tests.oracle import assert_same, duck

SAME_AS = [
    (incremental.partitioned_points_table, reports_sql.CLEAN_POINTS_SQL),
    (incremental.merge_new_readings, reports_sql.CLEAN_POINTS_SQL),
    (incremental.incremental_file_ingest, files_sql.INGEST_POINT_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", SAME_AS, ids=[j.__name__ for j, _ in SAME_AS])
def test_restartable_tables_hold_the_batch_rows(spark, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    if "day" in got.columns:
        got = got.drop(columns=["day"])
    assert_same(got, duck(sf001, sql))
