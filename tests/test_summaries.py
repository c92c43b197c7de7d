"""Elbow curves from stored summaries and k-means without strays, against plain NumPy."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from centrum.operators.summaries import summarise
from centrum.plans.monthly_elbow import SUMMARY, elbow_curves, store_month_summaries
from centrum.plans.tasks import trimmed_centres_of


@pytest.fixture(scope="module")
def readings():
    """Three months of readings in six spots, with a few strays very far away."""
    rng = np.random.default_rng(5)
    spot = rng.integers(0, 6, 3000)
    xy = np.column_stack([spot % 2, spot * 2.0]) + rng.normal(0, 0.15, (3000, 2))
    xy[:12] = rng.normal(0, 1, (12, 2)) + [5e4, -2e5]
    return pd.DataFrame({"reading_id": rng.permutation(3000), "a": xy[:, 0], "b": xy[:, 1],
                         "ts": [datetime.datetime(2025, m, 28, 23, 59) for m in np.array([1, 2, 4])[rng.integers(0, 3, 3000)]],
                         "label": np.where(rng.random(3000) < 0.3, "Fatal", "Ok")})


def exact_cost(x, centres):
    return ((x[:, None] - np.asarray(centres)) ** 2).sum(axis=2).min(axis=1).sum()


def test_monthly_curves_match_the_points(spark, readings, tmp_path):
    path = str(tmp_path / "summaries")
    odd = readings.head(3).assign(reading_id=[9000, 9001, 9002], a=[np.nan, np.inf, 1.0], label=["Ok", "Ok", " "])
    store_month_summaries(spark.createDataFrame(pd.concat([readings, readings.tail(100), odd])), path)
    curves = elbow_curves(spark.read.schema(SUMMARY).parquet(path)).collect()
    assert {(r.month.month, r.k) for r in curves} == {(m, k) for m in (1, 2, 4) for k in range(2, 11)}
    x = np.column_stack([readings.a, readings.b, readings.label == "Fatal"]).astype(float)
    months = readings.ts.dt.month.to_numpy()
    for row in curves:
        seen = x[months <= row.month.month]
        assert row.points == len(seen) and len(row.centres) <= row.k
        assert row.cost == pytest.approx(exact_cost(seen, row.centres), rel=0.05)
    last = {r.k: r.cost for r in curves if r.month.month == 4}
    assert last[10] < 0.2 * last[4]

    # a month that is loaded again replaces its own summary only
    again = readings[readings.ts.dt.month == 4].head(50)
    store_month_summaries(spark.createDataFrame(again), path)
    counts = {r.period % 12 + 1: r.n for r in spark.read.schema(SUMMARY).parquet(path).groupBy("period").agg({"n": "sum"})
              .withColumnRenamed("sum(n)", "n").collect()}
    assert counts == {1: (months == 1).sum(), 2: (months == 2).sum(), 4: 50}


def test_no_readings_give_no_curves(spark, readings, tmp_path):
    store_month_summaries(spark.createDataFrame(readings).limit(0), str(tmp_path / "none"))
    assert elbow_curves(spark.createDataFrame([], SUMMARY)).count() == 0


def test_merging_cells_keeps_the_totals(spark, readings):
    points = spark.createDataFrame(readings).selectExpr("reading_id", "a", "b", "month(ts) as month")
    cells = summarise(points, ("a", "b"), "month", "reading_id", most=250).toPandas()
    assert cells.groupby("period").size().max() <= 250
    for month, mine in cells.groupby("period"):
        x = readings.loc[readings.ts.dt.month == month, ["a", "b"]].to_numpy()
        means, n = np.stack(mine.x), mine.n.to_numpy()
        assert n.sum() == len(x)
        assert np.allclose(n @ means, x.sum(axis=0))
        assert n @ (means ** 2).sum(axis=1) + mine.squares.sum() == pytest.approx((x ** 2).sum())


def check_trimmed(frame, rows, k=5):
    x, ids = frame[["a", "b"]].to_numpy(), frame.reading_id.to_numpy()
    centres = np.array([[r.a, r.b] for r in rows])
    apart = ((x[:, None] - centres) ** 2).sum(axis=2)
    kept = np.lexsort([ids, apart.min(axis=1)])[:len(x) - len(x) // 10]
    nearest = apart.argmin(axis=1)[kept]
    assert len(rows) == k
    for at, row in enumerate(rows):
        mine = x[kept][nearest == at]
        assert row.points == len(mine) >= len(x) / 100
        assert np.all(np.abs(mine.mean(axis=0) - centres[at]) <= 1e-3 * np.maximum(1, np.abs(mine.mean(axis=0))))


def test_strays_do_not_pull_centres(spark, readings):
    frame = readings[readings.b.lt(9)]
    rows = trimmed_centres_of(spark.createDataFrame(frame).repartition(5)).orderBy("cluster").collect()
    check_trimmed(frame, rows)
    assert max(abs(r.b) for r in rows) < 10


def test_equal_distances_leave_out_higher_ids(spark):
    """Most readings share a few places, so the limit falls among very many equal distances."""
    place = np.array([[0, 0], [0, 4], [4, 0], [4, 4], [8, 8], [8, 9]])[np.arange(30_000) % 6].astype(float)
    frame = pd.DataFrame({"reading_id": np.arange(30_000)[::-1] - 500, "a": place[:, 0], "b": place[:, 1]})
    check_trimmed(frame, trimmed_centres_of(spark.createDataFrame(frame)).orderBy("cluster").collect())


def test_few_places_give_few_centres(spark):
    frame = pd.DataFrame({"reading_id": range(40), "a": [1.0, 2.0] * 20, "b": 0.0})
    check_trimmed(frame, trimmed_centres_of(spark.createDataFrame(frame)).orderBy("cluster").collect(), k=2)
    assert trimmed_centres_of(spark.createDataFrame(frame).limit(0)).count() == 0
