"""Backtests and intervals of hotspots against plain NumPy fits."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from centrum.plans.hotspot_checks import backtest, share_intervals


def plain_fit(points: np.ndarray) -> np.ndarray:
    """Five rounds from the first five different points, with whole millionths."""
    centres = np.array(list(dict.fromkeys(map(tuple, points)))[:5])
    for _ in range(5):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for at in np.unique(nearest):
            mine = points[nearest == at]
            centres[at] = np.floor(mine * 1e6 + 0.5).astype(np.int64).sum(axis=0) / len(mine) / 1e6
    return centres


def flat_nearest(points, centres):
    return ((points[:, None, :2] - centres[None, :, :2]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.fixture(scope="module")
def readings():
    """Four months of readings of 12 machines in three spots, of which one is mostly Fatal."""
    rng = np.random.default_rng(3)
    spot = rng.integers(0, 3, 900)
    xy = np.array([[0.0, 1.0], [0.5, 9.0], [-0.5, 5.0]])[spot] + rng.normal(0, 0.2, (900, 2))
    source = rng.integers(0, 12, 900)
    fatal = rng.random(900) < np.where(spot == 1, 0.5 + 0.04 * source, 0.1)
    month = np.array([1, 2, 4, 5])[rng.integers(0, 4, 900)]
    return pd.DataFrame({
        "reading_id": rng.permutation(900), "source_id": source, "a": xy[:, 0].round(4), "b": xy[:, 1].round(4),
        "ts": [datetime.datetime(2025, m, d, 23, 30) for m, d in zip(month, rng.integers(1, 31 - 3, 900))],
        "label": np.where(fatal, " Fatal", "Ok ")})


def with_odd_rows(spark, frame):
    odd = frame.head(3).copy()
    odd["reading_id"], odd["a"] = [2000, 2001, 2002], [np.nan, np.inf, 0.0]
    odd["label"] = ["Fatal", "Fatal", " "]
    return spark.createDataFrame(pd.concat([frame, frame.tail(200), odd])).repartition(4)


def test_each_month_is_judged_by_the_months_before(spark, readings):
    found = {r.month: r for r in backtest(with_odd_rows(spark, readings)).collect()}
    assert sorted(found) == [datetime.date(2025, m, 1) for m in (2, 4, 5)]
    readings = readings.sort_values("reading_id")
    points = np.column_stack([readings.a, readings.b, readings.label.str.strip() == "Fatal"]).astype(float)
    months = readings.ts.dt.month.to_numpy()
    for month, row in found.items():
        centres = plain_fit(points[months < month.month])
        own = points[months == month.month]
        flagged = centres[flat_nearest(own, centres), 2] > 0.43
        hits = int((flagged & (own[:, 2] == 1)).sum())
        assert (row.points, row.fatal, row.flagged, row.hits) == (len(own), own[:, 2].sum(), flagged.sum(), hits)
        assert row.precision == hits / flagged.sum() and row.recall == hits / own[:, 2].sum() and hits > 20
    early = readings[readings.ts.dt.month < 5]
    assert {r.month: r for r in backtest(spark.createDataFrame(early)).collect()} == {
        m: r for m, r in found.items() if m.month < 5}
    assert backtest(spark.createDataFrame(readings).limit(0)).count() == 0


def test_intervals_allow_for_machines(spark, readings):
    found = share_intervals(with_odd_rows(spark, readings)).collect()
    readings = readings.sort_values("reading_id")
    points = np.column_stack([readings.a, readings.b, readings.label.str.strip() == "Fatal"]).astype(float)
    centres = plain_fit(points)
    nearest, source = flat_nearest(points, centres), readings.source_id.to_numpy()
    assert [r.cluster for r in found] == [at for at, c in enumerate(centres) if c[2] > 0.43] and found
    weights = np.random.default_rng(9).poisson(1.0, (40_000, 12))
    for row in found:
        mine = nearest == row.cluster
        assert row.points == mine.sum()
        if not row.points:
            assert row.share is row.low is row.high is None
            continue
        n = np.bincount(source[mine], minlength=12)
        fatal = np.bincount(source[mine], weights=points[mine, 2], minlength=12)
        total = weights @ n
        shares = (weights @ fatal)[total > 0] / total[total > 0]
        assert np.isclose(row.share, fatal.sum() / n.sum())
        for end, bounds in ((row.low, (0.01, 0.04)), (row.high, (0.96, 0.99))):
            low, high = np.quantile(shares, bounds)
            assert low <= end <= high
    assert share_intervals(spark.createDataFrame(readings).where("label = 'Ok '")).count() == 0
