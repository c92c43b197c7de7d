"""Density clusters against a plain search over all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from centrum.plans.tasks import density_clusters_of


def plain_clusters(frame, reach=0.05):
    frame = frame.sort_values("reading_id")
    x = [((v - v.min()) / (v.max() - v.min()) * 2 - 1 if v.max() > v.min() else v * 0).to_numpy() for v in (frame.a, frame.b)]
    apart = (x[0][:, None] - x[0]) ** 2 + (x[1][:, None] - x[1]) ** 2
    near, ids = apart <= reach * reach, frame.reading_id.to_numpy()
    core = near.sum(axis=1) >= max(5, len(frame) / 200)
    cluster = np.where(core, np.arange(len(frame)), len(frame))
    while True:
        lowest = np.where(core, np.where(near & core, cluster, len(frame)).min(axis=1), len(frame))
        if np.array_equal(lowest, cluster):
            break
        cluster = lowest
    found = {}
    for at, own in enumerate(ids.tolist()):
        if not core[at]:
            to = np.where(core & near[at], apart[at], np.inf)
            cluster[at] = cluster[to.argmin()] if np.isfinite(to).any() else len(frame)
        found[own] = (int(ids[cluster[at]]) if cluster[at] < len(frame) else None, bool(core[at]))
    return found


def check(spark, frame):
    rows = density_clusters_of(spark.createDataFrame(frame).repartition(3)).collect()
    assert len(rows) == len(frame)
    found = {r.reading_id: (r.cluster, r.core) for r in rows}
    assert found == plain_clusters(frame)
    return found


@pytest.fixture(scope="module")
def scattered():
    """Two blobs joined by a thin bridge, a ring around another blob, strays, and a place with many readings."""
    rng = np.random.default_rng(4)
    turn = rng.uniform(0, 2 * np.pi, 500)
    xy = np.concatenate([
        rng.normal([0, 0], 0.12, (500, 2)), rng.normal([1.2, 0], 0.12, (400, 2)), np.column_stack([np.linspace(0, 1.2, 160), np.zeros(160)]),
        np.column_stack([np.cos(turn), np.sin(turn)]) * 0.5 + [3, 3] + rng.normal(0, 0.02, (500, 2)), rng.normal([3, 3], 0.1, (200, 2)),
        rng.uniform(-1, 4, (200, 2)), np.tile([[-0.9, 3.9]], (60, 1))]).round(2)
    return pd.DataFrame({"reading_id": rng.permutation(len(xy)) - 50, "a": xy[:, 0], "b": xy[:, 1]})


def test_few_or_equal_readings(spark):
    check(spark, pd.DataFrame({"reading_id": range(4), "a": 1.0, "b": 2.0}))
    check(spark, pd.DataFrame({"reading_id": range(9), "a": 1.0, "b": [2.0] * 6 + [3.0, 4.0, 2.09]}))
    empty = spark.createDataFrame([], "reading_id bigint, a double, b double")
    assert density_clusters_of(empty).count() == 0


def test_links_at_exactly_the_reach(spark):
    """Chains whose steps are about as long as the reach depend on the exact comparison."""
    steps = np.repeat(np.arange(41) * 0.05 - 1, 5)
    frame = pd.DataFrame({"reading_id": range(len(steps)), "a": steps, "b": np.where(np.arange(len(steps)) < 100, -1.0, 1.0)})
    check(spark, frame)
