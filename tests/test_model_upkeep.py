"""Silhouettes, retrained models, table versions and day profiles against plain NumPy."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from centrum.plans.per_source import silhouettes


def plain_silhouette(points, nearest):
    apart = ((points[:, None] - points) ** 2).sum(axis=2)
    scores = []
    for at, own in enumerate(nearest):
        mine = (nearest == own) & (np.arange(len(points)) != at)
        others = [apart[at, nearest == c].mean() for c in set(nearest) - {own}]
        scores.append((min(others) - apart[at, mine].mean()) / max(min(others), apart[at, mine].mean()) if mine.any() else 0)
    return np.mean(scores)


def test_silhouettes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    fits = {1: rng.normal([[5, 900]] * 60, 1).round(2), 2: np.repeat(rng.normal(0, 1, (3, 2)), 4, axis=0), 3: np.ones((5, 2)),
            4: np.array([[0.0, 0.0], [3.0, 0.0], [3.0, 1.0]])}
    rows, centres, expected = [], [], {}
    for group, points in fits.items():
        own = np.unique(points, axis=0)[:4 if group == 1 else 3 if group == 2 else 2]
        apart = ((points[:, None] - own) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        rows += [(group, p.tolist(), int(c), float(d)) for p, c, d in zip(points, nearest, apart.min(axis=1))]
        centres.append((group, own.tolist()))
        expected[group] = plain_silhouette(points, nearest) if len(set(nearest)) > 1 else None
    assigned = spark.createDataFrame(rows, "g int, x array<double>, cluster int, dist2 double").repartition(3)
    found = silhouettes(assigned, spark.createDataFrame(centres, "g int, centres array<array<double>>"), ["g"]).collect()
    assert expected[3] is None and expected[2] == 1
    for g, value in map(tuple, found):
        assert value is None if expected[g] is None else abs(value - expected[g]) < 1e-6
