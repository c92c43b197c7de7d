"""Properties of the fits whose exact values depend on random starts, on a sample scale."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from centrum.plans import models, per_source, tasks


def _measurements(spark, root) -> pd.DataFrame:
    m = spark.read.parquet(f"{root}/measurements.parquet").toPandas()
    return m.drop_duplicates("reading_id")


def _finite(df, cols):
    return df[np.isfinite(df[list(cols)].astype(float)).all(axis=1)]


def _assert_centres_are_means(points: np.ndarray, centres: np.ndarray, rel: float = 1e-3):
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    lab = d.argmin(axis=1)
    scale = np.abs(points).max(axis=0)
    for j, c in enumerate(centres):
        mine = points[lab == j]
        assert len(mine) > 0
        assert np.all(np.abs(mine.mean(axis=0) - c) <= rel * np.maximum(np.abs(c), scale * 1e-3))


def test_plain_centres_sit_at_their_means(spark, sf001):
    pts = _finite(_measurements(spark, sf001), ("a", "b"))[["a", "b"]].to_numpy()
    cs = tasks.plain_centres(spark, sf001).toPandas().sort_values("cluster")[["a", "b"]].to_numpy()
    assert len(cs) == 5 and len({tuple(c) for c in cs}) == 5
    _assert_centres_are_means(pts, cs)


def test_hotspot_shares_are_fatal_shares(spark, sf001, monkeypatch):
    m = _finite(_measurements(spark, sf001), ("a", "b"))
    m = m[m.label.fillna("").str.strip().str.len() > 0]
    pts = np.column_stack([m.a, m.b, (m.label.str.strip() == "Fatal").astype(float)])
    fits, fit = [], tasks.fit_kmeans
    monkeypatch.setattr(tasks, "fit_kmeans", lambda *args, **named: fits.append(fit(*args, **named)) or fits[-1])
    hot = tasks.fatal_hotspots(spark, sf001).toPandas()
    every = np.asarray(fits[0])
    nearest = ((pts[:, None, :] - every[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    shares = [pts[nearest == j, 2].mean() for j in range(len(every))]
    assert np.allclose(every[:, 2], shares, atol=1e-3)
    assert sorted(map(tuple, hot.to_numpy())) == sorted(tuple(c) for c in every if c[2] > 0.43)


def test_scaled_centres_restore_mean_c(spark, sf001):
    m = _finite(_measurements(spark, sf001), ("a", "b", "c"))
    lo, hi = m.c.min(), m.c.max()
    s = (m.c - lo) / (hi - lo) * 2 - 1
    pts = np.column_stack([m.a, m.b, s])
    cs = tasks.scaled_centres(spark, sf001).toPandas().sort_values("cluster")
    scaled = np.column_stack([cs.a, cs.b, (cs.c - lo) / (hi - lo) * 2 - 1])
    _assert_centres_are_means(pts, scaled)


def test_per_source_centres(spark, sf001):
    m = _finite(_measurements(spark, sf001), ("a", "b"))
    got = per_source.per_source_centres(spark, sf001).toPandas()
    assert set(got.source_id) == set(m.source_id)
    for sid, cs in got.groupby("source_id"):
        pts = m[m.source_id == sid][["a", "b"]].to_numpy()
        n_distinct = len({tuple(p) for p in pts})
        assert len(cs) == min(5, n_distinct)
        assert sorted(cs.cluster) == list(range(len(cs)))
        centres = cs[["a", "b"]].to_numpy()
        nearest = ((pts[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([pts[nearest == at].mean(axis=0) for at in range(len(centres))])
        assert np.all(np.abs(means - centres) <= 1e-3 * np.maximum(1, np.abs(means)))


@pytest.mark.parametrize("exact", [False, True])
def test_warm_start_matches_brute_force(spark, sf001, exact):
    got = (models.warm_start_repro if exact else models.warm_start_kmeans)(spark, sf001).toPandas()
    saved = spark.read.parquet(f"{sf001}/model_centres.parquet").toPandas().drop_duplicates(["model_id", "cluster"])
    m = _measurements(spark, sf001)
    for mid, cs in saved.groupby("model_id"):
        cs = cs.sort_values("cluster")
        dims = ["a", "b", "c"] if cs.c.notna().any() else ["a", "b"]
        pts = _finite(m[m.source_id == cs.source_id.iloc[0]], dims)[dims].to_numpy()
        centres = cs[dims].to_numpy(dtype=float)
        rounds, counts = 0, np.zeros(len(centres), dtype=int)
        for _ in range(20) if len(pts) else []:
            lab = ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            new = centres.copy()
            counts = np.bincount(lab, minlength=len(centres))
            for j in range(len(centres)):
                if counts[j] and exact:
                    new[j] = np.floor(pts[lab == j] * 1e6 + 0.5).sum(axis=0) / counts[j] / 1e6
                elif counts[j]:
                    new[j] = pts[lab == j].mean(axis=0)
            moved = np.sqrt(((new - centres) ** 2).sum(axis=1)).max()
            centres, rounds = new, rounds + 1
            if moved <= (0 if exact else 1e-4):
                break
        mine = got[got.model_id == mid].sort_values("cluster")
        assert (mine.rounds == rounds).all()
        assert list(mine.points) == list(counts)
        assert np.allclose(mine[dims].to_numpy(dtype=float), centres, rtol=1e-9, atol=1e-9)


def test_elbow_costs_bounded_by_total_scatter(spark, sf001):
    m = _finite(_measurements(spark, sf001), ("a", "b"))
    m = m[m.label.fillna("").str.strip().str.len() > 0]
    pts = np.column_stack([m.a, m.b, (m.label.str.strip() == "Fatal").astype(float)])
    scatter = ((pts - pts.mean(axis=0)) ** 2).sum()
    curve = tasks.elbow_curve(spark, sf001).toPandas().sort_values("k")
    assert list(curve.k) == list(range(2, 11))
    assert ((curve.cost >= 0) & (curve.cost <= scatter * (1 + 1e-9))).all()


def test_new_centres_are_matched_to_the_nearest_saved_ones(spark, sf0001):
    got = per_source.model_registry_diff(spark, sf0001).toPandas()
    saved = spark.read.parquet(f"{sf0001}/model_centres.parquet").toPandas().drop_duplicates(["model_id", "cluster"])
    m = _finite(_measurements(spark, sf0001), ("a", "b", "c"))
    assert len(got) and set(got.source_id) <= set(saved.source_id)
    for sid, new in got.groupby("source_id"):
        latest = saved[saved.source_id == sid].sort_values(["trained_at", "model_id"]).iloc[-1].model_id
        old = saved[saved.model_id == latest].sort_values("cluster")
        dims = ["a", "b", "c"] if old.c.notna().any() else ["a", "b"]
        dist = np.sqrt(((new[dims].to_numpy()[:, None] - old[dims].to_numpy(dtype=float)[None]) ** 2).sum(axis=2))
        assert (new.saved_model_id == latest).all()
        assert list(new.saved_cluster) == list(old.cluster.to_numpy()[dist.argmin(axis=1)])
        assert np.allclose(new["shift"], dist.min(axis=1), rtol=1e-9)
        mine = m[m.source_id == sid]
        lo, hi = mine.c.min(), mine.c.max()
        scaled = [np.column_stack([t.a, t.b, (t.c - lo) / (hi - lo) * 2 - 1]) for t in (mine, new)]
        _assert_centres_are_means(*scaled)
