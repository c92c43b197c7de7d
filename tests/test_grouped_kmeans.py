"""The grouped k-means engine against a brute-force NumPy Lloyd iteration."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import centrum.operators.grouped_kmeans as grouped
from centrum.operators.grouped_kmeans import GroupedKMeans, centres_table
from centrum.operators.shared_fits import assigned, distances, sums_by


@pytest.fixture(autouse=True, params=["together", "sliced"])
def at_once(request, monkeypatch):
    """Run every test with all groups advanced together and one at a time."""
    if request.param == "sliced":
        monkeypatch.setattr(grouped, "GROUPS_AT_ONCE", 1)
    return request.param


def _points(spark, groups):
    rows = [(g, i, [float(v) for v in p]) for g, pts in groups.items() for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "g long, _id long, x array<double>")


def _lloyd(points, start, rounds, scale=None):
    centres = np.array(start, dtype=float)
    pts = np.array(points, dtype=float)
    for _ in range(rounds):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(len(centres)):
            m = lab == j
            if m.any():
                if scale:
                    s = np.floor(pts[m] * scale + 0.5).sum(axis=0)
                    centres[j] = s / m.sum() / scale
                else:
                    centres[j] = pts[m].mean(axis=0)
    return centres


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(7)
    big = np.concatenate([rng.normal(0, 1, (200, 2)), rng.normal(8, 1, (200, 2)), rng.normal([0, 8], 1, (150, 2))])
    return {
        1: big.round(4).tolist(),
        2: (rng.normal(3, 2, (60, 2))).round(4).tolist(),
        3: [[1.0, 1.0]] * 10 + [[2.0, 2.0]] * 5 + [[9.0, 9.0]],   # three distinct points, many repeats
    }


def test_fixed_point_rounds_match_brute_force(spark, groups):
    pts = _points(spark, groups)
    engine = GroupedKMeans(pts, "g", 2, 3)
    state = engine.first_distinct(pts.select("g").distinct().withColumn("k", F.lit(3)))
    firsts = {r["g"]: [list(c) for c in r["centres"]] for r in state.collect()}
    assert firsts[3] == [[1.0, 1.0], [2.0, 2.0], [9.0, 9.0]]
    final = {r["g"]: r["centres"] for r in engine.run(state, max_iter=5, tol=None, update="fixed").collect()}
    for g, pts_g in groups.items():
        want = _lloyd(pts_g, firsts[g], 5, scale=1e6)
        assert np.allclose(np.array(final[g]), want, rtol=0, atol=1e-12)


def test_kmeans_parallel_fit_converges_to_means(spark, groups):
    pts = _points(spark, groups)
    engine = GroupedKMeans(pts, "g", 2, 3)
    ks = pts.select("g").distinct().withColumn("k", F.lit(5))
    state = engine.run(engine.kmeans_parallel(ks, seed=1), max_iter=50, tol=1e-9)
    assigned = engine.assign(state).toPandas()
    centres = {(r["g"], r["cluster"]): np.array(r["centre"]) for r in centres_table(state, "g").collect()}
    assert sum(1 for g, _ in centres if g == 3) == 3
    assert sum(1 for g, _ in centres if g == 1) == 5
    for (g, c), centre in centres.items():
        mine = assigned[(assigned.g == g) & (assigned.cluster == c)]
        if len(mine):
            assert np.allclose(np.stack(mine.x.to_numpy()).mean(axis=0), centre, atol=1e-6)
    assert len(assigned) == sum(len(v) for v in groups.values())
    assert assigned[assigned.g == 3].dist2.sum() == 0.0


def test_every_point_goes_to_its_nearest_centre(spark, groups):
    pts = _points(spark, groups)
    engine = GroupedKMeans(pts, "g", 2, 3)
    state = engine.run(engine.kmeans_parallel(pts.select("g").distinct().withColumn("k", F.lit(4)), seed=3))
    cs = {r["g"]: np.array(r["centres"]) for r in state.collect()}
    for r in engine.assign(state).collect():
        d = ((cs[r["g"]] - np.array(r["x"])) ** 2).sum(axis=1)
        assert r["cluster"] == int(d.argmin())
        assert abs(r["dist2"] - d.min()) < 1e-9


def test_result_depends_neither_on_slices_nor_on_partitions(spark, groups, monkeypatch):
    found = []
    for at_once, partitions in ((100, 1), (1, 7), (2, 3)):
        monkeypatch.setattr(grouped, "GROUPS_AT_ONCE", at_once)
        pts = _points(spark, groups).repartition(partitions)
        engine = GroupedKMeans(pts, "g", 2)
        state = engine.run(engine.kmeans_parallel(pts.select("g").distinct().withColumn("k", F.lit(4)), seed=1))
        found.append({r["g"]: np.array(r["centres"]) for r in state.collect()})
    for other in found[1:]:
        assert other.keys() == found[0].keys()
        assert all(np.allclose(other[g], found[0][g], rtol=0, atol=1e-9) for g in other)


def test_start_points_reach_the_driver_per_model_not_per_reading(spark, monkeypatch):
    """A group with fewer distinct points than centres must not send its readings to the driver."""
    pts = spark.range(20_000).selectExpr("id % 50 as g", "id as _id", "array(double(id % 3), 0d) as x").repartition(8)
    collected = []
    collect = type(pts).collect
    monkeypatch.setattr(type(pts), "collect", lambda self: collected.append(collect(self)) or collected[-1])
    monkeypatch.setattr(grouped, "GROUPS_AT_ONCE", 100)
    state = GroupedKMeans(pts, "g", 2).first_distinct(pts.select("g").distinct().withColumn("k", F.lit(5)))
    assert {len(r["centres"]) for r in collect(state)} == {3}
    assert max(map(len, collected)) <= 50 * 5


def test_large_values_are_summed_exactly(spark):
    """Sums of millionths beyond what a double holds."""
    values = [12_345_678.0 + i / 1e6 for i in range(0, 9000, 3)]
    pts = spark.createDataFrame([(1, i, [v]) for i, v in enumerate(values)], "g long, _id long, x array<double>").coalesce(1)
    engine = GroupedKMeans(pts, "g", 1, 1)
    found, _ = engine._round_sums([{"key": (1,), "centres": [[0.0]]}], "fixed", 1e6)
    assert int(found.first()["_s0"]) == sum(int(np.floor(v * 1e6 + 0.5)) for v in values)


def test_nearest_centres_and_sums_equal_plain_ones():
    rng = np.random.default_rng(3)
    x, centres = rng.normal(size=(20_000, 3)).round(1), rng.normal(size=(9, 3)).round(1)
    centres[4] = centres[2]
    apart = distances(x, centres)
    nearest, least = assigned(x, centres)
    assert np.array_equal(nearest, apart.argmin(axis=1)) and np.array_equal(least, apart.min(axis=1))
    whole, expected = rng.integers(-2**48, 2**48, (len(x), 2)), np.zeros((9, 2), np.int64)
    np.add.at(expected, nearest, whole)
    assert np.array_equal(sums_by(nearest, whole, 9), expected)
