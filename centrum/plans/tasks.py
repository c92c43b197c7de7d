"""The four clustering analyses over the measurement feed, with MLlib k-means.

* plain centres: k centres of unscaled ``(a, b)``;
* scaled centres: ``c`` scaled to [-1, 1] so its large range does not dominate,
  centres reported with ``c`` back in original units (true inverse, or the
  "stretched" variant that maps the centres' range onto fixed bounds);
* Fatal hotspots: clusters of ``(a, b, Fatal indicator)`` whose Fatal share
  exceeds a threshold;
* elbow curve: clustering cost for each k of a range.

Each analysis has a DataFrame-in function and a job over the tables that
cleans the feed (copies removed, only finite features), profiles the points,
fits, and writes its result table under the shared folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators.clean import usable_points
from centrum.operators.density import density_clusters as group_by_density
from centrum.operators.features import learn_bounds, scale, unscale_value
from centrum.operators.kmeans import (MAX_ITER, SEED, SETTLED, centres_frame, filter_centres, fit_kmeans, fit_sweep)
from centrum.operators.stats import column_stats, describe
from centrum.operators.trimmed_kmeans import fit_trimmed
from centrum.session import cut_lineage, output_path, persisted, write_table
from centrum.sources.tables import MEASUREMENTS, read_table

# Fixed bounds the stretched variant maps the centres' c values onto (lowest, highest).
STRETCH_LO = 9.5387
STRETCH_HI = 991.9577

HOTSPOT_THRESHOLD = 0.43
ELBOW_LOW, ELBOW_HIGH = 2, 10


# ---------------------------------------------------------------- DataFrame-in analyses

def cluster_points(points: DataFrame, features=("a", "b"), k: int = 5, seed: int = SEED,
                   max_iter: int = MAX_ITER) -> DataFrame:
    """Centres ``(cluster, <features>)`` of k-means on unscaled ``features``."""
    centres = fit_kmeans(points, features, k, seed, max_iter)
    return centres_frame(points.sparkSession, centres, list(features))


def cluster_scaled(points: DataFrame, k: int = 5, scaled=("c",), plain=("a", "b"),
                   seed: int = SEED, restore: str = "inverse",
                   stretch_to: tuple[float, float] = (STRETCH_LO, STRETCH_HI)) -> DataFrame:
    """k-means on ``plain`` columns and ``scaled`` columns mapped onto [-1, 1].

    ``restore="inverse"`` reports each scaled coordinate in original units with
    the exact inverse of the scaling. ``restore="stretch"`` instead maps the
    centres' own scaled range onto ``stretch_to``.
    """
    bounds = learn_bounds(points, list(scaled))
    feats = list(plain) + [f"_s_{c}" for c in scaled]
    prepared = points.select(*plain, *[scale(c, bounds[c]).alias(f"_s_{c}") for c in scaled])
    held = points.storageLevel.useMemory or points.storageLevel.useDisk
    centres = fit_kmeans(prepared, feats, k, seed, held=held)
    names = list(plain) + list(scaled)
    n_plain = len(plain)
    rows = []
    for c in centres:
        row = list(c[:n_plain])
        for j, name in enumerate(scaled):
            s = c[n_plain + j]
            row.append(unscale_value(s, bounds[name]) if restore == "inverse" else s)
        rows.append(row)
    if restore == "stretch":
        lo, hi = stretch_to
        for j in range(len(scaled)):
            col = [r[n_plain + j] for r in rows]
            smin, smax = min(col), max(col)
            for r in rows:
                s = r[n_plain + j]
                r[n_plain + j] = (lo + hi) / 2.0 if smax == smin else lo + (s - smin) / (smax - smin) * (hi - lo)
    elif restore != "inverse":
        raise ValueError("restore must be 'inverse' or 'stretch'")
    return centres_frame(points.sparkSession, rows, names)


def trimmed_centres_of(points: DataFrame, k: int = 5, left_out: float = 0.1) -> DataFrame:
    """``(cluster, a, b, points)`` of k-means on all but the farthest ``left_out`` of the points."""
    centres, kept = fit_trimmed(points, ("a", "b"), "reading_id", k, left_out)
    rows = [(at, *c, int(n)) for at, (c, n) in enumerate(zip(centres.tolist(), kept))]
    return points.sparkSession.createDataFrame(rows, "cluster int, a double, b double, points bigint")


def density_clusters_of(points: DataFrame, reach: float = 0.05, least: int = 5, least_share: float = 0.005) -> DataFrame:
    """``(reading_id, cluster, core)`` by density in (a, b), both scaled to [-1, 1].

    A core point has at least ``least`` points, and at least ``least_share`` of all points, within ``reach``.
    """
    with persisted(points.select("reading_id", "a", "b")) as points:
        bounds, n = learn_bounds(points, ["a", "b"]), points.count()
        placed = points.select("reading_id", scale("a", bounds["a"]).alias("x"), scale("b", bounds["b"]).alias("y"))
        return cut_lineage(group_by_density(placed, reach, max(least, math.ceil(round(n * least_share, 6)))))


def label_hotspots(points: DataFrame, k: int = 5, threshold: float = HOTSPOT_THRESHOLD,
                   features=("a", "b"), flag: str = "f", seed: int = SEED) -> DataFrame:
    """``(a, b, share)`` of centres of ``(features, flag)`` whose flag coordinate exceeds ``threshold``.

    ``flag`` is a 0/1 indicator of the positive label, so a centre's flag
    coordinate is the positive share of its cluster. The fit runs until it settles.
    """
    return filter_centres(cluster_points(points, [*features, flag], k, seed, SETTLED), flag, threshold, features)


def elbow_curve_of(points: DataFrame, features=("a", "b", "f"), low: int = ELBOW_LOW,
                   high: int = ELBOW_HIGH, seed: int = SEED) -> DataFrame:
    """``(k, cost)`` for k from ``low`` to ``high`` inclusive, one fresh fit per k.

    Costs are recomputed from each model's final centres in a single pass.
    An empty range gives an empty table.
    """
    ks = list(range(low, high + 1))
    models = fit_sweep(points, features, ks, seed)
    return points.sparkSession.createDataFrame(sorted((k, cost) for k, (_, cost) in models.items()), "k int, cost double")


def silhouette_curve(points: DataFrame, features=("a", "b", "f"), low: int = ELBOW_LOW,
                     high: int = ELBOW_HIGH, seed: int = SEED) -> DataFrame:
    """``(k, silhouette)``: mean silhouette (squared Euclidean) of each k's fit.

    It follows from per-cluster sums in two passes for all k together, without comparing point pairs.
    """
    models = fit_sweep(points, features, list(range(low, high + 1)), seed, judge="silhouettes")
    return points.sparkSession.createDataFrame([(k, len(centres), score) for k, (centres, score) in models.items()],
                                               "k int, centres int, silhouette double")


def pick_elbow(curve: list[tuple[int, float]]) -> int | None:
    """The k of greatest distance below the chord joining the curve's end points.

    Both axes are normalised to [0, 1] first, so the choice does not depend on
    the scale of the cost.
    """
    pts = sorted(curve)
    if not pts:
        return None
    if len(pts) < 3:
        return pts[0][0]
    (k0, c0), (k1, c1) = pts[0], pts[-1]
    span_c = (max(c for _, c in pts) - min(c for _, c in pts)) or 1.0
    best, best_gap = pts[0][0], -1.0
    for k, c in pts:
        x = (k - k0) / (k1 - k0)
        chord = c0 + (c1 - c0) * x
        gap = (chord - c) / span_c
        if gap > best_gap:
            best, best_gap = k, gap
    return best


# ---------------------------------------------------------------- jobs over the tables

def _measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MEASUREMENTS)


def _save(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, output_path(spark, name))


def plain_centres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Profile ``a`` and ``b`` of the usable readings, fit k-means on them, write the centres."""
    points = usable_points(_measurements(spark, root), ("a", "b"))
    with persisted(points, balance=True) as points:
        _save(spark, "plain_centres_profile", column_stats(points, ["a", "b"]))
        return _save(spark, "plain_centres", cluster_points(points, ("a", "b"), k))


def _scaled_job(spark: SparkSession, root: str, name: str, restore: str, k: int) -> DataFrame:
    points = usable_points(_measurements(spark, root), ("a", "b", "c"))
    with persisted(points, balance=True) as points:
        _save(spark, f"{name}_describe", describe(points, ["a", "b", "c"]))
        return _save(spark, name, cluster_scaled(points, k, restore=restore))


def scaled_centres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Describe a, b, c; fit on (a, b, c scaled to [-1, 1]); write centres with c in original units."""
    return _scaled_job(spark, root, "scaled_centres", "inverse", k)


def scaled_centres_stretched(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """As ``scaled_centres``, but the centres' c values are stretched onto fixed bounds."""
    return _scaled_job(spark, root, "scaled_centres_stretched", "stretch", k)


def fully_scaled_centres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Fit on a, b and c each scaled onto [-1, 1]; centres restored to original units."""
    points = usable_points(_measurements(spark, root), ("a", "b", "c"))
    with persisted(points, balance=True) as points:
        return cluster_scaled(points, k, scaled=("a", "b", "c"), plain=())


def fatal_hotspots(spark: SparkSession, root: str, k: int = 5,
                   threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """Centres of (a, b, Fatal indicator) whose Fatal share exceeds ``threshold``; written."""
    points = usable_points(_measurements(spark, root), ("a", "b"), with_label=True)
    with persisted(points, balance=True) as points:
        return _save(spark, "fatal_hotspots", label_hotspots(points, k, threshold))


def trimmed_centres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Centres of (a, b) that the farthest tenth of the readings does not pull, with the readings each keeps."""
    return trimmed_centres_of(usable_points(_measurements(spark, root), ("a", "b")), k)


def density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its density cluster in scaled (a, b), stray readings without one."""
    return density_clusters_of(usable_points(_measurements(spark, root), ("a", "b")))


def elbow_curve(spark: SparkSession, root: str, low: int = ELBOW_LOW, high: int = ELBOW_HIGH) -> DataFrame:
    """Cost of k-means on (a, b, Fatal indicator) for each k in [low, high]; written."""
    points = usable_points(_measurements(spark, root), ("a", "b"), with_label=True)
    return _save(spark, "elbow_curve", elbow_curve_of(points, ("a", "b", "f"), low, high))


def silhouette_by_k(spark: SparkSession, root: str, low: int = ELBOW_LOW, high: int = ELBOW_HIGH) -> DataFrame:
    """Mean silhouette of k-means on (a, b, Fatal indicator) for each k in [low, high]."""
    points = usable_points(_measurements(spark, root), ("a", "b"), with_label=True)
    return silhouette_curve(points, ("a", "b", "f"), low, high)


def choose_k_elbow(spark: SparkSession, root: str, low: int = ELBOW_LOW, high: int = ELBOW_HIGH) -> DataFrame:
    """The elbow curve with the automatically chosen k marked (``chosen`` is true on one row)."""
    points = usable_points(_measurements(spark, root), ("a", "b"), with_label=True)
    curve = [(r["k"], r["cost"]) for r in elbow_curve_of(points, ("a", "b", "f"), low, high).collect()]
    best = pick_elbow(curve)
    return spark.createDataFrame([(k, c, k == best) for k, c in curve], "k int, cost double, chosen boolean")
