"""Reproducible k-means: fixed start, fixed rounds, order-free integer sums.

The start is the first k distinct points by ascending ``reading_id``; each of
the five rounds assigns points to the nearest centre (ties to the lower
cluster) and sets every coordinate to ``S / n / 1e6`` with ``S`` the exact sum
of ``floor(x * 1e6 + 0.5)``. The result does not depend on partitioning or
on the engine, so it can be checked exactly. All fits run on the grouped
engine, so per-source fits and the elbow sweep advance in one aggregation per
round instead of one job per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import clean_label
from centrum.operators.clean import usable_points
from centrum.operators.features import learn_bounds, scale
from centrum.operators.grouped_kmeans import GroupedKMeans, centres_table
from centrum.operators.kmeans import filter_centres
from centrum.operators.shared_fits import Fit, SharedFits
from centrum.session import cut_lineage, persisted
from centrum.sources.tables import MEASUREMENTS, read_table

ROUNDS = 5
K = 5
HOTSPOT_THRESHOLD = 0.43
ELBOW_KS = range(2, 11)
ALL = "_all"


def _prepare(points: DataFrame, features, group) -> DataFrame:
    g = [group] if group else []
    base = points if group else points.withColumn(ALL, F.lit(0))
    return base.select(*(g or [ALL]), F.col("reading_id").alias("_id"),
                       F.array(*[F.col(c).cast("double") for c in features]).alias("x"))


def fit_repro(points: DataFrame, features, k: int = K, group: str | None = None,
              rounds: int = ROUNDS):
    """Fit the reproducible k-means per ``group`` (or over all points).

    Returns ``(engine, state)``; the caller keeps ``points`` persisted while it
    uses the engine.
    """
    pts = _prepare(points, features, group)
    g = group or ALL
    groups = pts.select(g).distinct().withColumn("k", F.lit(k))
    n_groups = groups.count()
    engine = GroupedKMeans(pts, g, len(features), n_groups, fixed_dims=True)
    state = engine.first_distinct(groups)
    state = engine.run(state, max_iter=rounds, tol=None, update="fixed")
    return engine, state


def _coords(df: DataFrame, names, centre: str = "centre") -> DataFrame:
    return df.select(*[c for c in df.columns if c != centre],
                     *[F.col(centre)[i].alias(n) for i, n in enumerate(names)])


def _centres(state: DataFrame, names, group: str | None = None) -> DataFrame:
    table = centres_table(state, group or ALL)
    table = table.withColumn("cluster", F.col("cluster").cast("int"))
    out = _coords(table, names)
    return out.drop(ALL) if not group else out


def _measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MEASUREMENTS)


def repro_centres(points: DataFrame, features=("a", "b"), k: int = K, group: str | None = None) -> DataFrame:
    """Final centres ``([group,] cluster, <features>)`` of the reproducible fit."""
    with persisted(points, balance=True) as points:
        _, state = fit_repro(points, features, k, group)
        return _centres(state, list(features), group)


def plain_centres_repro(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible k=5 centres of (a, b)."""
    return repro_centres(usable_points(_measurements(spark, root), ("a", "b")))


def repro_centres_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible k=5 centres of (a, b) for every source, all sources advanced together."""
    points = usable_points(_measurements(spark, root), ("a", "b"), extra=("source_id",))
    return repro_centres(points, group="source_id")


def scaled_centres_repro(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible k=5 centres of (a, b, c scaled to [-1, 1]), c restored to original units."""
    points = usable_points(_measurements(spark, root), ("a", "b", "c"))
    with persisted(points, balance=True) as points:
        b = learn_bounds(points, ["c"])["c"]
        scaled = points.select("reading_id", "a", "b", scale("c", b).alias("s"))
        centres = repro_centres(scaled, ("a", "b", "s"))
        if b.hi == b.lo:
            restored = F.lit(b.lo).cast("double")
        else:
            restored = (F.col("s") + F.lit(1.0)) / F.lit(2.0) * F.lit(b.hi - b.lo) + F.lit(b.lo)
        return centres.select("cluster", "a", "b", restored.alias("c"))


def hotspots_repro(spark: SparkSession, root: str, threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """Reproducible centres of (a, b, Fatal indicator) whose Fatal share exceeds ``threshold``."""
    points = usable_points(_measurements(spark, root), ("a", "b"), with_label=True)
    centres = repro_centres(points, ("a", "b", "f"))
    return filter_centres(centres, "f", threshold, ("cluster", "a", "b"))


def elbow_curve_repro(spark: SparkSession, root: str, ks=ELBOW_KS) -> DataFrame:
    """Cost of the reproducible fit of (a, b, Fatal indicator) for every k of ``ks``.

    All nine fits pass over one copy of the points together, from the first distinct points of one common search.
    """
    ks = list(ks)
    points = usable_points(_measurements(spark, root), ("a", "b"), with_label=True)
    with persisted(points, balance=True) as points:
        sweep = SharedFits(points, ("a", "b", "f"), order="reading_id")
        firsts = sweep.first_distinct(max(ks))[None]
        fits = {k: Fit(firsts[:k].copy()) for k in ks}
        sweep.run(fits, ROUNDS, tolerance=None, scale=1e6)
        costs = sweep.costs(fits)
    return spark.createDataFrame(sorted(costs.items()), "k int, cost double")


def _assigned(points: DataFrame, features):
    with persisted(points, balance=True) as points:
        engine, state = fit_repro(points, features)
        assigned = engine.assign(state).select(
            F.col("_id").alias("reading_id"), F.col("cluster").cast("int").alias("cluster"), "dist2")
        centres = _centres(state, list(features))
        return cut_lineage(assigned), centres


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable (a, b) point with its nearest reproducible centre and squared distance."""
    assigned, _ = _assigned(usable_points(_measurements(spark, root), ("a", "b")), ("a", "b"))
    return assigned


def cluster_sizes_repro(spark: SparkSession, root: str) -> DataFrame:
    """Points, cost and cost share per reproducible (a, b) centre, empty centres included."""
    assigned, centres = _assigned(usable_points(_measurements(spark, root), ("a", "b")), ("a", "b"))
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("points"), F.sum("dist2").alias("cost"))
    sizes = (centres.select("cluster").join(per, "cluster", "left")
             .select("cluster", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                     F.coalesce("cost", F.lit(0.0)).alias("cost")))
    total = sizes.agg(F.sum("cost")).first()[0] or 0.0
    share = F.lit(None).cast("double") if total == 0 else F.col("cost") / F.lit(total)
    return sizes.withColumn("share", share)


def hotspot_readings(spark: SparkSession, root: str, threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """Readings whose nearest reproducible centre is a Fatal hotspot, with the trimmed label."""
    m = _measurements(spark, root)
    points = usable_points(m, ("a", "b"), with_label=True, extra=("source_id",))
    with persisted(points, balance=True) as points:
        engine, state = fit_repro(points.drop("source_id"), ("a", "b", "f"))
        hot = _centres(state, ["a", "b", "f"]).where(F.col("f") > F.lit(threshold))
        assigned = engine.assign(state).select(F.col("_id").alias("reading_id"),
                                               F.col("cluster").cast("int").alias("cluster"))
        out = (assigned.join(F.broadcast(hot.select("cluster", F.col("f").alias("share"))), "cluster")
               .join(points.select("reading_id", "source_id", clean_label("label").alias("label")), "reading_id")
               .select("reading_id", "source_id", "cluster", "share", "label"))
        return cut_lineage(out)
