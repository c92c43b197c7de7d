"""Per-source clustering: thousands of independent k-means fits in one set of jobs.

Every source gets its own model, with MLlib's recipe (k-means|| start with
seed 1, tolerance 1e-4): tasks fit one small source after another, and a source
with very many readings is summed by every task in parallel instead of being
gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import array_sq_dist
from centrum.operators.clean import usable_points
from centrum.operators.grouped_kmeans import centres_table
from centrum.operators.kmeans import SETTLED
from centrum.operators.owned_fits import fit_owners
from centrum.plans.models import current_models, models_table, nearest_model_centre, saved_centres, small_side
from centrum.session import cut_lineage, output_path, persisted, write_table
from centrum.sources.tables import MEASUREMENTS, MODEL_CENTRES, read_table

K = 5
SEED = 1
MAX_ITER = 20
TOL = 1e-4
HOTSPOT_THRESHOLD = 0.43
ELBOW_KS = range(2, 11)


def fit_sources(points: DataFrame, ks, max_iter: int = MAX_ITER, score: bool = False) -> DataFrame:
    """k-means of every source's points (source_id, _id, x) for every k.

    Returns source_id, k, points (their number), centres, cost and silhouette (see ``fit_owners``).
    """
    points, ks = points.withColumnRenamed("source_id", "owner"), list(ks)
    fits = points.select("owner").distinct().select("owner", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    name = F.concat_ws("|", "owner", "k") if len(ks) > 1 else F.col("owner").cast("string")
    fits = fits.select("owner", F.col("k").cast("bigint").alias("fit"), "k", name.alias("name"),
                       F.lit(None).cast("array<array<double>>").alias("start"))
    number = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return fit_owners(points, fits, SEED, max_iter, TOL, score=score).select(
        F.col("owner").alias("source_id"), F.col("fit").cast("int").alias("k"), number.alias("points"), "centres", "cost",
        "silhouette")


def _measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MEASUREMENTS)


def _points(df: DataFrame, features, group="source_id") -> DataFrame:
    g = [group] if isinstance(group, str) else list(group)
    return df.select(*g, F.col("reading_id").alias("_id"),
                     F.array(*[F.col(c).cast("double") for c in features]).alias("x"))


def per_source_centres(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """k=5 centres of (a, b) for every source with usable readings; every fit runs until it settles."""
    pts = _points(usable_points(_measurements(spark, root), ("a", "b"), extra=("source_id",)), ("a", "b"))
    with persisted(pts, balance=True) as pts:
        out = centres_table(fit_sources(pts, [k], SETTLED), "source_id")
        return cut_lineage(out.select("source_id", F.col("cluster").cast("int"),
                                      F.col("centre")[0].alias("a"), F.col("centre")[1].alias("b")))


def per_source_hotspots(spark: SparkSession, root: str, k: int = K,
                        threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """Per source with at least k points: centres of (a, b, Fatal indicator) whose share exceeds ``threshold``."""
    base = usable_points(_measurements(spark, root), ("a", "b"), with_label=True, extra=("source_id",))
    pts = _points(base, ("a", "b", "f"))
    with persisted(pts, balance=True) as pts:
        out = centres_table(fit_sources(pts, [k]).where(F.col("points") >= k), "source_id").select(
            "source_id", F.col("centre")[0].alias("a"), F.col("centre")[1].alias("b"),
            F.col("centre")[2].alias("share"))
        return cut_lineage(out.where(F.col("share") > F.lit(threshold)))


def _labelled_points(spark: SparkSession, root: str) -> DataFrame:
    return _points(usable_points(_measurements(spark, root), ("a", "b"), with_label=True, extra=("source_id",)), ("a", "b", "f"))


def per_source_elbow(spark: SparkSession, root: str, ks=ELBOW_KS) -> DataFrame:
    """Per source and k in 2..10: cost of k-means on (a, b, Fatal indicator)."""
    with persisted(_labelled_points(spark, root), balance=True) as held:
        return cut_lineage(fit_sources(held, ks).select("source_id", "k", "cost"))


def silhouettes(assigned: DataFrame, centres: DataFrame, group) -> DataFrame:
    """Mean silhouette per group by squared distances, null with fewer than two clusters.

    ``assigned`` holds the points (group..., x, cluster, dist2) and ``centres`` the fits (group..., centres). The mean
    squared distance from a point to a cluster is that to the cluster's mean, plus the cluster's mean squared distance
    to its own mean; so every cluster is needed as a few numbers only, and never a pair of points.
    """
    group = list(group)
    dims = len(assigned.select("x").first().x) if not assigned.isEmpty() else 0
    means = F.array(*[F.avg(F.col("x")[at]) for at in range(dims)]).alias("mean")
    clusters = (assigned.groupBy(*group, "cluster").agg(F.count("*").alias("n"), means, F.avg("dist2").alias("around"))
                .join(centres, group))
    # from the distances to the centre, which lies close by, so that little is lost to rounding
    spread = F.greatest(F.lit(0.0), F.col("around") - array_sq_dist(F.col("mean"), F.get("centres", F.col("cluster"))))
    clusters = clusters.groupBy(*group).agg(F.collect_list(F.struct("cluster", "n", "mean", spread.alias("spread"))).alias("clusters"))

    def apart(cluster):
        return array_sq_dist(F.col("x"), cluster["mean"]) + cluster["spread"]

    own = F.filter("clusters", lambda c: c["cluster"] == F.col("cluster"))[0]
    others = F.array_min(F.transform(F.filter("clusters", lambda c: c["cluster"] != F.col("cluster")), apart))
    within = apart(own) * own["n"] / (own["n"] - 1)
    scores = (assigned.join(small_side(clusters), group)
              .select(*group, own["n"].alias("n"), F.when(own["n"] > 1, within).alias("within"), others.alias("others")))
    score = F.when(F.col("others").isNull(), None).when(F.col("n") == 1, 0.0).otherwise(
        (F.col("others") - F.col("within")) / F.greatest("others", "within"))
    return scores.groupBy(*group).agg(F.avg(score).alias("silhouette"))


def per_source_silhouette(spark: SparkSession, root: str, ks=ELBOW_KS) -> DataFrame:
    """Per source and k in 2..10: mean silhouette of k-means on (a, b, Fatal indicator), and the fit's centres."""
    with persisted(_labelled_points(spark, root), balance=True) as held:
        return cut_lineage(fit_sources(held, ks, score=True).select("source_id", "k", "silhouette", "centres"))


def train_source_models(spark: SparkSession, root: str, k: int = K, max_iter: int = MAX_ITER) -> DataFrame:
    """Fit and save a k=5 model per source on (a, b, c scaled with that source's bounds).

    Writes the centres (in original units) and every source's scaling bounds
    under the shared folder and returns the centres table.
    """
    base = usable_points(_measurements(spark, root), ("a", "b", "c"), extra=("source_id",))
    bounds = cut_lineage(base.groupBy("source_id").agg(
        F.min("c").alias("cmin"), F.max("c").alias("cmax"), F.count(F.lit(1)).alias("points")))
    b = small_side(bounds)
    s = F.when(F.col("cmax") == F.col("cmin"), F.lit(0.0)).otherwise(
        (F.col("c") - F.col("cmin")) / (F.col("cmax") - F.col("cmin")) * F.lit(2.0) - F.lit(1.0))
    pts = _points(base.join(b, "source_id").withColumn("s", s), ("a", "b", "s"))
    with persisted(pts, balance=True) as pts:
        state = fit_sources(pts, [k], max_iter).where(F.col("points") >= k).select("source_id", "centres")
        model_id = F.abs(F.xxhash64(F.lit("centrum-model"), F.col("source_id")))
        centres = (state.select("source_id", F.size("centres").cast("int").alias("k"),
                                F.posexplode("centres").alias("cluster", "centre"))
                   .join(b, "source_id"))
        restored = F.when(F.col("cmax") == F.col("cmin"), F.col("cmin")).otherwise(
            (F.col("centre")[2] + F.lit(1.0)) / F.lit(2.0) * (F.col("cmax") - F.col("cmin")) + F.col("cmin"))
        table = centres.select(model_id.alias("model_id"), "source_id", "k", F.col("cluster").cast("int"),
                               F.col("centre")[0].alias("a"), F.col("centre")[1].alias("b"), restored.alias("c"))
        out = output_path(spark, "train_source_models")
        write_table(bounds.select(model_id.alias("model_id"), "source_id", "cmin", "cmax"), f"{out}/bounds")
        return write_table(table, f"{out}/centres")


def moved_centres(new: DataFrame, saved: DataFrame) -> DataFrame:
    """Every centre of ``new`` (source_id, cluster, a, b, c) with the nearest one of its source's saved model.

    The distance is over the saved model's features, in original units.
    """
    near = nearest_model_centre(F.when(F.col("dims") == 3, F.array("a", "b", "c")).otherwise(F.array("a", "b")),
                                F.col("centres"))
    saved = saved.select("source_id", F.col("model_id").alias("saved_model_id"), "dims", "centres")
    return (new.join(small_side(saved), "source_id").withColumn("_n", near)
            .select("source_id", "cluster", "a", "b", "c", "saved_model_id",
                    F.col("_n.cluster").cast("int").alias("saved_cluster"), F.sqrt("_n.dist2").alias("shift")))


def model_registry_diff(spark: SparkSession, root: str) -> DataFrame:
    """Newly trained centres per source and how far they moved from the source's current saved model."""
    saved = current_models(models_table(saved_centres(read_table(spark, root, MODEL_CENTRES))))
    return moved_centres(train_source_models(spark, root, max_iter=SETTLED), saved)
