"""Jobs over saved k-means models: pick current models, score, profile, refit.

Saved centres are model-sized: one row per model and cluster, bounded by the
source register. They are grouped into one row per model holding its centres
as an array, and that table is broadcast to the scan of the readings after its
size is checked, so scoring never shuffles the readings for a join. Per-point
work (nearest centre) is a higher-order expression over the model's centres;
only per-centre aggregates are shuffled, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from centrum.functions.columns import FATAL, array_sq_dist, finite, known_label, trim_ws, utc_day
from centrum.operators.clean import once_per_reading
from centrum.operators.owned_fits import fit_owners
from centrum.session import cut_lineage, persisted
from centrum.sources.tables import MEASUREMENTS, MODEL_CENTRES, read_table

# Model tables up to this many rows are broadcast to the readings scan.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``limit`` rows, else leave it to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def saved_centres(model_centres: DataFrame) -> DataFrame:
    """Saved centres once per (model_id, cluster); repeated rows are exact copies."""
    return model_centres.distinct()


def models_table(centres: DataFrame) -> DataFrame:
    """One row per model: source, trained_at, k, dims and its centres ordered by cluster.

    ``centres`` is an array of ``struct(cluster, x)`` where ``x`` holds
    ``(a, b)`` for a 2-D model and ``(a, b, c)`` for a 3-D one.
    """
    per = (centres.groupBy("model_id")
           .agg(F.first("source_id").alias("source_id"), F.max("trained_at").alias("trained_at"),
                F.first("k").alias("k"), F.count(F.lit(1)).alias("centres_n"),
                F.max(F.col("c").isNotNull().cast("int")).alias("_has_c"),
                F.array_sort(F.collect_list(F.struct("cluster", "a", "b", "c"))).alias("_cs")))
    dims = F.when(F.col("_has_c") == 1, F.lit(3)).otherwise(F.lit(2))
    xs = F.transform("_cs", lambda r: F.struct(
        r["cluster"].alias("cluster"),
        F.when(F.col("_has_c") == 1, F.array(r["a"], r["b"], r["c"])).otherwise(F.array(r["a"], r["b"])).alias("x")))
    return per.select("model_id", "source_id", "trained_at", "k", "centres_n", dims.alias("dims"),
                      xs.alias("centres"))


def current_models(models: DataFrame) -> DataFrame:
    """Per source the model with the latest ``trained_at``, ties to the greater ``model_id``."""
    best = models.groupBy("source_id").agg(F.max(F.struct("trained_at", "model_id")).alias("_b"))
    return models.join(best.select("source_id", F.col("_b.model_id").alias("model_id")),
                       ["source_id", "model_id"])


def nearest_model_centre(x: Column, centres: Column) -> Column:
    """``struct(dist2, cluster)`` of the nearest saved centre, ties to the lower cluster."""
    return F.array_min(F.transform(centres, lambda c: F.struct(array_sq_dist(x, c["x"]).alias("dist2"),
                                                               c["cluster"].alias("cluster"))))


def feature_vector(dims: Column) -> Column:
    return F.when(dims == 3, F.array("a", "b", "c")).otherwise(F.array("a", "b"))


def usable_for(dims: Column) -> Column:
    return finite("a") & finite("b") & ((dims == 2) | finite("c"))


def score(readings: DataFrame, models: DataFrame, extra=()) -> DataFrame:
    """Readings (once per reading) of sources with a model, with their nearest centre.

    ``models`` holds one model per source. Readings meet the model table in a
    broadcast join (size-checked), so readings of sources without a model are
    dropped before the copy-removing shuffle; the centre arrays are attached
    after it, in a second broadcast join.
    """
    cols = ["reading_id", "source_id", "a", "b", "c", *extra]
    m = models.select("source_id", "model_id", "dims", "centres")
    keys = small_side(m.select("source_id", "model_id", "dims"))
    joined = (readings.select(*dict.fromkeys(cols)).join(keys, "source_id")
              .where(usable_for(F.col("dims"))))
    joined = once_per_reading(joined).join(small_side(m.select("model_id", "centres")), "model_id")
    n = nearest_model_centre(feature_vector(F.col("dims")), F.col("centres"))
    return joined.withColumn("_n", n).select(
        *[c for c in joined.columns if c not in ("centres", "_n")],
        F.col("_n.cluster").cast("int").alias("cluster"), F.col("_n.dist2").alias("dist2"))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, MEASUREMENTS),
            models_table(saved_centres(read_table(spark, root, MODEL_CENTRES))))


def latest_models(spark: SparkSession, root: str) -> DataFrame:
    """Each source's current saved model with its k, number of centres and dimensionality."""
    models = models_table(saved_centres(read_table(spark, root, MODEL_CENTRES)))
    return current_models(models).select("source_id", "model_id", "trained_at", "k",
                                         F.col("centres_n").alias("centres"), "dims")


def score_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable reading assigned to the nearest centre of its source's current model."""
    m, models = _tables(spark, root)
    return score(m, current_models(models)).select("reading_id", "source_id", "model_id", "cluster", "dist2")


def _centre_rows(models: DataFrame) -> DataFrame:
    return models.select("model_id", "dims", F.explode("centres").alias("_c")).select(
        "model_id", "dims", F.col("_c.cluster").alias("cluster"), F.col("_c.x").alias("x"))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, labelled count, Fatal share and mean features of each current centre's readings."""
    m, models = _tables(spark, root)
    cur = current_models(models)
    scored = score(m, cur, extra=("label",))
    lab = known_label("label")
    per = scored.groupBy("model_id", "cluster").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(lab.cast("long")).alias("labelled"),
        F.sum((lab & (trim_ws("label") == FATAL)).cast("long")).alias("_fatal"),
        F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"), F.avg("c").alias("mean_c"))
    centres = _centre_rows(cur)
    out = centres.join(per, ["model_id", "cluster"], "left")
    return out.select(
        "model_id", "cluster", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.col("labelled").cast("long").alias("labelled"),
        F.when(F.col("labelled") > 0, F.col("_fatal") / F.col("labelled")).alias("fatal_share"),
        "mean_a", "mean_b", F.when(F.col("dims") == 3, F.col("mean_c")).alias("mean_c"))


def centre_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each current centre from the mean of its readings, absolute and relative."""
    m, models = _tables(spark, root)
    cur = current_models(models)
    scored = score(m, cur)
    per = scored.groupBy("model_id", "cluster").agg(
        F.count(F.lit(1)).alias("points"), F.avg("a").alias("_ma"), F.avg("b").alias("_mb"),
        F.avg("c").alias("_mc"), F.sum("dist2").alias("_d2"))
    out = _centre_rows(cur).join(per, ["model_id", "cluster"], "left")
    mean = F.when(F.col("dims") == 3, F.array("_ma", "_mb", "_mc")).otherwise(F.array("_ma", "_mb"))
    shift = F.when(F.col("points") > 0, F.sqrt(array_sq_dist(F.col("x"), mean)))
    rms = F.sqrt(F.col("_d2") / F.col("points"))
    return out.select("model_id", "cluster", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                      shift.alias("shift"),
                      F.when((F.col("points") > 0) & (rms > 0), shift / rms).alias("rel_shift"))


def farthest_readings(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` readings farthest from their nearest current centre (a top-n report)."""
    m, models = _tables(spark, root)
    top = (score(m, current_models(models))
           .orderBy(F.col("dist2").desc(), F.col("reading_id").asc()).limit(n))
    w = Window.orderBy(F.col("dist2").desc(), F.col("reading_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "reading_id", "source_id",
                      "model_id", "cluster", "dist2")


def daily_cluster_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per current model, UTC day and centre: scored readings and their share of the day."""
    m, models = _tables(spark, root)
    scored = score(m, current_models(models), extra=("ts",))
    per = scored.groupBy("model_id", utc_day("ts").alias("day"), "cluster").agg(
        F.count(F.lit(1)).alias("readings"))
    day_total = F.sum("readings").over(Window.partitionBy("model_id", "day"))
    return per.select("model_id", "day", "cluster", "readings", (F.col("readings") / day_total).alias("share"))


def clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model evaluated on its source's readings: point count and summed squared distance."""
    m, models = _tables(spark, root)
    models = cut_lineage(models)
    judged = fit_saved_models(m, models, rounds=0)
    points = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return (models.select("model_id", "source_id").join(judged, "model_id", "left")
            .select("model_id", "source_id", F.coalesce(points, F.lit(0)).cast("long").alias("points"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost")))


def fit_saved_models(measurements: DataFrame, models: DataFrame, rounds: int, tol: float = 0.0,
                     scale: float | None = None) -> DataFrame:
    """Every saved model after ``rounds`` on its source's readings: model_id, centres, counts, rounds and cost.

    Readings are held once per source, however many models it has. Models without usable readings are left out.
    """
    owner = F.concat_ws("|", "source_id", "dims").alias("owner")
    owners = small_side(models.select("source_id", "dims").distinct())
    readings = once_per_reading(measurements.select("reading_id", "source_id", "a", "b", "c")
                                .join(owners.select("source_id").distinct(), "source_id", "left_semi"))
    fits = models.select(owner, F.col("model_id").alias("fit"), F.col("k").cast("int").alias("k"),
                         F.col("model_id").cast("string").alias("name"), F.transform("centres", lambda c: c["x"]).alias("start"))
    with persisted(readings, balance=True) as readings:
        points = readings.join(owners, "source_id").where(usable_for(F.col("dims"))).select(
            owner, F.col("reading_id").alias("_id"), feature_vector(F.col("dims")).alias("x"))
        return cut_lineage(fit_owners(points, fits, rounds=rounds, tolerance=tol, scale=scale).select(
            F.col("fit").alias("model_id"), "centres", "counts", "rounds", "cost"))


def centre_separation(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance between every two centres of each saved model.

    A model holds at most k centres, so its pairs are built from its own
    centre array; the readings play no part.
    """
    models = models_table(saved_centres(read_table(spark, root, MODEL_CENTRES)))
    pairs = F.filter(
        F.flatten(F.transform("centres", lambda p: F.transform("centres", lambda q: F.struct(
            p["cluster"].alias("cluster_x"), q["cluster"].alias("cluster_y"),
            F.sqrt(array_sq_dist(p["x"], q["x"])).alias("dist"))))),
        lambda r: r["cluster_x"] < r["cluster_y"])
    return models.select("model_id", F.explode(pairs).alias("_p")).select(
        "model_id", "_p.cluster_x", "_p.cluster_y", "_p.dist")


def warm_start_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Refit every saved model from its saved centres until no centre moves more than 1e-4."""
    return refit_saved_models(spark, root, tol=1e-4, update="mean")


def warm_start_repro(spark: SparkSession, root: str) -> DataFrame:
    """The same refit with exact fixed-point means, until no coordinate changes: any engine gets the same centres."""
    return refit_saved_models(spark, root, tol=0.0, update="fixed")


def refit_saved_models(spark: SparkSession, root: str, tol: float, update: str, max_iter: int = 20) -> DataFrame:
    """Refit every saved model from its saved centres on its source's current readings.

    Models without readings keep their saved centres.
    """
    m, models = _tables(spark, root)
    models = cut_lineage(models)
    fitted = fit_saved_models(m, models, max_iter, tol, 1e6 if update == "fixed" else None)
    saved = F.transform("centres", lambda c: c["x"])
    state = models.join(fitted.withColumnRenamed("centres", "moved"), "model_id", "left").select(
        "model_id", "dims", F.coalesce("rounds", F.lit(0)).alias("rounds"),
        F.transform("centres", lambda c: c["cluster"]).alias("_ids"), F.coalesce("moved", saved).alias("centres"),
        F.coalesce("counts", F.transform("centres", lambda c: F.lit(0).cast("bigint"))).alias("counts"))
    rows = state.select("model_id", "dims", "rounds",
                        F.posexplode(F.arrays_zip("_ids", "centres", "counts")).alias("_i", "_z"))
    return rows.select("model_id", F.col("_z._ids").cast("int").alias("cluster"),
                       F.col("_z.centres")[0].alias("a"), F.col("_z.centres")[1].alias("b"),
                       F.when(F.col("dims") == 3, F.try_element_at("_z.centres", F.lit(3))).alias("c"),
                       F.col("_z.counts").cast("long").alias("points"), F.col("rounds").cast("int").alias("rounds"))
