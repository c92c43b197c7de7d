"""k-means over a whole table with Spark MLlib, plus nearest-centre expressions.

MLlib runs k-means|| initialisation and Lloyd iterations as distributed jobs:
each iteration broadcasts the k centres and shuffles only per-partition sums,
so the points never leave their partitions. Only the centres reach the driver.

Fitted centres are small literals, so assigning points and summing costs are
plain projections and aggregates that stay in whole-stage code generation.
"""

from __future__ import annotations

import contextlib
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.columns import col_
from centrum.operators.near_groups import NearFits, held_in_groups
from centrum.session import persisted

SEED = 1
MAX_ITER = 20
TOL = 1e-4
# Rounds allowed to a fit that must settle; far more than k-means needs in practice.
SETTLED = 1_000


def check_k(k) -> int:
    if k is None or int(k) < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    return int(k)


def _vectors(points: DataFrame, features) -> DataFrame:
    arr = F.array(*[col_(c).cast("double") for c in features])
    return points.select(array_to_vector(arr).alias("features"))


def _held(points: DataFrame, features, held: bool = False):
    """The feature columns, cached and balanced unless the caller already holds ``points`` or their source cached.

    MLlib is handed an uncached vector column on top, so it caches its own
    training instances for the iterations.
    """
    if held or points.storageLevel.useMemory or points.storageLevel.useDisk:
        return contextlib.nullcontext(points.select(*features))
    return persisted(points.select(*features), balance=True)


def _fit(vectors: DataFrame, k: int, seed: int, max_iter: int, tol: float) -> list[list[float]]:
    model = KMeans(k=check_k(k), seed=seed, maxIter=max_iter, tol=tol,
                   featuresCol="features", initMode="k-means||").fit(vectors)
    return [[float(v) for v in c] for c in model.clusterCenters()]


def fit_kmeans(points: DataFrame, features, k: int, seed: int = SEED,
               max_iter: int = MAX_ITER, tol: float = TOL, held: bool = False) -> list[list[float]]:
    """Fit Euclidean k-means on ``features`` of ``points`` and return the centres.

    Fewer distinct points than ``k`` give fewer centres, as in MLlib. ``held`` says that ``points`` are computed
    from a cached table and need no copy of their own.
    """
    with _held(points, features, held) as pts:
        return _fit(_vectors(pts, features), k, seed, max_iter, tol)


def fit_sweep(points: DataFrame, features, ks, seed: int = SEED, max_iter: int = MAX_ITER,
              tol: float = TOL, judge: str = "costs") -> dict[int, tuple[list[list[float]], float | None]]:
    """Centres and judgement (the ``costs`` or ``silhouettes``) of a separate model per k.

    All of them pass over one cached copy of the feature points together.
    """
    ks = [check_k(k) for k in ks]
    if not ks:
        return {}
    with contextlib.ExitStack() as stack:
        pts = stack.enter_context(_held(points, features))
        single = pts.select(F.lit(0).alias("owner"), *[col_(c).cast("double").alias(f"x{at}") for at, c in enumerate(features)])
        near = stack.enter_context(held_in_groups(single, [len(features)], pts.count()))
        sweep = NearFits(near, features, points=pts)
        fits = sweep.parallel_starts(ks, seed)
        sweep.run(fits, max_iter, tol)
        judged = getattr(sweep, judge)(fits)
    return {k: (fit.centres.tolist(), judged[k]) for k, fit in fits.items()}


def centres_frame(spark: SparkSession, centres, names) -> DataFrame:
    """Centres as a table ``(cluster, <one double column per feature>)``."""
    schema = T.StructType([T.StructField("cluster", T.IntegerType(), False)]
                          + [T.StructField(n, T.DoubleType(), True) for n in names])
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, schema)


def _dist(features, centre) -> Column:
    terms = [(col_(x) - F.lit(float(v))) * (col_(x) - F.lit(float(v))) for x, v in zip(features, centre)]
    return reduce(lambda p, q: p + q, terms)


def nearest(features, centres) -> Column:
    """``struct(dist2, cluster)`` of the nearest centre; ties go to the lower cluster."""
    options = [F.struct(_dist(features, c).alias("dist2"), F.lit(i).alias("cluster"))
               for i, c in enumerate(centres)]
    return options[0] if len(options) == 1 else F.least(*options)


def assign(points: DataFrame, features, centres) -> DataFrame:
    """Add ``cluster`` and ``dist2`` (squared distance to the nearest centre)."""
    n = nearest(features, centres)
    return points.withColumn("_n", n).select("*", F.col("_n.cluster").alias("cluster"),
                                             F.col("_n.dist2").alias("dist2")).drop("_n")


def cost_by_k(points: DataFrame, features, models: dict[int, list[list[float]]]) -> DataFrame:
    """``(k, cost)`` for every model in one pass over the points."""
    schema = "k int, cost double"
    if not models:
        return points.sparkSession.createDataFrame([], schema)
    sums = points.agg(*[F.sum(nearest(features, c)["dist2"]).alias(f"k{k}") for k, c in models.items()])
    parts = ", ".join(f"{k}, coalesce(k{k}, 0d)" for k in models)
    return sums.selectExpr(f"stack({len(models)}, {parts}) as (k, cost)").select(
        F.col("k").cast("int"), F.col("cost").cast("double"))


def filter_centres(centres: DataFrame, flag: str, threshold: float, keep=("a", "b")) -> DataFrame:
    """Centres whose ``flag`` coordinate is strictly above ``threshold``, with it as ``share``.

    For a 0/1 indicator of a label the coordinate is the label's share among
    the centre's points.
    """
    return centres.where(F.col(flag) > F.lit(threshold)).select(*keep, F.col(flag).alias("share"))
