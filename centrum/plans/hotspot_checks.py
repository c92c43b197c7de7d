"""Are hotspots real? Whether they hold for later months, and how sure their Fatal shares are.

Both jobs use the reproducible hotspot fit on (a, b, Fatal indicator) and give a reading
to the centre nearest in (a, b) alone, as the label of a new reading is not known yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import month_number, month_start
from centrum.operators.clean import usable_points
from centrum.operators.grouped_kmeans import nearest_of
from centrum.operators.shared_fits import Fit, SharedFits
from centrum.plans.repro import HOTSPOT_THRESHOLD, K, ROUNDS
from centrum.session import cut_lineage, persisted, ship_by_value
from centrum.sources.tables import MEASUREMENTS, read_table

FEATURES = ("a", "b", "f")
#: Repetitions behind an interval, and the shares of them below its ends.
REPETITIONS = 4_000
ENDS = (0.025, 0.975)


def nearest_in_plane(centres: str | Column) -> Column:
    """The number of the centre nearest in (a, b)."""
    flat = F.transform(centres, lambda c: F.slice(c, 1, 2))
    return nearest_of(F.array("a", "b"), flat, 2)["cluster"]


def hotspot_backtest(spark: SparkSession, root: str, threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """Per month: how well the hotspots of all earlier months tell which readings are Fatal."""
    return backtest(read_table(spark, root, MEASUREMENTS), threshold)


def backtest(measurements: DataFrame, threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """month, points, fatal, flagged, hits, precision and recall for every month but the first.

    The fits of all months share one copy of the points: a month's fit takes those of earlier months from it.
    """
    points = usable_points(measurements, ("a", "b"), with_label=True, extra=("ts",))
    points = points.select("reading_id", *FEATURES, month_number("ts").alias("month"))
    with persisted(points, balance=True) as points:
        months = sorted(r.month for r in points.select("month").distinct().collect())
        shared = SharedFits(points, FEATURES, period="month", order="reading_id")
        fits = {month: Fit(start, month) for month, start in shared.first_distinct(K, months[1:]).items()}
        shared.run(fits, ROUNDS, tolerance=None, scale=1e6)
        models = points.sparkSession.createDataFrame(
            [(month, fit.centres.tolist()) for month, fit in fits.items()], "month int, centres array<array<double>>")
        judged = points.join(F.broadcast(models), "month").select(
            "month", (F.col("f") == 1).alias("fatal"),
            (F.get("centres", nearest_in_plane("centres"))[2] > threshold).alias("flagged"))
        counts = judged.groupBy("month").agg(
            F.count("*").alias("points"), F.count_if("fatal").alias("fatal"), F.count_if("flagged").alias("flagged"),
            F.count_if(F.col("flagged") & F.col("fatal")).alias("hits"))
        return cut_lineage(counts.select(
            month_start("month").alias("month"),
            "points", "fatal", "flagged", "hits", F.try_divide("hits", "flagged").alias("precision"),
            F.try_divide("hits", "fatal").alias("recall")))


def hotspot_share_intervals(spark: SparkSession, root: str, threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """Each hotspot's Fatal share, with the interval it would lie in had other machines been observed."""
    return share_intervals(read_table(spark, root, MEASUREMENTS), threshold)


def share_intervals(measurements: DataFrame, threshold: float = HOTSPOT_THRESHOLD, repetitions: int = REPETITIONS) -> DataFrame:
    """cluster, a, b, points, share, low and high of every hotspot, by a Poisson bootstrap over sources.

    Readings are counted once per source and centre. In a repetition each source counts as often as a random
    number with mean 1 says; the numbers depend on the source alone, so a repeated task draws the same ones.
    """
    points = usable_points(measurements, ("a", "b"), with_label=True, extra=("source_id",))
    spark = measurements.sparkSession
    with persisted(points, balance=True) as points:
        shared = SharedFits(points, FEATURES, order="reading_id")
        fits = {0: Fit(shared.first_distinct(K)[None])}
        shared.run(fits, ROUNDS, tolerance=None, scale=1e6)
        centres = fits[0].centres
        literal = F.array(*[F.array(*map(F.lit, c)) for c in centres.tolist()]) if len(centres) else F.lit(None)
        if len(centres):
            by_source = cut_lineage(points.select("source_id", "f", nearest_in_plane(literal).alias("cluster"))
                                    .groupBy("source_id", "cluster").agg(F.count("*").alias("n"), F.sum("f").alias("fatal")))
    hot = [(at, float(c[0]), float(c[1])) for at, c in enumerate(centres) if c[2] > threshold]
    hotspots = spark.createDataFrame(hot, "cluster int, a double, b double")
    if not hot:
        return hotspots.selectExpr("*", "0L as points", "0d as share", "0d as low", "0d as high")
    ship_by_value()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for source, cluster, n, fatal in zip(*[batch[c].to_pylist() for c in ("source_id", "cluster", "n", "fatal")]):
                weight = np.random.default_rng(source % 2**63).poisson(1.0, repetitions)
                totals[cluster] = totals.get(cluster, 0) + np.stack([weight * n, weight * fatal])
        for cluster, (n, fatal) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(repetitions, cluster, np.int32)), pa.array(np.arange(repetitions, dtype=np.int32)),
                 pa.array(n), pa.array(fatal)], names=["cluster", "repetition", "n", "fatal"])

    repeated = (by_source.mapInArrow(weigh, "cluster int, repetition int, n double, fatal double")
                .groupBy("cluster", "repetition").agg(F.sum("n").alias("n"), F.sum("fatal").alias("fatal")).where("n > 0")
                .groupBy("cluster").agg(F.percentile(F.col("fatal") / F.col("n"), F.array(*map(F.lit, ENDS))).alias("ends")))
    seen = by_source.groupBy("cluster").agg(F.sum("n").alias("points"), (F.sum("fatal") / F.sum("n")).alias("share"))
    return (hotspots.join(seen, "cluster", "left").join(repeated, "cluster", "left")
            .select("cluster", "a", "b", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "share",
                    F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")))
