"""Elbow curves of all readings up to each month's end, from small summaries stored per month.

The readings of a month are read once, to store its summary; a month loaded again replaces its
own summary only. Every curve is then fitted on the stored summaries, so its cost does not grow
with the number of readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import month_number, month_start
from centrum.operators.clean import usable_points
from centrum.operators.grouped_kmeans import _weighted_kmeans_pp
from centrum.operators.shared_fits import Fit, SharedFits, distances
from centrum.operators.summaries import summarise
from centrum.plans.repro import ELBOW_KS
from centrum.session import output_path, persisted, ship_by_value
from centrum.sources.tables import MEASUREMENTS, read_table

FEATURES = ("a", "b", "f")
#: Starts tried for every fit, and rounds that improve the best.
TRIES = 12
ROUNDS = 20
SUMMARY = "part int, n bigint, x array<double>, squares double, period int"


def store_month_summaries(measurements: DataFrame, path: str) -> None:
    """Store the summary of every month that ``measurements`` hold, in place of an earlier one."""
    points = usable_points(measurements, ("a", "b"), with_label=True, extra=("ts",))
    points = points.select("reading_id", *FEATURES, month_number("ts").alias("month"))
    (summarise(points, FEATURES, "month", "reading_id").repartition("period")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path))


def starts(parts: list[tuple[int, int, list[float]]], asked: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Start centres for every (until, k) of ``asked``: the best of several tries on the months' rough centres."""
    ship_by_value()
    held = asked.sparkSession.sparkContext.broadcast(parts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        periods, weights, x = (np.asarray(c, dtype=float) for c in zip(*held.value))
        for batch in batches:
            for until, k in zip(batch["until"].to_pylist(), batch["k"].to_pylist()):
                near, times = x[periods < until], weights[periods < until]
                tries = [_weighted_kmeans_pp(near, times, min(k, len(near)), np.random.default_rng([k, turn]))
                         for turn in range(TRIES)]
                best = min(tries, key=lambda centres: float(distances(near, centres).min(axis=1) @ times))
                yield pa.RecordBatch.from_pydict({
                    "until": pa.array([until], pa.int32()), "k": pa.array([k], pa.int32()),
                    "centres": pa.array([np.unique(best, axis=0).tolist()], pa.list_(pa.list_(pa.float64())))})

    found = asked.mapInArrow(search, "until int, k int, centres array<array<double>>").collect()
    return {(r.until, r.k): np.asarray(r.centres, dtype=float) for r in found}


def elbow_curves(summaries: DataFrame, ks=ELBOW_KS) -> DataFrame:
    """month, k, points, cost and centres for every month and k, from stored ``summaries`` alone.

    The cost is exact but for cells that lie between two centres. No summaries give no rows.
    """
    spark = summaries.sparkSession
    schema = "month int, k int, points bigint, cost double, centres array<array<double>>"
    coordinates = [F.col("x")[at].alias(c) for at, c in enumerate(FEATURES)]
    with persisted(summaries.select("period", "part", "n", "squares", *coordinates), balance=True) as cells:
        mean = [F.sum(F.col(c) * F.col("n")) / F.sum("n") for c in FEATURES]
        parts = cells.groupBy("period", "part").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"),
                                                    F.array(*mean).alias("x")).orderBy("period", "part").collect()
        months = sorted({r.period for r in parts})
        rows = []
        if months:
            asked = spark.createDataFrame([(month + 1, k) for month in months for k in ks], "until int, k int")
            asked = asked.repartition(spark.sparkContext.defaultParallelism)
            found = starts([(r.period, r.n, r.x) for r in parts], asked)
            keys = dict(enumerate(sorted(found)))
            fits = {at: Fit(found[key], key[0]) for at, key in keys.items()}
            shared = SharedFits(cells, FEATURES, period="period", weight="n")
            shared.run(fits, ROUNDS)
            costs = shared.costs(fits)
            for at, (until, k) in keys.items():
                seen = [r for r in parts if r.period < until]
                rows.append((until - 1, k, sum(r.n for r in seen), costs[at] + sum(r.squares for r in seen),
                             fits[at].centres.tolist()))
    return spark.createDataFrame(rows, schema).withColumn("month", month_start("month"))


def elbow_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every month's readings, then fit the elbow curve of all readings so far at each month's end."""
    path = output_path(spark, "month_summaries")
    store_month_summaries(read_table(spark, root, MEASUREMENTS), path)
    return elbow_curves(spark.read.schema(SUMMARY).parquet(path))
