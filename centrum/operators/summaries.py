"""Small weighted summaries of points, one per period, that stand in for the points in k-means.

A period's points are cut into cells around rough centres. A cell is as wide as a fixed share
of its distance to the centre, so stray points far away get cells of their own and the error
stays small against the clustering cost at any scale (Har-Peled and Mazumdar, 2004). Of a cell
only its count, mean and squared distances to the mean are kept: when a cell belongs to one
centre, its cost follows from these exactly.

Figures of cells add up, so tasks reduce their own points first and only cells are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators.grouped_kmeans import GroupedKMeans, centres_table
from centrum.operators.shared_fits import distances
from centrum.session import cut_lineage, persisted, ship_by_value

#: Rough centres of a period; a summary serves fits with at most half as many centres.
PARTS = 30
#: Rounds that improve the rough centres.
ROUNDS = 3
#: Width of a cell against its distance to the rough centre.
WIDTH = 0.2
#: Cells of a period. Where there would be more, neighbouring cells are merged.
MOST_CELLS = 20_000


def rough_centres(points: DataFrame, dims: int) -> dict[int, np.ndarray]:
    """A few centres per period of ``points`` (period, _id, x)."""
    ks = cut_lineage(points.select("period").distinct().withColumn("k", F.lit(PARTS)))
    engine = GroupedKMeans(points, "period", dims, ks.count(), fixed_dims=True)
    state = engine.run(engine.kmeans_parallel(ks), ROUNDS)
    found: dict[int, list] = {}
    for row in centres_table(state, "period").orderBy("period", "cluster").collect():
        found.setdefault(row.period, []).append(row.centre)
    return {period: np.asarray(centres, dtype=float) for period, centres in found.items()}


def summarise(points: DataFrame, features, period: str, order: str, most: int = MOST_CELLS) -> DataFrame:
    """period, part, n, x and squares of every cell: its rough centre, points, mean and squared distances to the mean.

    ``order`` tells points of a period apart. No points give no cells.
    """
    dims = len(features)
    points = points.select(F.col(period).cast("int").alias("period"), F.col(order).alias("_id"),
                           F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    with persisted(points, balance=True) as points:
        centres = rough_centres(points, dims)
        ship_by_value()
        spark = points.sparkSession

        def by_period(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
            """Points of one period with their nearest rough centres and distances."""
            for batch in filter(len, batches):
                x = batch["x"].flatten().to_numpy().reshape(-1, dims)
                periods = batch["period"].to_numpy()
                for at in np.unique(periods).tolist():
                    mine = x[periods == at]
                    apart = distances(mine, shared.value[at])
                    yield at, mine, apart.argmin(axis=1), apart.min(axis=1)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for at, x, _, apart in by_period(batches):
                yield pa.RecordBatch.from_pydict({"period": pa.array([at], pa.int32()), "n": [len(x)], "cost": [apart.sum()]})

        shared = spark.sparkContext.broadcast(centres)
        spans = {r.period: float(np.sqrt(r.cost / r.n)) for r in points.mapInArrow(
            measure, "period int, n bigint, cost double").groupBy("period").agg(
                F.sum("n").alias("n"), F.sum("cost").alias("cost")).collect()}

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for at, x, part, apart in by_period(batches):
                span = spans[at] or 1.0
                ring = np.ceil(np.log2(np.maximum(np.sqrt(apart) / span, 1.0))).astype(np.int64)
                offset = x - shared.value[at][part]
                cell = np.floor(offset / (WIDTH * span * 2.0 ** ring)[:, None]).astype(np.int64)
                cells, place = np.unique(np.column_stack([part, ring, cell]), axis=0, return_inverse=True)
                place = place.ravel()
                moments = [np.bincount(place, weights=w, minlength=len(cells)) for w in (*offset.T, (offset ** 2).sum(axis=1))]
                yield pa.RecordBatch.from_pydict({
                    "period": pa.array(np.full(len(cells), at, np.int32)), "part": cells[:, 0].astype(np.int32),
                    "cell": pa.array(cells[:, 1:].tolist(), pa.list_(pa.int64())), "n": np.bincount(place),
                    **{f"s{j}": m for j, m in enumerate(moments)}})

        sums = [f"s{j}" for j in range(dims + 1)]
        cells = points.mapInArrow(cut, "period int, part int, cell array<bigint>, n bigint, "
                                  + ", ".join(f"{s} double" for s in sums))
        added = [F.sum(c).alias(c) for c in ("n", *sums)]
        cells = cut_lineage(cells.groupBy("period", "part", "cell").agg(*added))

    # the first number of a cell is its ring, which stays; halving the others merges neighbours
    wider = F.transform("cell", lambda v, at: F.when(at == 0, v).otherwise(F.floor(v / 2)))
    while crowded := [r.period for r in cells.groupBy("period").count().where(F.col("count") > most).collect()]:
        cell = F.when(F.col("period").isin(crowded), wider).otherwise(F.col("cell"))
        cells = cut_lineage(cells.withColumn("cell", cell).groupBy("period", "part", "cell").agg(*added))
    places = spark.createDataFrame([(period, part, c) for period, cs in centres.items() for part, c in enumerate(cs.tolist())],
                                   "period int, part int, centre array<double>")
    means = [F.col("centre")[j] + F.col(f"s{j}") / F.col("n") for j in range(dims)]
    pulled = sum(F.col(f"s{j}") * F.col(f"s{j}") for j in range(dims)) / F.col("n")
    return cells.join(F.broadcast(places), ["period", "part"]).select(
        "period", "part", "n", F.array(*means).alias("x"), F.greatest(F.lit(0.0), F.col(f"s{dims}") - pulled).alias("squares"))
