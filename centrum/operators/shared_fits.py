"""Several k-means fits over one copy of the points.

The fits of a k sweep, or of a growing range of months, use the same points. These
are held once, and every round passes over them once: a task compares its batches with
the centres of all fits that have not settled and gives back sums per fit and centre.
Only centres and sums travel, however many points there are.

With ``period``, a fit may use the points of earlier periods only. ``order`` names the
column that tells which points come first where a fit starts at the first distinct ones.
``weight`` names a column of whole numbers: a point with weight n counts as n equal points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.operators.grouped_kmeans import _weighted_kmeans_pp
from centrum.session import ship_by_value

#: Passes of the k-means|| start that look for candidates.
STEPS = 2
#: Points compared with all centres at a time.
PIECE = 8_192


@dataclass
class Fit:
    """A model of the points of all periods, or of those before ``until``."""
    centres: np.ndarray
    until: int | None = None
    settled: bool = False
    #: Rounds run, and the points that every centre had in the last one.
    rounds: int = 0
    counts: np.ndarray | None = None


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres, coordinates added from left to right."""
    total = (x[:, None, 0] - centres[None, :, 0]) ** 2
    for at in range(1, x.shape[1]):
        total += (x[:, None, at] - centres[None, :, at]) ** 2
    return total


def assigned(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every point, ties to the lower one, and the squared distance to it.

    Equals the least of :func:`distances`, but goes through all points centre by centre, in pieces that stay in
    the processor's cache.
    """
    nearest, least = np.zeros(len(x), np.int64), np.empty(len(x))
    for begin in range(0, len(x), PIECE):
        columns = np.ascontiguousarray(x[begin:begin + PIECE].T)
        to, best, apart, step = (np.zeros(columns.shape[1], np.int32), np.full(columns.shape[1], np.inf),
                                 np.empty(columns.shape[1]), np.empty(columns.shape[1]))
        for at, centre in enumerate(centres):
            np.subtract(columns[0], centre[0], out=apart)
            np.multiply(apart, apart, out=apart)
            for column, value in zip(columns[1:], centre[1:]):
                np.subtract(column, value, out=step)
                np.multiply(step, step, out=step)
                np.add(apart, step, out=apart)
            np.maximum(to, (apart < best) * np.int32(at), out=to)  # later centres have higher numbers
            np.minimum(best, apart, out=best)
        nearest[begin:begin + PIECE], least[begin:begin + PIECE] = to, best
    return nearest, least


def sums_by(nearest: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Sums of the columns of ``values`` for each of ``k`` centres; whole numbers add up exactly."""
    if values.dtype != np.int64:
        return np.column_stack([np.bincount(nearest, weights=c, minlength=k) for c in values.T])
    # halves of 64-bit numbers are small enough to add up exactly as doubles
    high, low = values >> 32, values & 0xFFFFFFFF
    return np.column_stack([(np.bincount(nearest, weights=h, minlength=k).astype(np.int64) << 32)
                            + np.bincount(nearest, weights=l, minlength=k).astype(np.int64) for h, l in zip(high.T, low.T)])


def silhouette_scores(x: np.ndarray, own: np.ndarray, n: np.ndarray, means: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Every point's silhouette by squared distances, from its cluster and every cluster's points, mean and spread."""
    apart, rows = distances(x, means) + spread, np.arange(len(x))
    within = apart[rows, own] * n[own] / np.maximum(n[own] - 1, 1)
    apart[rows, own] = np.inf
    others = apart.min(axis=1)
    most = np.maximum(others, within)
    return np.where((n[own] > 1) & (most > 0), (others - within) / np.where(most > 0, most, 1), 0.0)


class SharedFits:
    """Fits over ``points``, which the caller holds cached."""

    def __init__(self, points: DataFrame, features, period: str | None = None, order: str | None = None,
                 weight: str | None = None):
        self.features, self.weighted = list(features), weight is not None
        self.points = points.select(*[F.col(c).cast("double").alias(f"x{at}") for at, c in enumerate(self.features)],
                                    (F.col(period) if period else F.lit(0)).cast("int").alias("period"),
                                    *([F.col(order).alias("order")] if order else []),
                                    *([F.col(weight).cast("bigint").alias("weight")] if weight else []))
        self.held = self.points
        self.coordinates = [f"x{at}" for at in range(len(self.features))]

    def _map(self, points: DataFrame, shared, step: Callable[..., pa.RecordBatch | None], schema: str) -> DataFrame:
        """``step(x, rows, shared)`` for every batch: its points, the batch itself and plain values that all tasks share."""
        ship_by_value()
        held, names = points.sparkSession.sparkContext.broadcast(shared), self.coordinates

        def run(batches: Iterable[pa.RecordBatch]):
            for batch in filter(len, batches):
                found = step(np.column_stack([batch[c].to_numpy() for c in names]), batch, held.value)
                if found is not None:
                    yield found

        return points.mapInArrow(run, schema)

    def sums(self, fits: dict[int, Fit], scale: float | None = None) -> dict[int, tuple[np.ndarray, list, np.ndarray]]:
        """Per fit: points, coordinate sums and cost of every centre. With ``scale``, sums of whole numbers of 1 / scale."""
        names, n_features, weighted = self.coordinates, len(self.features), self.weighted

        def step(x, batch, fits):
            whole = np.floor(x * scale + 0.5).astype(np.int64) if scale else x
            times = batch["weight"].to_numpy() if weighted else None
            whole = whole * times[:, None] if weighted else whole
            rows = []
            for key, (centres, until) in fits.items():
                use = batch["period"].to_numpy() < until if until is not None else slice(None)
                nearest, apart = assigned(x[use], centres)
                if weighted:
                    n = sums_by(nearest, times[use][:, None], len(centres))[:, 0]
                    apart = apart * times[use]
                else:
                    n = np.bincount(nearest, minlength=len(centres))
                cost = np.bincount(nearest, weights=apart, minlength=len(centres))
                total = sums_by(nearest, whole[use], len(centres))
                rows += [(key, at, int(n[at]), float(cost[at]), *total[at].tolist()) for at in np.flatnonzero(n).tolist()]
            columns = list(zip(*rows)) or [()] * (4 + n_features)
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), *[pa.int64() if scale else pa.float64()] * n_features]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                              names=["fit", "centre", "n", "cost", *names])

        kind = "bigint" if scale else "double"
        shared = {key: (fit.centres, fit.until) for key, fit in fits.items()}
        partial = self._map(self.points, shared, step, "fit int, centre int, n bigint, cost double, "
                            + ", ".join(f"{c} {kind}" for c in self.coordinates))
        total = [F.sum(F.col(c).cast("decimal(38,0)") if scale else F.col(c)).alias(c) for c in self.coordinates]
        found = {key: (np.zeros(len(fit.centres), np.int64), [None] * len(fit.centres), np.zeros(len(fit.centres)))
                 for key, fit in fits.items()}
        for row in partial.groupBy("fit", "centre").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), *total).collect():
            n, sums, cost = found[row.fit]
            n[row.centre], cost[row.centre] = row.n, row.cost
            sums[row.centre] = [row[c] for c in self.coordinates]
        return found

    def run(self, fits: dict[int, Fit], rounds: int, tolerance: float | None = 1e-4, scale: float | None = None) -> None:
        """Move all centres to the means of their points until none moves more than ``tolerance``, or for all ``rounds``."""
        for _ in range(rounds):
            active = {key: fit for key, fit in fits.items() if not fit.settled and len(fit.centres)}
            if not active:
                break
            for key, (n, sums, _) in self.sums(active, scale).items():
                fit, moved = active[key], active[key].centres.copy()
                for at in np.flatnonzero(n):
                    moved[at] = [float(s) / int(n[at]) / (scale or 1.0) for s in sums[at]]
                shift = np.sqrt(((moved - fit.centres) ** 2).sum(axis=1)).max()
                fit.centres, fit.settled = moved, tolerance is not None and shift <= tolerance
                fit.rounds, fit.counts = fit.rounds + 1, n

    def costs(self, fits: dict[int, Fit]) -> dict[int, float]:
        """The summed squared distance of every fit's points to their nearest centres."""
        some = {key: fit for key, fit in fits.items() if len(fit.centres)}
        return {key: 0.0 for key in fits} | {key: float(cost.sum()) for key, (_, _, cost) in self.sums(some).items()}

    def silhouettes(self, fits: dict[int, Fit]) -> dict[int, float | None]:
        """The mean silhouette of every fit by squared distances, null with fewer than two clusters.

        The mean squared distance from a point to a cluster is that to the cluster's mean plus the cluster's own spread,
        so two passes do for all fits.
        """
        clusters = {}
        for key, (n, sums, cost) in self.sums({key: fit for key, fit in fits.items() if len(fit.centres)}).items():
            used = np.flatnonzero(n)
            if len(used) > 1:
                means = np.array([sums[at] for at in used], dtype=float) / n[used, None]
                # from the distances to the centre, which lies close by, so that little is lost to rounding
                spread = cost[used] / n[used] - ((means - fits[key].centres[used]) ** 2).sum(axis=1)
                clusters[key] = fits[key].centres, used, n[used], means, np.maximum(spread, 0)

        def step(x, batch, clusters):
            found = [(key, float(silhouette_scores(x, np.searchsorted(used, assigned(x, centres)[0]), n, means, spread).sum()), len(x))
                     for key, (centres, used, n, means, spread) in clusters.items()]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*found), (pa.int32(), pa.float64(), pa.int64()))], names=["fit", "score", "n"])

        if not clusters:
            return dict.fromkeys(fits)
        scores = self._map(self.held, clusters, step, "fit int, score double, n bigint").groupBy("fit").agg(
            (F.sum("score") / F.sum("n")).alias("score"))
        return dict.fromkeys(fits) | {row.fit: row.score for row in scores.collect()}

    def first_distinct(self, k: int, untils: Iterable[int | None] = (None,)) -> dict[int | None, np.ndarray]:
        """The first ``k`` different points by ``order`` among those before each of ``untils`` (None: all points)."""
        names = self.coordinates

        def step(x, batch, _):
            order, period = batch["order"].to_numpy(), batch["period"].to_numpy()
            by_order = np.argsort(order, kind="stable")
            kept = []
            for at in np.unique(period):
                rows = by_order[period[by_order] == at]
                kept.append(rows[np.sort(np.unique(x[rows], axis=0, return_index=True)[1])[:k]])
            kept = np.concatenate(kept)
            return pa.RecordBatch.from_arrays([pa.array(period[kept]), pa.array(order[kept]), *map(pa.array, x[kept].T.copy())],
                                              names=["period", "order", *names])

        schema = ", ".join(["period int", "order bigint", *[f"{c} double" for c in self.coordinates]])
        place = F.row_number().over(Window.partitionBy("period").orderBy("order"))
        rows = (self._map(self.points, None, step, schema).groupBy("period", *self.coordinates)
                .agg(F.min("order").alias("order")).withColumn("place", place).where(F.col("place") <= k)
                .orderBy("order").collect())
        found = {}
        for until in untils:
            different = dict.fromkeys(tuple(row[c] for c in self.coordinates) for row in rows
                                      if until is None or row.period < until)
            found[until] = np.asarray(list(different)[:k], dtype=float).reshape(-1, len(self.features))
        return found

    def distinct(self, most: int) -> np.ndarray:
        """Up to ``most`` different points."""
        names = self.coordinates

        def step(x, batch, _):
            found = np.unique(x, axis=0)[:most]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], names=names)

        rows = self._map(self.points, None, step, ", ".join(f"{c} double" for c in self.coordinates)).distinct().limit(most)
        return np.asarray(sorted(map(tuple, rows.collect())), dtype=float).reshape(-1, len(self.features))

    def parallel_starts(self, ks: Iterable[int], seed: int) -> dict[int, Fit]:
        """Start centres for every k, from one k-means|| search for the largest (Bahmani et al., 2012).

        Each step keeps points with a chance of twice the largest k times their share of the cost. The candidates
        are weighted by the points nearest to them, and every k chooses among them.
        """
        ks, names = list(ks), self.coordinates
        most = max(ks)
        schema = ", ".join(f"{c} double" for c in self.coordinates)
        first = self.points.withColumn("chance", F.rand(seed)).agg(F.min_by(F.struct(*names), "chance").alias("x")).first().x
        if first is None:
            return {k: Fit(np.zeros((0, len(self.features)))) for k in ks}
        found = np.asarray([first], dtype=float)
        for at in range(1, STEPS + 1):
            total = self.costs({0: Fit(found)})[0]
            if total <= 0:
                break

            def step(x, batch, centres):
                near = assigned(x, centres)[1]
                kept = np.unique(x[batch["chance"].to_numpy() * total < 2 * most * near], axis=0)
                return pa.RecordBatch.from_arrays([pa.array(c) for c in kept.T.copy()], names=names)

            rows = self._map(self.points.withColumn("chance", F.rand(seed + at)), found, step, schema).distinct().collect()
            found = np.unique(np.concatenate([found, np.asarray(rows, dtype=float).reshape(-1, found.shape[1])]), axis=0)
        if len(found) < most:
            found = np.unique(np.concatenate([found, self.distinct(most + len(found))]), axis=0)
        weight = self.sums({0: Fit(found)})[0][0].astype(float)
        return {k: Fit(found.copy() if len(found) <= k else _weighted_kmeans_pp(found, weight, k, np.random.default_rng([seed, k])))
                for k in ks}
