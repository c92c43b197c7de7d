"""k-means rounds that look at groups of neighbouring points, not at every point.

Every task orders its points so that :data:`GROUP` of them at a time lie close together, and notes each group's
bounds, mean and spread once. In a round, a group whose bounds lie nearer to one centre than to all others counts as
a whole; only the points of the other groups are compared with the centres one by one. Every point still counts for
its nearest centre, as if all had been compared.

Points may belong to several owners. The fits of all owners then move on together, in one pass a round.
"""

from __future__ import annotations

import contextlib
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators.grouped_kmeans import _weighted_kmeans_pp
from centrum.operators.shared_fits import STEPS, Fit, SharedFits, assigned, distances, sums_by
from centrum.session import persisted, ship_by_value

#: Points of a group.
GROUP = 64
#: Points of an owner that a task puts in order at a time.
AT_ONCE = 1_000_000
#: Points of a partition, unless there are too few for all cores.
PARTITION = 4_000_000

HELD = "owner int, dims int, x binary, about binary, whole binary"


def neighbours(x: np.ndarray) -> np.ndarray:
    """An order of the points in which every :data:`GROUP` of them lie close together."""
    order, open_parts = np.arange(len(x)), [(0, len(x))]
    while open_parts:
        begin, end = open_parts.pop()
        if end - begin > GROUP:
            part = order[begin:end]
            found = x[part]
            half = -(-(end - begin) // (2 * GROUP)) * GROUP  # all groups but the last are full
            widest = np.argmax(found.max(axis=0) - found.min(axis=0))
            order[begin:end] = part[np.argpartition(found[:, widest], half)]
            open_parts += [(begin, begin + half), (begin + half, end)]
    return order


def group_sizes(points: int) -> np.ndarray:
    """Points of every group: all are full but the last one."""
    return np.diff(np.append(np.arange(0, points, GROUP), points))


def whole_numbers(x: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(x * scale + 0.5).astype(np.int64)


def halves(whole: np.ndarray) -> np.ndarray:
    """Upper and lower halves of 64-bit numbers, small enough to add up exactly as doubles."""
    return np.hstack([whole >> 32, whole & 0xFFFFFFFF]).astype(float)


def summed_up(x: np.ndarray, scale: float | None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The points in their new order; every group's lowest, highest and mean coordinates and spread; its whole sums."""
    x = x[neighbours(x)]
    sizes, begins = group_sizes(len(x)), np.arange(0, len(x), GROUP)
    mean = np.add.reduceat(x, begins) / sizes[:, None]
    spread = np.add.reduceat(((x - np.repeat(mean, sizes, axis=0)) ** 2).sum(axis=1), begins)
    about = np.column_stack([np.minimum.reduceat(x, begins), np.maximum.reduceat(x, begins), mean, spread])
    return x, about, np.add.reduceat(whole_numbers(x, scale), begins) if scale else None


def surely_nearest(low: np.ndarray, high: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centre nearest to the middle of every group, and whether it is nearest to all of the group's bounds."""
    apart, width, rows = distances((low + high) / 2, centres), high - low, np.arange(len(low))
    nearest = apart.argmin(axis=1)
    lead = apart - apart[rows, nearest][:, None]
    for at in range(low.shape[1]):  # the difference of two squared distances is linear, so a corner has the least
        lead -= np.abs(centres[:, None, at] - centres[None, :, at])[nearest] * width[:, at, None]
    lead[rows, nearest] = np.inf
    reach = ((np.maximum(high.max(axis=0), centres.max(axis=0)) - np.minimum(low.min(axis=0), centres.min(axis=0))) ** 2).sum()
    return nearest, lead.min(axis=1) > 1e-9 * reach  # far above what rounding may change


def tally(x: np.ndarray, about: np.ndarray, whole: np.ndarray | None, centres: np.ndarray, scale: float | None):
    """Points, cost and coordinate sums (with ``scale``: halves of whole numbers) of every centre."""
    k, dims, sizes = len(centres), x.shape[1], group_sizes(len(x))
    mean, spread = about[:, 2 * dims:3 * dims], about[:, -1]
    nearest, sure = surely_nearest(about[:, :dims], about[:, dims:2 * dims], centres)
    own, n = nearest[sure], sizes[sure]
    cost = spread[sure] + n * ((mean[sure] - centres[own]) ** 2).sum(axis=1)
    sums = halves(whole[sure]) if scale else mean[sure] * n[:, None]
    found = [np.bincount(own, n, k), np.bincount(own, cost, k), sums_by(own, sums, k)]
    if not sure.all():
        rest = x[np.repeat(~sure, sizes)]
        own, cost = assigned(rest, centres)
        sums = halves(whole_numbers(rest, scale)) if scale else rest
        found = [a + b for a, b in zip(found, (np.bincount(own, minlength=k), np.bincount(own, cost, k), sums_by(own, sums, k)))]
    return found[0].astype(np.int64), found[1], found[2].astype(np.int64) if scale else found[2]


@contextlib.contextmanager
def held_in_groups(points: DataFrame, dims: list[int], number: int, scale: float | None = None) -> Iterator[DataFrame]:
    """About ``number`` points (owner: from 0, x0, x1, ...) in groups; ``dims`` says how many coordinates each owner uses."""
    names = [f"x{at}" for at in range(max(dims))]

    def row(owner: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        x, about, whole = summed_up(np.concatenate(parts)[:, :dims[owner]], scale)
        return pa.RecordBatch.from_arrays(
            [pa.array([owner], pa.int32()), pa.array([dims[owner]], pa.int32()), *[pa.array([None if v is None else v.tobytes()], pa.binary()) for v in (x, about, whole)]],
            names=["owner", "dims", "x", "about", "whole"])

    def run(batches: Iterable[pa.RecordBatch]):
        waiting = defaultdict(list)
        for batch in filter(len, batches):
            x = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in names])
            owners = batch["owner"].to_numpy()
            for owner in np.unique(owners).tolist():
                waiting[owner].append(x[owners == owner])
                if sum(map(len, waiting[owner])) >= AT_ONCE:
                    yield row(owner, waiting.pop(owner))
        for owner, parts in waiting.items():
            yield row(owner, parts)

    ship_by_value()
    # a round is short: with many small partitions most of it would go into starting tasks
    partitions = max(points.sparkSession.sparkContext.defaultParallelism, -(-number // PARTITION))
    with persisted(points.select("owner", *names).coalesce(partitions).mapInArrow(run, HELD)) as held:
        yield held


class NearFits(SharedFits):
    """Fits over points that :func:`held_in_groups` holds; ``owners`` names the owner of every fit (0 if left out).

    ``points`` are the same points one by one, which only :meth:`parallel_starts` needs.
    """

    def __init__(self, held: DataFrame, features, owners: dict[int, int] | None = None, points: DataFrame | None = None):
        self.features, self.coordinates = list(features), [f"x{at}" for at in range(len(features))]
        self.held, self.owners = held, owners or {}
        self.points = points.select(*[F.col(c).cast("double").alias(f"x{at}") for at, c in enumerate(features)]) if points is not None else held

    def _map(self, points: DataFrame, shared, step, schema: str) -> DataFrame:
        if points is not self.held:
            return super()._map(points, shared, step, schema)
        return self._each(shared, lambda parts: filter(None, (step(x, None, mine) for x, _, _, mine in parts)), schema)

    def _each(self, shared: dict, task, schema: str) -> DataFrame:
        """``task`` gets all points of its partition, an owner's at a time: x, about, whole and ``shared`` of the owner's fits."""
        by_owner = defaultdict(dict)
        for key, value in shared.items():
            by_owner[self.owners.get(key, 0)][key] = value
        ship_by_value()
        values = self.held.sparkSession.sparkContext.broadcast(dict(by_owner))

        def parts(batches):
            for batch in batches:
                for owner, dims, x, about, whole in zip(*(batch[c] for c in ("owner", "dims", "x", "about", "whole"))):
                    mine, dims = values.value.get(owner.as_py()), dims.as_py()
                    if mine:
                        yield (np.frombuffer(x.as_buffer()).reshape(-1, dims),
                               np.frombuffer(about.as_buffer()).reshape(-1, 3 * dims + 1),
                               np.frombuffer(whole.as_buffer(), np.int64).reshape(-1, dims) if whole.is_valid else None, mine)

        return self.held.mapInArrow(lambda batches: task(parts(batches)), schema)

    def sums(self, fits: dict[int, Fit], scale: float | None = None) -> dict[int, tuple[np.ndarray, list, np.ndarray]]:
        """Per fit: points, coordinate sums and cost of every centre. With ``scale``, sums of whole numbers of 1 / scale."""
        names = [f"s{at}" for at in range(len(self.features) * (2 if scale else 1))]

        def task(parts):
            found = {}
            for x, about, whole, mine in parts:
                for key, centres in mine.items():
                    new = tally(x, about, whole, centres, scale)
                    found[key] = [a + b for a, b in zip(found[key], new)] if key in found else new
            rows = [(key, at, n[at], cost[at], *sums[at], *[0] * (len(names) - sums.shape[1]))
                    for key, (n, cost, sums) in found.items() for at in np.flatnonzero(n).tolist()]
            if rows:
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), *[pa.int64() if scale else pa.float64()] * len(names)]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                                 names=["fit", "centre", "n", "cost", *names])

        kind = "bigint" if scale else "double"
        partial = self._each({key: fit.centres for key, fit in fits.items()}, task,
                             "fit int, centre int, n bigint, cost double, " + ", ".join(f"{c} {kind}" for c in names))
        total = [F.sum(F.col(c).cast("decimal(38,0)") if scale else F.col(c)).alias(c) for c in names]
        found = {key: (np.zeros(len(fit.centres), np.int64), [None] * len(fit.centres), np.zeros(len(fit.centres)))
                 for key, fit in fits.items()}
        for row in partial.groupBy("fit", "centre").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), *total).collect():
            n, sums, cost = found[row.fit]
            n[row.centre], cost[row.centre] = row.n, row.cost
            dims, values = fits[row.fit].centres.shape[1], [row[c] for c in names]
            sums[row.centre] = ([(int(high) << 32) + int(low) for high, low in zip(values[:dims], values[dims:2 * dims])]
                                if scale else values[:dims])
        return found

    def _drawn(self, asked: dict[int, tuple], seed: int) -> dict[int, np.ndarray]:
        """Different points per fit: those that win a draw, or any, up to a number.

        ``asked`` holds centres and what a chance is divided by per squared distance to them, or None and the number.
        """
        names = self.coordinates

        def task(parts):
            for x, about, _, mine in parts:
                rng = np.random.default_rng([seed, zlib.crc32(about)])
                for key, (centres, share) in mine.items():
                    if centres is None:
                        kept = np.unique(x, axis=0)
                        kept = kept[rng.permutation(len(kept))[:share]]
                    else:
                        kept = np.unique(x[rng.random(len(x)) < share * assigned(x, centres)[1]], axis=0)
                    columns = [*kept.T, *[np.zeros(len(kept))] * (len(names) - x.shape[1])]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), key, np.int32)), *map(pa.array, map(np.ascontiguousarray, columns))],
                                                     names=["fit", *names])

        found = defaultdict(list)
        for row in self._each(asked, task, ", ".join(["fit int", *[f"{c} double" for c in names]])).distinct().collect():
            found[row.fit].append(row[1:])
        return {key: np.array(sorted(rows)) for key, rows in found.items()}

    def owned_starts(self, ks: dict[int, set[int]], dims: list[int], seed: int) -> dict[tuple[int, int], np.ndarray]:
        """Start centres of every owner (its fit has the owner's number) for each of its ``ks``, by k-means||."""
        most = {owner: max(mine) for owner, mine in ks.items()}
        found = {owner: np.random.default_rng(seed).choice(rows[:, :dims[owner]], 1)
                 for owner, rows in self._drawn({owner: (None, 1) for owner in ks}, seed).items()}
        for at in range(1, STEPS + 1):
            costs = self.costs({owner: Fit(centres) for owner, centres in found.items()})
            asked = {owner: (found[owner], 2 * most[owner] / cost) for owner, cost in costs.items() if cost > 0}
            for owner, rows in (self._drawn(asked, seed + at) if asked else {}).items():
                found[owner] = np.unique(np.concatenate([found[owner], rows[:, :dims[owner]]]), axis=0)
        few = {owner: (None, most[owner] + len(rows)) for owner, rows in found.items() if len(rows) < most[owner]}
        for owner, rows in (self._drawn(few, seed) if few else {}).items():
            found[owner] = np.unique(np.concatenate([found[owner], rows[:, :dims[owner]]]), axis=0)
        weights = self.sums({owner: Fit(rows) for owner, rows in found.items()})
        return {(owner, k): found[owner].copy() if len(found[owner]) <= k else _weighted_kmeans_pp(
                    found[owner], weights[owner][0].astype(float), k, np.random.default_rng([seed, k]))
                for owner, mine in ks.items() for k in mine}
