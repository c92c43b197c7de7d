"""k-means that leaves out the points farthest from all centres, so that strays do not pull them.

Every round keeps the nearest points anew. Which ones is found without sorting: tasks count points
and sum coordinates per leading digits of the distance, and only the digits in which the limit falls
are looked at more closely. Equal distances are told apart by the order column in the same way, so
the number of kept points is exact however many points are equally far.

Starts are tried on a small summary of the points; a centre must hold a least share of them there and
in the end, so a few strays never keep one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators.grouped_kmeans import _weighted_kmeans_pp
from centrum.operators.kmeans import SEED, SETTLED, TOL
from centrum.operators.shared_fits import distances
from centrum.operators.summaries import summarise
from centrum.session import persisted, ship_by_value

#: Bits of a distance, and then of the order, looked at in one pass.
DIGIT = 16
#: So many points around the limit are ranked at once instead.
FEW = 10_000
#: Starts tried on the summary, and small centres moved elsewhere in each.
TRIES = 20
MOVES = 10


@dataclass
class Kept:
    """Points kept per centre, and their means."""
    n: np.ndarray
    means: np.ndarray


def ranks(x: np.ndarray, order: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centre, and two whole numbers that sort points by distance and then by order."""
    apart = distances(x, centres)
    # doubles that are not negative sort like their bits; turning the sign bit sorts signed numbers likewise
    return apart.argmin(axis=1), apart.min(axis=1).view(np.uint64), order.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)


def keep_nearest(points: DataFrame, dims: int, centres: np.ndarray, keep: int) -> Kept:
    """The ``keep`` points (order, x0, x1, ...) nearest to any of ``centres``."""
    ship_by_value()
    names = [f"x{at}" for at in range(dims)]
    n, sums, passed = np.zeros(len(centres), np.int64), np.zeros((len(centres), dims)), []

    def inside(batches: Iterator[pa.RecordBatch]):
        """Points whose leading digits are those passed so far."""
        for batch in filter(len, batches):
            x = np.column_stack([batch[c].to_numpy() for c in names])
            nearest, *keys = ranks(x, batch["order"].to_numpy(), centres)
            here = np.ones(len(x), dtype=bool)
            for at, digit in enumerate(passed):
                here &= digit_of(keys, at) == digit
            if here.any():
                yield x[here], nearest[here], [key[here] for key in keys]

    def digit_of(keys: list[np.ndarray], at: int) -> np.ndarray:
        per_key = 64 // DIGIT
        shift = np.uint64(64 - DIGIT * (at % per_key + 1))
        return ((keys[at // per_key] >> shift) & np.uint64((1 << DIGIT) - 1)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, nearest, keys in inside(batches):
            cells, place = np.unique(digit_of(keys, len(passed)) * len(centres) + nearest, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells // len(centres)), pa.array((cells % len(centres)).astype(np.int32)), pa.array(np.bincount(place)),
                 *[pa.array(np.bincount(place, weights=c, minlength=len(cells))) for c in x.T]],
                names=["digit", "centre", "n", *names])

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, nearest, keys in inside(batches):
            yield pa.RecordBatch.from_arrays(
                [*[pa.array((key ^ np.uint64(1 << 63)).view(np.int64)) for key in keys], pa.array(nearest.astype(np.int32)),
                 *map(pa.array, x.T.copy())], names=["far", "order", "centre", *names])

    columns = ", ".join(f"{c} double" for c in names)
    left, around = keep, None
    while left and (around is None or around > FEW) and len(passed) < 2 * 64 // DIGIT:
        table = (points.mapInArrow(count, f"digit bigint, centre int, n bigint, {columns}").groupBy("digit", "centre")
                 .agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names]).orderBy("digit").toPandas())
        per_digit = table.groupby("digit")["n"].sum().sort_index()
        fits = per_digit.cumsum() <= left
        whole = table[table.digit.isin(per_digit.index[fits])]
        np.add.at(n, whole.centre.to_numpy(), whole.n.to_numpy())
        np.add.at(sums, whole.centre.to_numpy(), whole[names].to_numpy())
        left -= int(whole.n.sum())
        if fits.all():
            break
        passed, around = [*passed, int(per_digit.index[~fits][0])], int(per_digit[~fits].iloc[0])
    if left and around is not None:
        near = points.mapInArrow(list_all, f"far bigint, order bigint, centre int, {columns}").orderBy("far", "order").limit(left)
        for row in near.collect():
            n[row.centre] += 1
            sums[row.centre] += [row[c] for c in names]
    return Kept(n, np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres))


def starts(cells: np.ndarray, times: np.ndarray, k: int, keep: int, least: float) -> list[np.ndarray]:
    """Centres of trimmed fits on weighted ``cells`` that all hold ``least`` points, best first."""
    found = []
    for turn in range(TRIES):
        rng = np.random.default_rng([SEED, k, turn])
        centres = _weighted_kmeans_pp(cells, times.astype(float), k, rng, iters=1)
        if len(centres) < k:
            return found
        for _ in range(MOVES):
            for _ in range(50):
                apart = distances(cells, centres)
                near, far = apart.argmin(axis=1), apart.min(axis=1)
                by_distance = np.argsort(far, kind="stable")
                kept = np.empty(len(cells))
                kept[by_distance] = np.clip(keep - (np.cumsum(times[by_distance]) - times[by_distance]), 0, times[by_distance])
                held = np.bincount(near, weights=kept, minlength=k)
                sums = np.column_stack([np.bincount(near, weights=kept * c, minlength=k) for c in cells.T])
                moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1e-9)[:, None], centres)
                still, centres = np.allclose(moved, centres, rtol=0, atol=TOL), moved
                if still:
                    break
            small = np.flatnonzero(held < least)
            if not len(small):
                found.append((float(kept @ far), turn, centres))
                break
            if not kept @ far > 0:
                break
            centres = centres.copy()
            centres[small[0]] = cells[rng.choice(len(cells), p=kept * far / (kept @ far))]
    return [centres for _, _, centres in sorted(found, key=lambda f: f[:2])]


def fit_trimmed(points: DataFrame, features, order: str, k: int, left_out: float = 0.1,
                least: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Centres and their kept points of k-means without the farthest share ``left_out`` of ``points``.

    Every centre keeps at least the share ``least`` of all points. There are fewer than ``k`` centres only where
    no start leads to so many; no points give none.
    """
    dims = len(features)
    held = points.select(F.col(order).cast("bigint").alias("order"),
                         *[F.col(c).cast("double").alias(f"x{at}") for at, c in enumerate(features)])
    with persisted(held, balance=True) as held:
        n = held.count()
        keep = n - int(n * left_out + 1e-9)
        summary = summarise(held.withColumn("period", F.lit(0)), [f"x{at}" for at in range(dims)], "period", "order")
        rows = summary.select("n", "x").orderBy("part", "x").collect()
        times, cells = np.asarray([r.n for r in rows]), np.asarray([r.x for r in rows], dtype=float).reshape(-1, dims)
        for wanted in range(min(k, len(cells)), 0, -1):
            for centres in starts(cells, times, wanted, keep, least * n):
                for _ in range(SETTLED):
                    kept = keep_nearest(held, dims, centres, keep)
                    if np.sqrt(((kept.means - centres) ** 2).sum(axis=1)).max() <= TOL:
                        break
                    centres = kept.means
                if kept.n.min() >= least * n:
                    return centres, kept.n
    return np.zeros((0, dims)), np.zeros(0, np.int64)
