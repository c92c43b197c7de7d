"""Areas of (a, b) where Fatal readings are too frequent to be chance: a scan statistic (Kulldorff, 1997).

Readings are counted once per cell of a grid. All rectangles of cells are then judged on that small table by
running sums, so no reading is looked at twice. How often chance alone gives such an area is learned by dealing
the Fatal readings to the cells anew many times, spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators.clean import usable_points
from centrum.operators.features import Bounds, learn_bounds
from centrum.session import persisted, ship_by_value
from centrum.sources.tables import MEASUREMENTS, read_table

#: Intervals that the range of a, and of b, is cut into.
INTERVALS = 20
#: Largest share of the readings in an area, and largest chance of a reported one.
LARGEST, CHANCE = 0.2, 0.01
#: Times the Fatal readings are dealt anew. At a chance of 0.01 the estimate's standard error is 0.001.
REPETITIONS = 10_000
#: NumPy deals fewer readings than this one by one; beyond, binomial draws are shifted to the known total.
EXACT_DEAL = 900_000_000

AREAS = ("area int, a_low double, a_high double, b_low double, b_high double, "
         "points bigint, fatal bigint, llr double, p double")


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


class Rectangles:
    """All rectangles of whole cells with some, but at most ``largest``, of the points."""

    def __init__(self, points: np.ndarray, largest: float):
        self.low, self.high = np.triu_indices(len(points) + 1, 1)
        self.total, inside = int(points.sum()), self.sums(points)
        self.allowed = (inside > 0) & (inside <= self.total * largest)
        self.inside = inside[self.allowed]
        rows, columns = np.nonzero(self.allowed)
        self.a_low, self.a_high, self.b_low, self.b_high = self.low[rows], self.high[rows], self.low[columns], self.high[columns]

    def sums(self, cells: np.ndarray) -> np.ndarray:
        """What every rectangle holds of ``cells``, by intervals of a and then of b."""
        running = np.pad(cells.cumsum(axis=0).cumsum(axis=1), ((1, 0), (1, 0)))
        bands = running[self.high] - running[self.low]
        return bands[:, self.high] - bands[:, self.low]

    def ratios(self, fatal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fatal points inside, and the log-likelihood ratio; 0 where the share inside is not the higher one."""
        hit, all_hit = self.sums(fatal)[self.allowed], fatal.sum()
        outside = self.total - self.inside
        apart = (x_log_x(hit) + x_log_x(self.inside - hit) - x_log_x(self.inside)
                 + x_log_x(all_hit - hit) + x_log_x(outside - all_hit + hit) - x_log_x(outside))
        together = x_log_x(all_hit) + x_log_x(self.total - all_hit) - x_log_x(self.total)
        return hit, np.where(hit / self.inside > (all_hit - hit) / outside, apart - together, 0.0)


def dealt(rng: np.random.Generator, points: np.ndarray, fatal: int) -> np.ndarray:
    """Fatal points per cell when all labels are shuffled."""
    total = int(points.sum())
    if total < EXACT_DEAL:
        return rng.multivariate_hypergeometric(points.ravel(), fatal, method="marginals").reshape(points.shape)
    drawn = rng.binomial(points, fatal / total).astype(float)
    return np.clip(drawn - points * ((drawn.sum() - fatal) / total), 0, points)


def interval(c: str, bounds: Bounds, intervals: int) -> Column:
    if bounds.lo == bounds.hi:
        return F.lit(0)
    place = F.floor((F.col(c) - F.lit(bounds.lo)) / F.lit(bounds.hi - bounds.lo) * intervals)
    return F.least(place, F.lit(intervals - 1)).cast("int")


def fatal_areas(spark: SparkSession, root: str) -> DataFrame:
    """Rectangles of (a, b) with more Fatal readings than chance explains, the clearest first."""
    return areas_of(usable_points(read_table(spark, root, MEASUREMENTS), ("a", "b"), with_label=True))


def areas_of(points: DataFrame, intervals: int = INTERVALS, repetitions: int = REPETITIONS) -> DataFrame:
    """Areas of ``points`` (a, b and f: 1 if Fatal) that share no cell: edges, points, fatal, llr and p.

    Among equal ratios the area with fewest cells is taken, then the one with the lowest edges. No points, or
    points of one kind only, give no areas.
    """
    spark = points.sparkSession
    with persisted(points.select("a", "b", "f")) as points:
        bounds = learn_bounds(points, ["a", "b"])
        if bounds["a"].lo is None:
            return spark.createDataFrame([], AREAS)
        cells = points.groupBy(interval("a", bounds["a"], intervals).alias("i"), interval("b", bounds["b"], intervals).alias("j"))
        counted = cells.agg(F.count("*").alias("n"), F.sum("f").cast("bigint").alias("fatal")).collect()
    n, fatal = np.zeros((2, intervals, intervals), np.int64)
    for row in counted:
        n[row.i, row.j], fatal[row.i, row.j] = row.n, row.fatal
    rectangles, all_fatal = Rectangles(n, LARGEST), int(fatal.sum())
    if not len(rectangles.inside) or all_fatal in (0, n.sum()):
        return spark.createDataFrame([], AREAS)
    ship_by_value()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = Rectangles(n, LARGEST)
        for batch in batches:
            best = [judged.ratios(dealt(np.random.default_rng(turn), n, all_fatal))[1].max() for turn in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"llr": pa.array(best, pa.float64())})

    by_chance = np.asarray([r.llr for r in spark.range(repetitions).mapInArrow(deal, "llr double").collect()])
    hit, llr = rectangles.ratios(fatal)
    r = rectangles
    size = (r.a_high - r.a_low) * (r.b_high - r.b_low)
    # equal counts give ratios that may differ in their last digits
    order = np.lexsort([r.a_high, r.b_low, r.a_low, size, -np.round(llr, 8)])
    taken, rows = np.zeros(n.shape, dtype=bool), []

    def edge(c: str, at: int) -> float:
        low, high = bounds[c].lo, bounds[c].hi
        return high if at == intervals else low + (high - low) * int(at) / intervals

    for at in order:
        p = float((by_chance >= llr[at] - 1e-8).mean())
        if llr[at] <= 0 or p > CHANCE:
            break
        area = np.s_[r.a_low[at]:r.a_high[at], r.b_low[at]:r.b_high[at]]
        if not taken[area].any():
            taken[area] = True
            rows.append((len(rows) + 1, edge("a", r.a_low[at]), edge("a", r.a_high[at]), edge("b", r.b_low[at]),
                         edge("b", r.b_high[at]), int(r.inside[at]), int(hit[at]), float(llr[at]), p))
    return spark.createDataFrame(rows, AREAS)
