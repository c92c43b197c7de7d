"""Areas with too many Fatal readings against a plain search over all rectangles."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from centrum.plans.fatal_areas import Rectangles, areas_of, dealt


def log_likelihood(fatal, n):
    return sum(k * math.log(k / n) for k in (fatal, n - fatal) if k)


def plain_areas(cell, fatal, intervals):
    """(llr, cells, a_low, b_low, a_high, b_high, points, fatal) of every allowed rectangle, best first."""
    n, all_fatal, found = len(cell), int(fatal.sum()), []
    spans = list(itertools.combinations(range(intervals + 1), 2))
    for (a0, a1), (b0, b1) in itertools.product(spans, spans):
        inside = (cell >= [a0, b0]).all(axis=1) & (cell < [a1, b1]).all(axis=1)
        m, hit = int(inside.sum()), int(fatal[inside].sum())
        if 0 < m <= n / 5 and hit / m > (all_fatal - hit) / (n - m):
            llr = log_likelihood(hit, m) + log_likelihood(all_fatal - hit, n - m) - log_likelihood(all_fatal, n)
            found.append((-round(llr, 8), (a1 - a0) * (b1 - b0), a0, b0, a1, b1, m, hit))
    return sorted(found)


@pytest.fixture(scope="module")
def points():
    """Two planted areas of a 6 by 6 grid, one much clearer than the other."""
    rng = np.random.default_rng(2)
    xy = rng.uniform(0, 6, (1500, 2))
    xy[:2] = [[0, 0], [6, 6]]
    cell = np.minimum(np.floor(xy), 5).astype(int)
    share = np.where((cell == [1, 1]).all(axis=1) | (cell == [1, 2]).all(axis=1), 0.9, 0.15)
    share = np.where((cell == [4, 4]).all(axis=1), 0.7, share)
    return xy, cell, (rng.random(1500) < share).astype(float)


def frame(spark, xy, fatal):
    return spark.createDataFrame(pd.DataFrame({"a": xy[:, 0], "b": xy[:, 1] * 10, "f": fatal})).repartition(3)


def test_planted_areas_are_found(spark, points):
    xy, cell, fatal = points
    found = areas_of(frame(spark, xy, fatal), intervals=6, repetitions=1000).collect()
    assert len(found) == 2 and [r.area for r in found] == [1, 2]
    taken = np.zeros((6, 6), dtype=bool)
    plain = iter(plain_areas(cell, fatal, 6))
    for row in found:
        llr, _, a0, b0, a1, b1, m, hit = next(r for r in plain if not taken[r[2]:r[4], r[3]:r[5]].any())
        taken[a0:a1, b0:b1] = True
        assert (row.points, row.fatal) == (m, hit) and row.llr == pytest.approx(-llr) and row.p <= 0.01
        assert (row.a_low, row.a_high, row.b_low, row.b_high) == pytest.approx((a0, a1, b0 * 10, b1 * 10))


def test_shuffled_labels_give_no_area(spark, points):
    xy, _, fatal = points
    assert areas_of(frame(spark, xy, np.random.default_rng(0).permutation(fatal)), intervals=6, repetitions=1000).count() == 0


def test_dealing_equals_shuffling(points):
    """The chance of a ratio is the same whether cells are dealt counts or readings are shuffled."""
    _, cell, fatal = points
    n = np.zeros((6, 6), np.int64)
    np.add.at(n, tuple(cell.T), 1)
    areas, rng = Rectangles(n, 0.2), np.random.default_rng(1)

    def shuffled():
        table = np.zeros((6, 6))
        np.add.at(table, tuple(cell.T), rng.permutation(fatal))
        return table

    by_deal = np.sort([areas.ratios(dealt(rng, n, int(fatal.sum())))[1].max() for _ in range(2000)])
    by_shuffle = np.sort([areas.ratios(shuffled())[1].max() for _ in range(2000)])
    large = np.sort([areas.ratios(dealt(rng, n * 10**6, int(fatal.sum()) * 10**6) / 10**6)[1].max() for _ in range(50)])
    assert np.abs(np.searchsorted(by_shuffle, by_deal) / 2000 - np.arange(2000) / 2000).max() < 0.06
    assert large.max() < 0.1 * by_deal.min() + 1


def test_cases_without_areas(spark, points):
    xy, _, fatal = points
    for some in (frame(spark, xy, fatal).limit(0), frame(spark, xy, fatal * 0), frame(spark, xy * 0, fatal)):
        assert areas_of(some, repetitions=10).count() == 0
