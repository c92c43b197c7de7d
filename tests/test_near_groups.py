"""Groups of neighbouring points give the sums of all points, while few of them are looked at one by one."""

from __future__ import annotations

import numpy as np
import pytest

import centrum.operators.near_groups as near
from centrum.operators.shared_fits import assigned, sums_by


@pytest.mark.parametrize("scale", [None, 1e6])
def test_groups_give_the_sums_of_all_points(monkeypatch, scale):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.random((100_001, 2)).round(4), rng.integers(0, 2, 100_001)])
    centres = np.array([[0.2, 0.2, 0], [0.8, 0.3, 1], [0.5, 0.9, 0], [0.5, 0.9, 0], [7, 7, 7]])
    one_by_one = []
    monkeypatch.setattr(near, "assigned", lambda rest, c: (one_by_one.append(len(rest)), assigned(rest, c))[1])
    n, cost, sums = near.tally(*near.summed_up(x, scale), centres[[0, 1, 2, 4]], scale)
    assert sum(one_by_one) < len(x) / 3
    nearest, apart = assigned(x, centres[[0, 1, 2, 4]])
    assert n.tolist() == np.bincount(nearest, minlength=4).tolist()
    assert np.allclose(cost, np.bincount(nearest, apart, 4))
    if scale:
        whole = sums_by(nearest, near.whole_numbers(x, scale), 4)
        assert ((sums[:, :3] << 32) + sums[:, 3:]).tolist() == whole.tolist()
    else:
        assert np.allclose(sums, sums_by(nearest, x, 4))
    # of two equal centres the first one gets the points
    assert near.tally(*near.summed_up(x, scale), centres, scale)[0].tolist() == [*n[:3], 0, 0]


def test_negative_and_equal_points_are_summed():
    x = np.full((200, 1), -2.5)
    n, cost, sums = near.tally(*near.summed_up(x, 1e6), np.array([[0.0], [-2.0]]), 1e6)
    assert n.tolist() == [0, 200] and np.isclose(cost[1], 50)
    assert (int(sums[1, 0]) << 32) + int(sums[1, 1]) == -500_000_000
