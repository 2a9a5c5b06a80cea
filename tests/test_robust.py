"""Least-absolute-residual lines against all lines through two points."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tessera.operators.robust import cut_polygon, least_absolute_line


def smallest_mean(points) -> float:
    """Some best line runs through two of the points, so trying all of those finds it."""
    points = np.array(points, float)
    x, y = np.unique(points, axis=0).T
    best = np.inf
    for i, j in combinations(range(len(x)), 2):
        if x[i] != x[j]:
            slope = (y[j] - y[i]) / (x[j] - x[i])
            best = min(best, np.abs(points[:, 1] - y[i] - slope * (points[:, 0] - x[i])).mean())
    return best


def test_polygon_loses_the_side_beyond_the_limit():
    square = np.array([[0.0, 0], [2, 0], [2, 2], [0, 2]])
    left = cut_polygon(square, np.array([1.0, 0]), 1.0)
    assert sorted(map(tuple, left)) == [(0, 0), (0, 2), (1, 0), (1, 2)]
    assert len(cut_polygon(square, np.array([1.0, 0]), -1.0)) == 0


def test_groups_of_every_kind(spark):
    rng = np.random.default_rng(5)
    groups = {
        "noisy": [(a, 20_000 - 900 * a + rng.normal(0, 700)) for a in rng.integers(0, 20, 150)],
        "junk": [(a, 9e8 if k % 5 == 0 else 8_000 - 300 * a + k % 7) for k, a in enumerate(rng.integers(0, 15, 80))],
        "exact": [(a, 3.0 * a + 1) for a in range(6)],
        "two": [(1, 5.0), (3, 9.0)],
        "two heights": [(1, 5.0), (1, 50.0), (2, 7.0), (2, 7.0), (2, 90.0)],
        "repeated": [(1, 4.0)] * 30 + [(2, 8.0)] * 3 + [(9, 1.0)] * 20,
        None: [(a, a * a) for a in range(12)],
    }
    rows = [(g, float(x), float(y)) for g, points in groups.items() for x, y in points]
    rows += [("one x", 2.0, 5.0), ("one x", 2.0, 7.0), ("noisy", None, 3.0), ("noisy", 3.0, None), ("nothing", None, 1.0)]
    found = {r.g: r for r in least_absolute_line(spark.createDataFrame(rows, "g string, age double, price double"), "price", "age", ["g"]).collect()}
    assert found.keys() == groups.keys() | {"one x"}
    assert found["one x"][1:] == (2, None, None, None)
    for g, points in groups.items():
        r, (x, y) = found[g], np.array(points, float).T
        assert r.n == len(points)
        assert r.mean_abs_residual == pytest.approx(np.abs(y - r.b0 - r.b1 * x).mean(), rel=1e-6, abs=1e-6)
        assert r.mean_abs_residual <= smallest_mean(points) * (1 + 1e-5) + 1.1e-3, g


def test_empty_table(spark):
    assert least_absolute_line(spark.createDataFrame([], "g string, x double, y double"), "y", "x", ["g"]).collect() == []
