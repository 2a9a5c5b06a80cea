"""Regression summaries, diagnostics, distribution functions and densities against known answers."""

from __future__ import annotations

import math

import pytest
from tessera.operators.charts import auto_histogram, density, joint_density

# The 18 (age, price) pairs of a textbook used-car regression example.
AGES = [4, 4, 4, 5, 5, 6, 7, 7, 8, 8, 8, 9, 9, 10, 10, 11, 12, 13]
PRICES = [6200, 5700, 6800, 5600, 4500, 4900, 4600, 4300, 4200, 4500, 4000, 3200, 3100, 2500, 2100, 2600, 2400, 2200]
SAMPLE = [3.8, 5.3, 3.5, 4.5, 7.2, 5.1]


@pytest.fixture()
def cars(spark):
    rows = [(i, "m", float(a), float(p)) for i, (a, p) in enumerate(zip(AGES, PRICES))]
    return spark.createDataFrame(rows, "id bigint, make string, age double, price double")


def test_joint_density_within_one_percent_of_exact(spark):
    rows = [(float(i % 17) + (i % 5) * 0.3, float((i * 37) % 101) + (i % 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = joint_density(df, "x", "y", 20).collect()
    n = len(rows)
    xs = [r[0] for r in rows]
    ys = [r[1] for r in rows]
    mx, my = sum(xs) / n, sum(ys) / n
    vx = sum((a - mx) ** 2 for a in xs) / (n - 1)
    vy = sum((b - my) ** 2 for b in ys) / (n - 1)
    cxy = sum((a - mx) * (b - my) for a, b in rows) / (n - 1)
    f = n ** (-1 / 3)
    hxx, hyy, hxy = vx * f, vy * f, cxy * f
    det = hxx * hyy - hxy * hxy
    peak = max(r.density for r in got)

    def exact(px, py):
        tot = 0.0
        for a, b in rows:
            dx, dy = px - a, py - b
            q = (hyy * dx * dx - 2 * hxy * dx * dy + hxx * dy * dy) / det
            tot += math.exp(-0.5 * q)
        return tot / (2 * math.pi * math.sqrt(det) * n)

    for r in got[::37]:
        assert abs(r.density - exact(r.x, r.y)) <= 0.01 * peak
