"""Bootstrap intervals against resamples that are drawn one by one."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import bootstrap as B
from tessera.plans import policies


def test_draws_are_like_poisson_counts():
    drawn = B.times_drawn(np.arange(2_000, dtype=np.uint64), 500)
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.02
    assert abs((drawn == 0).mean() - np.exp(-1)) < 0.005 and drawn.max() < 16
    assert abs(np.corrcoef(drawn[:, 0], drawn[:, 1])[0, 1]) < 0.1 and abs(np.corrcoef(drawn[0], drawn[1])[0, 1]) < 0.2


@pytest.fixture(scope="module")
def rows(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/policies.parquet").select("region", "bmi", "charges").toPandas()


def test_policy_intervals_match_plain_resamples(spark, medium_dir, rows):
    found = policies.bootstrap_intervals(spark, medium_dir).toPandas()
    draw = np.random.default_rng(3)
    bars = found[found.chart == "bar"].set_index("region")
    assert set(bars.index) == set(rows.region)
    for region, part in rows.groupby("region"):
        y = part.charges.to_numpy()
        low, high = np.quantile(y[draw.integers(len(y), size=(5_000, len(y)))].mean(axis=1), [0.025, 0.975])
        got = bars.loc[region]
        assert np.isclose(got.estimate, y.mean())
        assert max(abs(got.lower - low), abs(got.upper - high)) < 0.12 * (high - low)
    line = found[found.chart == "line"].sort_values("k")
    part = rows.dropna(subset=["bmi"])
    x, y = part.bmi.to_numpy(), part.charges.to_numpy()
    grid = np.linspace(x.min(), x.max(), 100)
    fits = [np.polyval(np.polyfit(x[at], y[at], 1), grid) for at in draw.integers(len(x), size=(3_000, len(x)))]
    low, high = np.quantile(fits, [0.025, 0.975], axis=0)
    assert np.allclose(line.x, grid) and np.allclose(line.estimate, np.polyval(np.polyfit(x, y, 1), grid))
    assert (np.maximum(abs(line.lower - low), abs(line.upper - high)) < 0.12 * (high - low)).all()


def test_order_and_partitions_do_not_matter(spark):
    df = spark.range(500).select(F.col("id").alias("key"), (F.col("id") % 3).alias("g"), F.sin("id").alias("y"))
    first, second = (
        B.mean_intervals(d, "key", "y", ["g"]).toPandas().sort_values("g").reset_index(drop=True) for d in (df, df.orderBy(F.rand(1)).repartition(7))
    )
    pd.testing.assert_frame_equal(first, second, rtol=1e-9)


def test_without_a_line(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 2.0, 5.0), (3, None, 9.0)], "key long, x double, y double")
    found = B.line_intervals(df, "key", "x", "y", grid=4).collect()
    assert [(r.k, r.x, r.estimate, r.lower, r.upper) for r in sorted(found)] == [(k, 2.0, None, None, None) for k in range(4)]
    assert len(B.line_intervals(df.limit(0), "key", "x", "y", grid=4).collect()) == 4
    assert B.mean_intervals(df.limit(0), "key", "y", ["x"]).count() == 0
