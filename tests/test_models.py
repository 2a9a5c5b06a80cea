"""Model fitting: optimality of the L1 fit, a planted signal for selection and boosting, synthetic columns."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.sources.synthetic import standard_normal, synthetic_columns


@pytest.fixture(scope="module")
def planted(spark):
    """5,000 synthetic rows whose label depends on x1 and x2 only, plus a constant column."""
    base = spark.range(0, 5000).withColumnRenamed("id", "key")
    k = F.col("key")
    cols = {f"x{i}": standard_normal(11, 100 + i, k) for i in range(1, 7)}
    df = base.select("key", *[c.alias(n) for n, c in cols.items()], standard_normal(11, 200, k).alias("noise"))
    df = df.withColumn("const", F.lit(1.0))
    label = (2 * F.col("x1") - F.col("x2") + 0.5 * F.col("noise") > 0).cast("int")
    split = F.when(k < 4000, "train").when(k < 4500, "valid").otherwise("test")
    return df.withColumn("label", label).withColumn("split", split).persist()


FEATURES = ["x1", "x2", "x3", "x4", "x5", "x6", "const"]


EXPECTED = {"binom": (2.0, math.sqrt(1.6)), "z": (0.0, 1.0), "normal_1_2": (1.0, 2.0),
            "t3": (0.0, math.sqrt(3.0)), "t25": (0.0, math.sqrt(25 / 23)), "mixture": (2.5, math.sqrt(7.875))}


def test_synthetic_columns_are_reproducible_and_on_target(spark):
    keys = spark.range(0, 20000).select((F.col("id") * 7919 + 13).alias("k"))
    a = synthetic_columns(keys, "k", 5)
    b = synthetic_columns(keys.repartition(7), "k", 5)
    assert a.exceptAll(b).count() == 0
    other = synthetic_columns(keys, "k", 6)
    assert a.join(other, "k").where(a.z == other.z).count() < 10
    stats = a.agg(*[F.avg(c).alias(f"m_{c}") for c in EXPECTED], *[F.stddev_pop(c).alias(f"s_{c}") for c in EXPECTED])
    row = stats.collect()[0]
    n = 20000
    for c, (mu, sd) in EXPECTED.items():
        assert abs(row[f"m_{c}"] - mu) <= 5 * sd / math.sqrt(n), c
        assert abs(row[f"s_{c}"] - sd) <= 0.1 * sd, c
