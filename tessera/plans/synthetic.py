"""Synthetic stand-in columns for every project, their moments and normal probability plots."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.inference import moments, normal_qq
from tessera.sources.synthetic import synthetic_columns
from tessera.session import materialize
from tessera.sources.tables import load_table

SEED = 20240601
# Theoretical mean and standard deviation of each synthetic column.
EXPECTED = {
    "binom": (2.0, math.sqrt(1.6)),
    "z": (0.0, 1.0),
    "normal_1_2": (1.0, 2.0),
    "t3": (0.0, math.sqrt(3.0)),
    "t25": (0.0, math.sqrt(25.0 / 23.0)),
    "mixture": (2.5, math.sqrt(7.875)),
}


def synthetic_table(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Binomial, normal, Student t and mixture columns keyed by project_id."""
    projects = load_table(spark, base_dir, "projects").select("project_id")
    return synthetic_columns(projects, "project_id", seed)


def moment_check(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Empirical mean and population sd of each synthetic column beside the theoretical values."""
    table = synthetic_table(spark, base_dir, seed)
    got = moments(table, list(EXPECTED))
    exp = spark.createDataFrame(
        [(c, m, s) for c, (m, s) in EXPECTED.items()], "column string, expected_mean double, expected_std double"
    )
    return got.join(F.broadcast(exp), "column")


def normal_qq_check(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Probability-plot slope, intercept and correlation of t3, t25, mixture and z."""
    # The hashed draws are computed once and read by every ranking pass.
    table = materialize(synthetic_table(spark, base_dir, seed), "synthetic_table")
    cols = ["t3", "t25", "mixture", "z"]
    long = table.select("project_id", *cols).unpivot(["project_id"], cols, "column", "value")
    _, line = normal_qq(long, "value", "project_id", ["column"])
    return line.select("column", "n", "slope", "intercept", "r")
