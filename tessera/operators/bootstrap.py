"""Bootstrap intervals in one pass over the rows.

A resample draws as many rows as there are, with replacement, so each row occurs
about Poisson(1) times.  The Poisson bootstrap draws these counts directly, here
from a hash of the row's key and the resample's number.  So every task can weigh
its own rows for all resamples at once, only sums leave it, and neither the order
of the rows nor their partitions change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.inference import line_fit
from tessera.operators.ordering import null_safe_join

RESAMPLES = 1_000
_ROWS_AT_ONCE = 512
# Chance of at most 0, 1, 2, ... occurrences, on the scale of 64-bit hashes.
_UP_TO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_STEPS = (_UP_TO[_UP_TO < 1 - 1e-12] * 2.0**64).astype(np.uint64)


def times_drawn(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample (column) draws the rows with these 64-bit keys."""
    number = np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = keys.astype(np.uint64)[:, None] + number
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_STEPS, mixed ^ (mixed >> np.uint64(31)), "right")


def resampled_sums(df: DataFrame, key: str, values: dict[str, Column], by: Sequence[str] = (), resamples: int = RESAMPLES) -> DataFrame:
    """Per group and resample: ``rows`` drawn, and the sum of each value over them.

    Rows that share a key are drawn together.  A missing value counts as 0, so leave such rows out before.
    """
    keyed = df.select(*by, F.xxhash64(key).alias("__key"), *[v.cast("double").alias(n) for n, v in values.items()])
    groups, sum_names = len(by), ["rows", *values]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            keys = batch.column(groups).to_numpy().view(np.uint64)
            held = np.stack([np.ones(len(keys)), *(c.fill_null(0.0).to_numpy() for c in batch.columns[groups + 1 :])])
            names = list(zip(*(c.to_pylist() for c in batch.columns[:groups]))) if groups else [()] * len(keys)
            rows: dict[tuple, list[int]] = {}
            for n, name in enumerate(names):
                rows.setdefault(name, []).append(n)
            for name, places in rows.items():
                total = sums.setdefault(name, np.zeros((len(held), resamples)))
                for start in range(0, len(places), _ROWS_AT_ONCE):
                    at = places[start : start + _ROWS_AT_ONCE]
                    total += held[:, at] @ times_drawn(keys[at], resamples)
        for name, total in sums.items():
            columns = [pa.array([value] * resamples, field.type) for value, field in zip(name, batch.schema)]
            yield pa.record_batch([*columns, pa.array(np.arange(resamples)), *map(pa.array, total)], names=[*by, "resample", *sum_names])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema.fields[:groups]]
    parts = keyed.mapInArrow(weigh, ", ".join([*kinds, "resample long", *[f"`{n}` double" for n in sum_names]]))
    return parts.groupBy(*by, "resample").agg(*[F.sum(n).alias(n) for n in sum_names])


def _bounds(estimate: str, level: float) -> list[Column]:
    tails = {"lower": (1 - level) / 2, "upper": (1 + level) / 2}
    return [F.percentile(estimate, F.lit(share)).alias(name) for name, share in tails.items()]


def mean_intervals(df: DataFrame, key: str, y: str, by: Sequence[str] = (), level: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """Per group: the mean of ``y`` as ``estimate``, and the bounds ``lower`` and ``upper`` of its bootstrap interval."""
    rows = df.where(F.col(y).isNotNull())
    sums = resampled_sums(rows, key, {"total": F.col(y)}, by, resamples).where("rows > 0")
    bounds = sums.withColumn("mean", F.col("total") / F.col("rows")).groupBy(*by).agg(*_bounds("mean", level))
    means = rows.groupBy(*by).agg(F.avg(y).alias("estimate"))
    return null_safe_join(means, bounds, by, "left") if by else means.crossJoin(F.broadcast(bounds))


def line_intervals(df: DataFrame, key: str, x: str, y: str, grid: int = 100, level: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """The least-squares line of ``y`` on ``x`` at ``grid`` places from the smallest to the largest x, with bootstrap bounds.

    Columns: ``k`` from 0, ``x``, ``estimate``, ``lower`` and ``upper``.  Without two different x there is no line.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    low, high, mid_x, mid_y = rows.agg(F.min(x), F.max(x), F.avg(x), F.avg(y)).first()
    place = F.lit(low) + F.col("k") * (F.lit(high) - F.lit(low)) / max(1, grid - 1)
    places = df.sparkSession.range(grid).select(F.col("id").cast("int").alias("k")).withColumn("x", place.cast("double"))
    # Sums around the overall means lose no digits.
    u, v = F.col(x) - F.lit(mid_x), F.col(y) - F.lit(mid_y)
    sums = resampled_sums(rows, key, {"u": u, "v": v, "uu": u * u, "uv": u * v}, (), resamples).where("rows > 0")
    spread = F.nullif(F.col("uu") - F.col("u") * F.col("u") / F.col("rows"), F.lit(0.0))
    lines = sums.withColumn("slope", (F.col("uv") - F.col("u") * F.col("v") / F.col("rows")) / spread)
    lines = lines.select("slope", ((F.col("v") - F.col("slope") * F.col("u")) / F.col("rows") + F.lit(mid_y)).alias("level"))
    # One row for each resample and place, whatever the size of the table.
    drawn = lines.crossJoin(F.broadcast(places)).withColumn("drawn", F.col("level") + F.col("slope") * (F.col("x") - F.lit(mid_x)))
    line = line_fit(rows, y, x).select("b0", "b1")
    found = places.join(F.broadcast(line), F.lit(True), "left").withColumn("estimate", F.col("b0") + F.col("b1") * F.col("x"))
    found = found.join(drawn.groupBy("k").agg(*_bounds("drawn", level)), "k", "left")
    real = F.col("estimate").isNotNull()
    return found.select("k", "x", "estimate", F.when(real, F.col("lower")).alias("lower"), F.when(real, F.col("upper")).alias("upper"))
