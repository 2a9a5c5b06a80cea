"""Reproducible random columns keyed by row, independent of partitioning and file order.

Each uniform draw is a hash of (seed, stream, key): the same key always gets
the same value, whichever task computes it.  Normals come from the Box-Muller
transform, binomials from sums of Bernoulli draws, Student t from a normal
over the root of a scaled chi-square sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import ordered_index


def uniform(seed: int, stream: int | Column, key: Column) -> Column:
    """A uniform draw in (0, 1) from the top 53 bits of a 64-bit hash."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), stream if isinstance(stream, Column) else F.lit(stream), key), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def standard_normal(seed: int, stream: int | Column, key: Column) -> Column:
    """A standard normal draw (Box-Muller on two hashed uniforms)."""
    s = stream if isinstance(stream, Column) else F.lit(stream)
    u1 = uniform(seed, s * 2, key)
    u2 = uniform(seed, s * 2 + 1, key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def binomial(seed: int, stream: int, key: Column, n: int, p: float) -> Column:
    """Number of successes in ``n`` hashed Bernoulli(p) trials."""
    trials = F.sequence(F.lit(1), F.lit(n))
    return F.aggregate(
        trials, F.lit(0).cast("bigint"),
        lambda acc, i: acc + F.when(uniform(seed, F.lit(stream * 1000) + i, key) < F.lit(p), 1).otherwise(0),
    )


def chi_square(seed: int, stream: int, key: Column, dof: int) -> Column:
    """Sum of ``dof`` squared hashed standard normals."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(dof)),
        F.lit(0.0),
        lambda acc, i: acc + F.pow(standard_normal(seed, F.lit(stream * 1000) + i, key), 2),
    )


def student_t(seed: int, stream: int, key: Column, dof: int) -> Column:
    z = standard_normal(seed, stream * 1000, key)
    return z / F.sqrt(chi_square(seed, stream + 1, key, dof) / F.lit(float(dof)))


def synthetic_columns(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Binomial(10, 0.2), N(0,1), N(1, 2^2), t(3), t(25) and a half-and-half normal mixture per row.

    The mixture takes N(0, 1) at even and N(5, 1.5^2) at odd rank of ``key``
    (an exact interleave), so ranks are computed with the bucketed ordering.
    """
    k = F.col(key)
    ranked = ordered_index(df.select(key), [key], name="__rank")
    mix_z = standard_normal(seed, 60, k)
    return ranked.select(
        key,
        binomial(seed, 10, k, 10, 0.2).alias("binom"),
        standard_normal(seed, 20, k).alias("z"),
        (F.lit(1.0) + F.lit(2.0) * standard_normal(seed, 30, k)).alias("normal_1_2"),
        student_t(seed, 40, k, 3).alias("t3"),
        student_t(seed, 50, k, 25).alias("t25"),
        F.when(F.col("__rank") % 2 == 0, mix_z).otherwise(F.lit(5.0) + F.lit(1.5) * mix_z).alias("mixture"),
    )
