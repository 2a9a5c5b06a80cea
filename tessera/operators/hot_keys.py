"""Joins in which one key may hold a large part of all rows.

Keys are counted on both sides first.  Rows of the keys that exceed what one task
should read are cut into parts, and every part of one side meets every part of the
other in a task of its own.  All other rows take an ordinary join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import null_safe_join
from tessera.session import materialize, rows_per_bucket


def hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str], most: int) -> DataFrame:
    """Keys with more than ``most`` rows on a side, and the parts that each side is cut into."""
    counts = left.groupBy(*on).agg(F.count(F.lit(1)).alias("__left"), F.lit(0).cast("long").alias("__right")).unionByName(
        right.groupBy(*on).agg(F.lit(0).cast("long").alias("__left"), F.count(F.lit(1)).alias("__right"))
    )
    both = counts.groupBy(*on).agg(F.sum("__left").alias("__left"), F.sum("__right").alias("__right"))
    parts = [F.greatest(F.ceil(F.col(c) / most), F.lit(1)).cast("int").alias(f"{c}_parts") for c in ("__left", "__right")]
    return both.where((F.col("__left") > most) | (F.col("__right") > most)).select(*on, *parts)


def _without(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    other = keys.select(*[F.col(k).alias(f"__r_{k}") for k in on])
    return df.join(other, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in on], "left_anti")


def spread_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", most: int | None = None) -> DataFrame:
    """The rows of an inner or left join on ``on``, where missing keys match each other.

    No task reads much more than ``most`` rows of a key from either side (by
    default ``spark.tessera.order.rowsPerBucket``).  The sides share no column
    names but the keys.  Rows of hot keys are written once with their parts, so
    that a task that runs again finds them in the same ones.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how}")
    on, most = list(on), most or rows_per_bucket(left.sparkSession)
    hot = materialize(hot_keys(left, right, on, most), "hot_keys")
    if hot.isEmpty():
        return null_safe_join(left, right, on, how)

    def in_parts(df: DataFrame, own: str, other: str) -> DataFrame:
        rows = null_safe_join(df, hot, on).withColumn(own, F.pmod(F.monotonically_increasing_id(), F.col(f"{own}_parts")).cast("int"))
        rows = materialize(rows, "hot_rows")
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))

    ours = in_parts(left, "__left", "__right").drop("__left_parts")
    theirs = in_parts(right, "__right", "__left").drop("__left_parts", "__right_parts").withColumn("__met", F.lit(True))
    met = null_safe_join(ours, theirs, [*on, "__left", "__right"], how)
    # A key with several parts on the right has matches there, so a row that finds none in one part is no row of the result.
    met = met.where(F.col("__met") | (F.col("__right_parts") == 1)).drop("__left", "__right", "__right_parts", "__met")
    return null_safe_join(_without(left, hot, on), _without(right, hot, on), on, how).unionByName(met)
