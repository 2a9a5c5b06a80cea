"""Profiles, descriptive statistics, frequencies and per-group extremes.

Grouped operators drop rows with a missing key unless told otherwise, and
every aggregate is a partial-then-final aggregation in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import contains_literal
from tessera.operators.ordering import ordered_index, sort_columns


def _drop_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, ordinal, lower-case SQL type, row count and column count."""
    spark = df.sparkSession
    schema = [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(schema, "column string, ordinal int, type string")
    n = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return cols.crossJoin(F.broadcast(n)).withColumn("n_cols", F.lit(len(schema)).cast("int"))


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per column over non-missing values.

    ``exact`` quartiles interpolate between order statistics; otherwise they
    come from the bounded-memory quantile sketch (rank error about 1/accuracy).
    """
    from tessera.operators.quantiles import exact_percentiles

    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column", "x")
    x = F.col("x")
    names = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
    moments = long.where(x.isNotNull()).groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        *([] if exact else [F.percentile_approx(x, p, accuracy).cast("double").alias(n) for n, p in names]),
    )
    if exact:
        quart = exact_percentiles(long, "x", [p for _, p in names], ["column"]).groupBy("column").agg(
            *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for n, p in names]
        )
        moments = moments.join(quart, "column")
    return moments.select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def column_means(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    names = names or [f"mean_{c}" for c in cols]
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(n) for c, n in zip(cols, names)])


def distinct_in_first_seen_order(df: DataFrame, col: str, order: str, first_name: str = "first_seen") -> DataFrame:
    """Distinct values (missing included) with their first order key and 0-based rank of appearance."""
    firsts = df.groupBy(col).agg(F.min(order).alias(first_name))
    return ordered_index(firsts, [first_name], name="pos")


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-missing value, with its position by count descending then value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return ordered_index(counts, [(name, "desc"), col], name="pos")


def count_containing(df: DataFrame, col: str, fragment: str, name: str = "n") -> DataFrame:
    """Rows whose text contains a literal, case-sensitive fragment."""
    return df.agg(F.count_if(F.coalesce(contains_literal(col, fragment), F.lit(False))).alias(name))


def count_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column, one row per column."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("n_missing")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def argmax_row(df: DataFrame, score: Column, order: Sequence) -> DataFrame:
    """The row with the largest non-missing score; the first row under ``order`` wins ties."""
    scored = df.withColumn("__score", score).where(F.col("__score").isNotNull())
    return scored.orderBy(F.col("__score").desc(), *sort_columns(order)).limit(1)


def group_extreme(df: DataFrame, by: Sequence[str], col: str, which: str, name: str) -> DataFrame:
    fn = F.min if which == "min" else F.max
    return _drop_null_keys(df, by).groupBy(*by).agg(fn(col).alias(name))


def group_first(df: DataFrame, by: Sequence[str], col: str, order: Sequence[str], name: str) -> DataFrame:
    """Value in each group's first row under ``order``, even when it is missing."""
    first = F.min_by(F.struct(*[F.col(c) for c in order], F.col(col).alias("__v")), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*by).agg(first.alias("__first"))
    return out.select(*by, *[F.col(f"__first.{c}").alias(c) for c in order], F.col("__first.__v").alias(name))


def group_argmax(df: DataFrame, by: Sequence[str], score: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Whole best row per group (largest score, first under ``order`` on ties); missing keys dropped.

    A ``max_by`` aggregate keeps one candidate per group in each task before
    the shuffle, so a hot group costs no more than a small one.
    """
    rows = _drop_null_keys(df, by).where(F.col(score).isNotNull())
    rank_key = F.struct(F.col(score).alias("s"), *[(-F.col(c)).alias(f"o{i}") for i, c in enumerate(order)])
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), rank_key)
    out = rows.groupBy(*by).agg(best.alias("__best"))
    return out.select(*by, *[F.col(f"__best.{c}").alias(c) for c in keep])


def group_summary(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    return _drop_null_keys(df, by).groupBy(*by).agg(*aggs)


def group_size(df: DataFrame, by: Sequence[str], name: str = "n", drop_null_keys: bool = True) -> DataFrame:
    src = _drop_null_keys(df, by) if drop_null_keys else df
    return src.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def share_containing(df: DataFrame, by: Sequence[str], col: str, fragment: str, name: str = "n_hits") -> DataFrame:
    """Per group: rows, rows containing the fragment, and their share."""
    hit = F.coalesce(contains_literal(col, fragment), F.lit(False))
    out = _drop_null_keys(df, by).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias(name))
    return out.withColumn("share", F.col(name) / F.col("n"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "Sequence", "Column", "DataFrame", "Window", "F")]
