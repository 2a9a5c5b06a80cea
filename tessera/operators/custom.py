"""Caller-supplied functions: per value, per row, per column and per group.

Built-in column expressions are preferred everywhere else; these operators
exist for a caller's own logic and run it in Arrow batches.  Group
functions never see a whole hot group at once: groups are cut into chunks
along the order (range buckets), with look-back rows carried into each chunk
or a caller-supplied combine step merging the chunk results.  Table functions read
a group row by row instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import BUCKET, with_order_buckets


def map_values(df: DataFrame, col: str, fn: Callable, return_type: str, name: str) -> DataFrame:
    """Add ``name`` = ``fn(value)`` for each value of ``col``; missing values give missing."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        out = values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fn(v))
        return out.astype("object") if return_type in ("boolean", "string") else out

    return df.withColumn(name, apply(F.col(col)))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a row-wise function to each Arrow batch of rows (``fn`` maps a batch to a batch)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def map_columns(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one column transform to each listed column; stays in the JVM."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def _with_context(bucketed: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add, to each (group, bucket) chunk, the group's last row of the previous non-empty bucket."""
    cols = [c for c in bucketed.columns if c != BUCKET]
    row = F.struct(*[F.col(c) for c in cols])
    last = bucketed.groupBy(*by, BUCKET).agg(F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("__last"))
    prev = last.select(BUCKET, F.lag("__last").over(Window.partitionBy(*by).orderBy(BUCKET)).alias("__ctx_row"))
    ctx = prev.where(F.col("__ctx_row").isNotNull()).select(
        *[F.col(f"__ctx_row.{c}").alias(c) for c in cols], BUCKET, F.lit(True).alias("__ctx")
    )
    return bucketed.withColumn("__ctx", F.lit(False)).unionByName(ctx)


def transform_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    context_rows: int = 1,
) -> DataFrame:
    """Apply ``fn`` to each group's rows in order; ``fn`` returns one row per input row.

    ``fn`` may look back at most ``context_rows`` rows (0 or 1).  Groups are
    cut into order buckets and each chunk also receives the group's previous
    row, so a hot group is spread over many tasks with the same result.
    """
    if context_rows not in (0, 1):
        raise ValueError("context_rows must be 0 or 1")
    bucketed, n_buckets = with_order_buckets(df, order)
    chunks = _with_context(bucketed, by, order) if (n_buckets > 1 and context_rows) else bucketed.withColumn(
        "__ctx", F.lit(False)
    )
    order = list(order)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        n_ctx = int(pdf["__ctx"].sum())
        res = fn(pdf.drop(columns=["__ctx", BUCKET]))
        if len(res) != len(pdf):
            raise ValueError("a group transform must return one row per input row")
        return res.iloc[n_ctx:]

    return chunks.groupBy(*by, BUCKET).applyInPandas(run, schema)


def apply_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Reduce each group's ordered rows with ``fn``.

    With ``combine``, ``fn`` runs on order chunks of each group and
    ``combine`` merges the chunk results (given in chunk order, same schema),
    so no task holds a whole hot group.  Without it each group must fit in
    one task's memory.
    """
    order = list(order)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="mergesort").reset_index(drop=True))

    if combine is None:
        return df.groupBy(*by).applyInPandas(run, schema)
    bucketed, _ = with_order_buckets(df, order)

    def run_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = pdf[BUCKET].iloc[0]
        out = run(pdf.drop(columns=[BUCKET]))
        return out.assign(**{BUCKET: bucket})

    partial = bucketed.groupBy(*by, BUCKET).applyInPandas(run_chunk, f"{schema}, {BUCKET} double")

    def run_combine(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values(BUCKET, kind="mergesort").drop(columns=[BUCKET]).reset_index(drop=True)
        return combine(ordered)

    return partial.groupBy(*by).applyInPandas(run_combine, schema)


def table_function(df: DataFrame, function: type, returns: str, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows that a caller's table function returns for each group, any number of them.

    ``function`` is a class whose ``eval`` is called with one row after another, in
    order, and yields rows of the schema ``returns``.  Each group has an instance of
    its own, which may keep what it needs of earlier rows; a ``terminate`` method
    may yield rows at the end.  No group is held in memory, so it may have any size,
    but its rows are read by one task, as the function depends on their order.
    """
    return F.udtf(function, returnType=returns)(df.asTable().partitionBy(*by).orderBy(*order))
