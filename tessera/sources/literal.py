"""Labelled tables assembled from chosen columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_from_columns(df: DataFrame, columns: Mapping[str, str], labels: str | None = None) -> DataFrame:
    """A table of the chosen columns (renamed, in order) with a text row label first.

    The label is the ``labels`` column's value as text (integers in plain
    decimal), or missing when ``labels`` is None.  No row is added or dropped.
    """
    if labels is None:
        label = F.lit(None).cast("string")
    else:
        dtype = df.schema[labels].dataType
        src = F.col(labels)
        label = src.cast("decimal(38,0)").cast("string") if isinstance(dtype, T.IntegralType) else src.cast("string")
    return df.select(label.alias("label"), *[F.col(src).alias(out) for out, src in columns.items()])
