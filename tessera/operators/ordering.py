"""Row order as data: positions, running sums, previous rows and ordered splits.

A plain ``Window.orderBy(...)`` without ``partitionBy`` runs in one task, and a
window partitioned by a hot key runs that key in one task.  The operators here
split the order into range buckets instead: Spark deals the rows out by range
over all order keys, each bucket is ranked in its own task, and a small
per-bucket table of counts (or sums, or last rows) carries the order across
buckets.

Order keys are given as column names or ``(name, "asc" | "desc")`` pairs;
missing values sort last in both directions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize, rows_per_bucket

OrderKey = "str | tuple[str, str]"

BUCKET = "__bucket"


def _parse(order: Sequence) -> list[tuple[str, bool]]:
    out = []
    for key in order:
        if isinstance(key, str):
            out.append((key, False))
        else:
            name, direction = key
            out.append((name, direction.lower().startswith("desc")))
    return out


def sort_columns(order: Sequence) -> list[Column]:
    """Sort expressions for an order spec, missing values last."""
    return [F.col(n).desc_nulls_last() if desc else F.col(n).asc_nulls_last() for n, desc in _parse(order)]


def bucket_count(spark, n_rows: int) -> int:
    return max(1, math.ceil(n_rows / max(1, rows_per_bucket(spark))))


def with_order_buckets(df: DataFrame, order: Sequence, n_rows: int | None = None) -> tuple[DataFrame, int]:
    """Add ``__bucket``, a range bucket of the order, numbered in order.

    Rows of a bucket precede all rows of any later bucket, and buckets hold
    about the configured number of rows.  The ranges cover all order keys, so
    only rows that tie on every key must share a bucket.  The bucketed rows are
    written once: Spark samples the ranges anew for every run of a plan, while
    the passes over the buckets must agree on them.
    """
    n_buckets = bucket_count(df.sparkSession, df.count() if n_rows is None else n_rows)
    if n_buckets <= 1:
        return df.withColumn(BUCKET, F.lit(0.0)), 1
    dealt = df.repartitionByRange(n_buckets, *sort_columns(order))
    return materialize(dealt.withColumn(BUCKET, F.spark_partition_id().cast("double")), "order_buckets"), n_buckets


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where missing keys match each other; keys appear once."""
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def _bucket_offsets(bucketed: DataFrame, by: Sequence[str], agg: Column) -> DataFrame:
    """Per (group, bucket): the sum of ``agg`` over all earlier buckets of the group."""
    totals = bucketed.groupBy(*by, BUCKET).agg(agg.alias("__t"))
    w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*by, BUCKET, F.coalesce(F.sum("__t").over(w), F.lit(0)).alias("__off"))


def ordered_index(
    df: DataFrame,
    order: Sequence,
    by: Sequence[str] = (),
    name: str = "pos",
    n_rows: int | None = None,
) -> DataFrame:
    """Dense 0-based position of each row under ``order`` (within ``by`` groups).

    ``order`` must be a total order within each group.
    """
    bucketed, n_buckets = with_order_buckets(df, order, n_rows)
    within = Window.partitionBy(*by, BUCKET).orderBy(*sort_columns(order))
    if n_buckets == 1:
        return bucketed.withColumn(name, (F.row_number().over(within) - 1).cast("bigint")).drop(BUCKET)
    offsets = _bucket_offsets(bucketed, by, F.count(F.lit(1)))
    joined = null_safe_join(bucketed, offsets, [*by, BUCKET])
    return joined.withColumn(name, F.col("__off") + F.row_number().over(within) - 1).drop("__off", BUCKET)


def running_sums(
    df: DataFrame,
    order: Sequence,
    values: dict[str, str | Column],
    by: Sequence[str] = (),
    inclusive: bool = True,
    n_rows: int | None = None,
) -> DataFrame:
    """Sums of each value over the earlier rows of the order (and the row itself if ``inclusive``).

    ``values`` maps output names to value columns; all sums share one ordering pass.
    """
    tmp = {f"__v{i}": (F.col(v) if isinstance(v, str) else v) for i, v in enumerate(values.values())}
    bucketed, n_buckets = with_order_buckets(df.withColumns(tmp), order, n_rows)
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*by, BUCKET).orderBy(*sort_columns(order)).rowsBetween(Window.unboundedPreceding, end)
    local = {name: F.coalesce(F.sum(t).over(within), F.lit(0)) for name, t in zip(values, tmp)}
    if n_buckets == 1:
        return bucketed.withColumns(local).drop(*tmp, BUCKET)
    totals = bucketed.groupBy(*by, BUCKET).agg(*[F.sum(t).alias(f"__t{t}") for t in tmp])
    w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, BUCKET, *[F.coalesce(F.sum(f"__t{t}").over(w), F.lit(0)).alias(f"__o{t}") for t in tmp]
    )
    joined = null_safe_join(bucketed, offsets, [*by, BUCKET])
    out = joined.withColumns({name: F.col(f"__o{t}") + local[name] for name, t in zip(values, tmp)})
    return out.drop(*tmp, *[f"__o{t}" for t in tmp], BUCKET)


def running_sum(
    df: DataFrame,
    order: Sequence,
    value: str | Column,
    by: Sequence[str] = (),
    name: str = "running",
    inclusive: bool = True,
    n_rows: int | None = None,
) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the order (and the row itself if ``inclusive``)."""
    return running_sums(df, order, {name: value}, by, inclusive, n_rows)


def previous_values(
    df: DataFrame,
    order: Sequence[str],
    cols: Sequence[str],
    by: Sequence[str] = (),
    prefix: str = "prev_",
    n_rows: int | None = None,
) -> DataFrame:
    """Values of ``cols`` in the previous row of the group under an ascending order.

    The first row of each group gets missing values.  A bucket's first row
    takes the last row of the group's previous non-empty bucket, found in a
    small per-(group, bucket) table, so hot groups are spread over buckets.
    """
    order = list(order)
    bucketed, n_buckets = with_order_buckets(df, order, n_rows)
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    within = Window.partitionBy(*by, BUCKET).orderBy(*sort_columns(order))
    prev = F.lag(payload).over(within)
    if n_buckets > 1:
        last = bucketed.groupBy(*by, BUCKET).agg(
            F.max_by(payload, F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))])).alias("__last")
        )
        carry = last.select(
            *by, BUCKET, F.lag("__last").over(Window.partitionBy(*by).orderBy(BUCKET)).alias("__carry")
        )
        bucketed = null_safe_join(bucketed, carry, [*by, BUCKET])
        prev = F.coalesce(prev, F.col("__carry"))
    out = bucketed.withColumn("__prev", prev)
    out = out.withColumns({f"{prefix}{c}": F.col(f"__prev.{c}") for c in cols})
    return out.drop("__prev", "__carry", BUCKET)


def values_at_ranks(df: DataFrame, key: str, ranks: Sequence[int], n_rows: int | None = None) -> list:
    """Values of a unique, non-missing numeric key at 0-based ranks of its ascending order.

    Only per-bucket counts reach the driver; the buckets holding the requested
    ranks are then ranked in one job (each bucket in its own task).
    """
    keyed = df.select(key)
    n = keyed.count() if n_rows is None else n_rows
    bucketed, n_buckets = with_order_buckets(keyed, [key], n)
    if n_buckets == 1:
        counts = [(0.0, n)]
    else:
        counts = sorted(
            (r[BUCKET], r["n"]) for r in bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).collect()
        )
    wanted = []
    for rank in ranks:
        offset = 0
        for bucket, size in counts:
            if rank < offset + size:
                wanted.append((bucket, rank - offset + 1))
                break
            offset += size
        else:
            raise IndexError(f"rank {rank} is outside the {offset} rows")
    w = Window.partitionBy(BUCKET).orderBy(key)
    hit = F.lit(False)
    for bucket, local in wanted:
        hit = hit | ((F.col(BUCKET) == F.lit(bucket)) & (F.col("__rn") == F.lit(local)))
    found = (
        bucketed.where(F.col(BUCKET).isin(sorted({b for b, _ in wanted})))
        .withColumn("__rn", F.row_number().over(w))
        .where(hit)
        .select(BUCKET, "__rn", key)
        .collect()
    )
    by_pos = {(r[BUCKET], r["__rn"]): r[key] for r in found}
    return [by_pos[(bucket, local)] for bucket, local in wanted]


def ordered_split(
    df: DataFrame, key: str, valid_fraction: float = 0.1, name: str = "split", n_rows: int | None = None
) -> DataFrame:
    """Label rows 'train', 'valid' or 'test' by their position under ``key``.

    With N rows and v = floor(N * valid_fraction), the first N - 2v rows are
    train, the next v valid and the last v test; nothing is shuffled.  Only two
    boundary keys are computed, so labelling the rows is a narrow projection.
    Raises if any split would be empty.
    """
    n = df.count() if n_rows is None else n_rows
    v = math.floor(n * valid_fraction)
    if v <= 0 or n - 2 * v <= 0:
        raise ValueError(f"{n} rows with valid_fraction={valid_fraction} leave an empty split")
    first_valid, first_test = values_at_ranks(df, key, [n - 2 * v, n - v], n)
    k = F.col(key)
    label = (
        F.when(k < F.lit(first_valid), F.lit("train"))
        .when(k < F.lit(first_test), F.lit("valid"))
        .otherwise(F.lit("test"))
    )
    return df.withColumn(name, label)


def head(df: DataFrame, order: Sequence, n: int = 5, name: str = "pos") -> DataFrame:
    """The first ``n`` rows under ``order``, with their positions (planned as a top-k)."""
    top = df.orderBy(*sort_columns(order)).limit(n)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*sort_columns(order))) - 1).cast("bigint"))


def slice_by_position(df: DataFrame, order: Sequence, start: int, stop: int | None = None, name: str = "pos") -> DataFrame:
    """Rows at positions ``start <= p < stop`` (half-open); negative bounds count from the end."""
    in_one_task = rows_per_bucket(df.sparkSession)
    if start >= 0 and stop is not None and 0 <= stop <= in_one_task:
        # A short prefix is a top-k; no global ranking needed.
        top = df.orderBy(*sort_columns(order)).limit(max(0, stop))
        ranked = top.withColumn(name, (F.row_number().over(Window.orderBy(*sort_columns(order))) - 1).cast("bigint"))
        return ranked.where(F.col(name) >= start)
    n = df.count()
    lo = start + n if start < 0 else start
    hi = n if stop is None else (stop + n if stop < 0 else stop)
    lo, hi = max(lo, 0), min(hi, n)
    if hi - lo <= 0:
        return ordered_index(df.limit(0), order, name=name, n_rows=0)
    if n - lo <= min(hi, in_one_task):
        # A suffix: take the top of the reversed order.
        reverse = [(c, "asc" if d else "desc") for c, d in _parse(order)]
        tail = df.orderBy(*sort_columns(reverse)).limit(n - lo)
        ranked = tail.withColumn(
            name, (F.lit(n) - F.row_number().over(Window.orderBy(*sort_columns(reverse)))).cast("bigint")
        )
        return ranked.where(F.col(name) < hi)
    indexed = ordered_index(df, order, name=name, n_rows=n)
    return indexed.where((F.col(name) >= lo) & (F.col(name) < hi))


def sort_rows(df: DataFrame, order: Sequence, name: str | None = "pos") -> DataFrame:
    """Rows in the given order, missing values last; with a dense position column when ``name`` is set.

    The position makes the order part of the data, so it survives writing.
    """
    if name is None:
        return df.orderBy(*sort_columns(order))
    return ordered_index(df, order, name=name)


def top_k_per_group(df: DataFrame, order: Sequence, by: Sequence[str], k: int, name: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order within groups).

    Rows are cut into order buckets; per-(group, bucket) counts show which
    leading buckets can hold a group's first k rows, and only those rows are
    ranked, bucket by bucket.  A hot group is ranked in many tasks and most of
    its rows are dropped before any sort.
    """
    by = list(by)
    bucketed, n_buckets = with_order_buckets(df, order)
    within = Window.partitionBy(*by, BUCKET).orderBy(*sort_columns(order))
    if n_buckets == 1:
        ranked = bucketed.withColumn("__pos", (F.row_number().over(within) - 1).cast("bigint"))
    else:
        totals = bucketed.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("__t"))
        w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*by, BUCKET, F.coalesce(F.sum("__t").over(w), F.lit(0)).alias("__off"))
        # Only buckets that start before the k-th row are needed.
        needed = offsets.where(F.col("__off") < k)
        kept = null_safe_join(bucketed, needed, [*by, BUCKET], "inner")
        ranked = kept.withColumn("__pos", F.col("__off") + F.row_number().over(within) - 1).drop("__off")
    out = ranked.where(F.col("__pos") < k).drop(BUCKET)
    return out.withColumnRenamed("__pos", name) if name else out.drop("__pos")
