"""Selecting, filtering, cleaning, joining and stacking tables.

Keys are always explicit columns; there is no hidden row index.  Filters and
projections are plain DataFrame expressions so that they reach the Parquet
scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import is_not
from tessera.operators.hot_keys import spread_join
from tessera.operators.ordering import null_safe_join


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def select_by_ordinal(df: DataFrame, ordinals: Sequence[int]) -> DataFrame:
    """Columns at 0-based schema positions, under their own names."""
    names = df.columns
    return df.select(*[F.col(f"`{names[i]}`") for i in ordinals])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every column but the named ones; naming a column that does not exist is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*cols)


def lookup(df: DataFrame, key: str, value, cols: Sequence[str]) -> DataFrame:
    """Cells of the rows whose key equals ``value``."""
    return df.where(F.col(key) == F.lit(value)).select(key, *cols)


def slice_by_label(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows whose key lies in the closed range [lo, hi]."""
    return df.where(F.col(key).between(lo, hi))


def filter_rows(df: DataFrame, all_of: Iterable[Column] = (), any_of: Iterable[Column] = ()) -> DataFrame:
    """Rows meeting every ``all_of`` predicate and at least one ``any_of`` predicate (missing is false)."""
    cond = F.lit(True)
    for c in all_of:
        cond = cond & F.coalesce(c, F.lit(False))
    alts = list(any_of)
    if alts:
        anyc = F.lit(False)
        for c in alts:
            anyc = anyc | F.coalesce(c, F.lit(False))
        cond = cond & anyc
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Sequence | DataFrame) -> DataFrame:
    """Rows whose value is in the list (or in a one-column table, by a semi join); missing never matches."""
    if isinstance(values, DataFrame):
        other = values.select(F.col(values.columns[0]).alias(col)).distinct()
        return df.join(other, col, "left_semi")
    return df.where(F.col(col).isin(list(values)))


def filter_missing(df: DataFrame, col: str, missing: bool = True) -> DataFrame:
    """Rows where ``col`` is (or is not) missing."""
    return df.where(F.col(col).isNull() if missing else F.col(col).isNotNull())


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose value differs from ``value``; rows with a missing value are kept."""
    return df.where(is_not(col, value))


def key_check(df: DataFrame, key: str) -> DataFrame:
    """Whether ``key`` identifies rows: row count, distinct keys (missing counted once) and uniqueness."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))).alias("n_keys"),
    )
    n_keys = F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint")
    return agg.select(F.lit(key).alias("key"), "n_rows", n_keys.alias("n_keys"), (F.col("n_rows") == n_keys).alias("unique"))


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, suffix: str | None = None) -> DataFrame:
    if mapping:
        df = df.withColumnsRenamed(dict(mapping))
    if suffix:
        df = df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns})
    return df


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Change column types; ``strict=False`` turns unconvertible values into missing values."""
    conv = (lambda c, t: F.col(c).cast(t)) if strict else (lambda c, t: F.col(c).try_cast(t))
    return df.withColumns({c: conv(c, t) for c, t in types.items()})


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def replace_values(df: DataFrame, col: str, mapping: Mapping[object, object]) -> DataFrame:
    """Whole-value substitution (not substring), exact and case-sensitive."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def impute_median(df: DataFrame, col: str, by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Fill missing values with the exact median (per group when ``by`` is given, falling back to global)."""
    from tessera.operators.windows import median_of

    name = name or col
    global_median = median_of(df, col).withColumnRenamed("median", "__gm")
    out = df.crossJoin(F.broadcast(global_median))
    fill = [F.col("__gm")]
    if by:
        group_medians = median_of(df, col, by).withColumnRenamed("median", "__grm")
        out = null_safe_join(out, group_medians, list(by), "left")
        fill = [F.col("__grm"), F.col("__gm")]
    return out.withColumn(name, F.coalesce(F.col(col), *fill)).drop("__gm", "__grm")


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "left",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Equi-join on a composite key where missing keys match; clashing non-key columns get suffixes.

    Duplicate keys multiply, as in any relational join.  Give ``rows_per_task`` where a few keys may
    hold much of a table: keys with more rows than that are counted first and spread over many tasks.
    """
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lren = left.withColumnsRenamed({c: f"{c}{suffixes[0]}" for c in clash})
    rren = right.withColumnsRenamed({c: f"{c}{suffixes[1]}" for c in clash})
    if rows_per_task:
        return spread_join(lren, rren, on, how, rows_per_task)
    return null_safe_join(lren, rren, list(on), how)


def attach_features(df: DataFrame, features: DataFrame, key: Sequence[str], suffix: str = "") -> DataFrame:
    """Left-join a one-row-per-key feature table."""
    feats = features.withColumnsRenamed({c: f"{c}{suffix}" for c in features.columns if c not in key}) if suffix else features
    return df.join(feats, list(key), "left")


def align_to(df: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Conform ``df`` to ``target``'s keys; keys absent from ``df`` get missing values."""
    return null_safe_join(target.select(*key), df, list(key), "left")


def concat_rows(frames: Sequence[DataFrame], source_col: str | None = None, sources: Sequence[str] | None = None) -> DataFrame:
    """Stack tables by column name, keeping duplicates; optionally tag each row with its source."""
    out = None
    for i, f in enumerate(frames):
        if source_col:
            f = f.withColumn(source_col, F.lit(sources[i] if sources else str(i)))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out
