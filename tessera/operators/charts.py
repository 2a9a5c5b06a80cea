"""The bounded tables behind charts: histograms, densities, lines, bands, cells and points.

Spark computes what a chart would draw; drawing is left to the caller.  Every
output is bounded by the grid or bin count (times the number of groups), not
by the number of input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.distributions import t_quantile_col
from tessera.operators.ordering import null_safe_join, top_k_per_group
from tessera.functions.scalars import spread_hash

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _join_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a per-group statistics table; without groups it is one row and broadcast."""
    if not by:
        return left.crossJoin(F.broadcast(right))
    return null_safe_join(left, right, list(by), "inner")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: Column | int) -> Column:
    """1-based bin of x among ``bins`` equal bins of [lo, hi], left-closed, the last also right-closed."""
    nb = F.lit(bins) if isinstance(bins, int) else bins
    raw = F.floor((x - lo) * nb / (hi - lo)).cast("int") + F.lit(1)
    return F.least(F.greatest(raw, F.lit(1)), nb.cast("int"))


def fixed_histograms(df: DataFrame, ranges: dict[str, tuple[float, float]], bins: int = 50) -> DataFrame:
    """Histograms of several columns on fixed ranges; values outside the range or missing are dropped.

    One row per (scale, bin), empty bins included: scale, bin, lo, hi, count.
    """
    long = df.select(*ranges).unpivot([], list(ranges), "scale", "x")
    lo_expr = F.lit(None).cast("double")
    hi_expr = F.lit(None).cast("double")
    for name, (lo, hi) in ranges.items():
        lo_expr = F.when(F.col("scale") == name, F.lit(float(lo))).otherwise(lo_expr)
        hi_expr = F.when(F.col("scale") == name, F.lit(float(hi))).otherwise(hi_expr)
    ranged = long.withColumns({"__lo": lo_expr, "__hi": hi_expr}).where(
        (F.col("x") >= F.col("__lo")) & (F.col("x") <= F.col("__hi"))
    )
    counts = ranged.groupBy("scale", equal_width_bin(F.col("x"), F.col("__lo"), F.col("__hi"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(name, float(lo), float(hi)) for name, (lo, hi) in ranges.items()], "scale string, __lo double, __hi double"
    ).crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    framed = grid.select(
        "scale",
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("__lo") + F.col("bin") * width).alias("hi"),
    )
    # The grid is (number of scales x bins) rows.
    return F.broadcast(framed).join(counts, ["scale", "bin"], "left").select(
        "scale", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def min_max_intensity(cells: DataFrame, value: str, name: str = "intensity") -> DataFrame:
    """Add (v - min) / (max - min) over all cells, 0 when all values are equal."""
    mm = cells.agg(F.min(value).alias("__mn"), F.max(value).alias("__mx"))
    out = cells.crossJoin(F.broadcast(mm))
    scaled = F.when(F.col("__mx") == F.col("__mn"), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("__mn")) / (F.col("__mx") - F.col("__mn"))
    )
    return out.withColumn(name, scaled.cast("double")).drop("__mn", "__mx")


def auto_histogram(df: DataFrame, value: str, by: Sequence[str] = (), max_bins: int = 50) -> DataFrame:
    """Freedman-Diaconis histogram per group, empty bins included, with counts and densities.

    Width h = 2 IQR n^(-1/3); bins = min(max_bins, ceil((max - min) / h)), or
    floor(sqrt(n)) when the IQR is 0; at least 1.  Bins span [min, max]
    ([min - 0.5, max + 0.5] when all values are equal).
    """
    x = F.col(value).cast("double")
    vals = df.select(*by, x.alias("__x")).where(F.col("__x").isNotNull())
    from tessera.operators.quantiles import exact_percentiles

    quart = exact_percentiles(vals, "__x", [0.25, 0.75], by).groupBy(*by).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("__q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("__q3"),
    )
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__x").alias("__mn"), F.max("__x").alias("__mx")
    )
    stats = null_safe_join(stats, quart, list(by), "inner") if by else stats.crossJoin(F.broadcast(quart))
    iqr = F.col("__q3") - F.col("__q1")
    h = F.lit(2.0) * iqr * F.pow(F.col("__n").cast("double"), F.lit(-1.0 / 3.0))
    fd = F.ceil((F.col("__mx") - F.col("__mn")) / h)
    raw_bins = F.when(iqr > 0, F.least(F.lit(max_bins), fd)).otherwise(
        F.least(F.lit(max_bins), F.floor(F.sqrt(F.col("__n").cast("double"))))
    )
    stats = stats.select(
        *by,
        "__n",
        F.greatest(raw_bins.cast("int"), F.lit(1)).alias("__bins"),
        F.when(F.col("__mx") == F.col("__mn"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("__lo"),
        F.when(F.col("__mx") == F.col("__mn"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("__hi"),
    )
    binned = _join_groups(vals, stats, by).select(
        *by, equal_width_bin(F.col("__x"), F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin")
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("__hi") - F.col("__lo")) / F.col("__bins")
    grid = stats.select(*by, "__n", "__lo", "__bins", width.alias("__w"), F.explode(F.sequence(F.lit(1), F.col("__bins"))).alias("bin"))
    out = null_safe_join(grid, counts, [*by, "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lo"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("hi"),
        cnt.alias("count"),
        (cnt / (F.col("__n") * F.col("__w"))).alias("density"),
    )


def category_spread(df: DataFrame, category: str, value: str, bands: int = 50) -> DataFrame:
    """Per category, the count in each of ``bands`` equal bands of the value over all rows (a swarm's width)."""
    kept = df.where(F.col(category).isNotNull() & F.col(value).isNotNull())
    mm = kept.agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    lo, hi = F.col("__lo"), F.col("__hi")
    band = F.when(hi == lo, F.lit(1)).otherwise(equal_width_bin(F.col(value).cast("double"), lo, hi, bands))
    counted = kept.crossJoin(F.broadcast(mm)).groupBy(category, band.alias("band"), "__lo", "__hi").agg(
        F.count(F.lit(1)).alias("n")
    )
    width = (hi - lo) / F.lit(float(bands))
    return counted.select(
        category,
        F.col("band").cast("int").alias("band"),
        (lo + (F.col("band") - 1) * width).alias("lo"),
        (lo + F.col("band") * width).alias("hi"),
        "n",
    )


def kde_grid_stats(df: DataFrame, value: str, by: Sequence[str], grid: int, min_rows: int = 1) -> DataFrame:
    """Per group: n, bandwidth h = sd * n^(-1/5) and the grid from min - 3h to max + 3h."""
    x = F.col(value).cast("double")
    stats = df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"),
        F.stddev_samp(x).alias("__sd"),
        F.min(x).alias("__mn"),
        F.max(x).alias("__mx"),
    ).where(F.col("__n") >= min_rows)
    h = F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    return stats.withColumn("bandwidth", h).withColumns(
        {"__start": F.col("__mn") - 3 * F.col("bandwidth"), "__end": F.col("__mx") + 3 * F.col("bandwidth")}
    )


def kde_on_points(
    df: DataFrame, value: str, points: DataFrame, by: Sequence[str], name: str = "density"
) -> DataFrame:
    """Gaussian kernel density of ``value`` at each row of ``points`` (with ``x``, ``bandwidth``, ``__n``).

    Rows are first reduced to counts per distinct value, so the kernel sum
    costs distinct values times points, and the result is exact.  A group of
    equal values has no bandwidth and so no density.
    """
    x = F.col(value).cast("double")
    values = df.where(x.isNotNull()).groupBy(*by, x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    joined = _join_groups(values, points, by) if by else values.crossJoin(F.broadcast(points))
    u = F.try_divide(F.col("x") - F.col("__v"), F.col("bandwidth"))
    kernel = F.col("__c") * F.exp(F.lit(-0.5) * u * u)
    keys = [c for c in points.columns]
    summed = joined.groupBy(*keys).agg(F.sum(kernel).alias("__s"))
    dens = F.try_divide(F.col("__s"), F.col("__n") * F.col("bandwidth") * F.lit(_SQRT_2PI))
    return summed.withColumn(name, dens)


def density(df: DataFrame, value: str, by: Sequence[str] = (), grid: int = 100, min_rows: int = 1) -> DataFrame:
    """Gaussian kernel density on a ``grid``-point grid per group (Scott-style bandwidth sd * n^(-1/5))."""
    stats = kde_grid_stats(df, value, by, grid, min_rows)
    step = (F.col("__end") - F.col("__start")) / F.lit(float(grid - 1))
    points = stats.select(
        *by, "__n", "bandwidth", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k"), "__start", step.alias("__step")
    ).select(*by, "__n", "bandwidth", F.col("k").cast("int").alias("k"), (F.col("__start") + F.col("k") * F.col("__step")).alias("x"))
    dens = kde_on_points(df, value, points, by)
    return dens.select(*by, "k", "x", "density", "bandwidth")


def joint_density(df: DataFrame, x: str, y: str, grid: int = 50, cells_per_sigma: float = 4.0) -> DataFrame:
    """2-D Gaussian kernel density on a ``grid`` x ``grid`` mesh, with both 1-D marginals.

    Kernel covariance H = S n^(-1/3) (S the sample covariance).  Rows are
    pre-binned to a fine mesh (cell width at most 1/``cells_per_sigma`` of
    the kernel's standard deviation per axis) weighted at the cell centroid,
    so the kernel step no longer grows with the row count.  Marginals use the
    1-D bandwidth sd n^(-1/5) on the same axis points, exactly.
    """
    pts = df.select(F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")).where(
        F.col("__x").isNotNull() & F.col("__y").isNotNull()
    )
    st = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_samp("__x").alias("vx"),
        F.var_samp("__y").alias("vy"),
        F.covar_samp("__x", "__y").alias("cxy"),
        F.min("__x").alias("mnx"),
        F.max("__x").alias("mxx"),
        F.min("__y").alias("mny"),
        F.max("__y").alias("mxy"),
    ).collect()[0]
    n = st["n"]
    spark = df.sparkSession
    schema = "i int, j int, x double, y double, density double, marginal_x double, marginal_y double"
    if n < 2 or not st["vx"] or not st["vy"]:
        return spark.createDataFrame([], schema)
    f = n ** (-1.0 / 3.0)
    hxx, hyy, hxy = st["vx"] * f, st["vy"] * f, st["cxy"] * f
    det = hxx * hyy - hxy * hxy
    if det <= 0:
        return spark.createDataFrame([], schema)
    sx, sy = math.sqrt(hxx), math.sqrt(hyy)
    x0, x1 = st["mnx"] - 3 * sx, st["mxx"] + 3 * sx
    y0, y1 = st["mny"] - 3 * sy, st["mxy"] + 3 * sy
    # Pre-binning mesh: fine relative to the kernel width.  Far outliers only add empty cells, which cost nothing.
    nx = math.ceil((st["mxx"] - st["mnx"]) / (sx / cells_per_sigma)) + 1
    ny = math.ceil((st["mxy"] - st["mny"]) / (sy / cells_per_sigma)) + 1
    wx = (st["mxx"] - st["mnx"]) / nx or 1.0
    wy = (st["mxy"] - st["mny"]) / ny or 1.0
    cells = pts.groupBy(
        F.floor((F.col("__x") - F.lit(st["mnx"])) / F.lit(wx)).alias("cx"),
        F.floor((F.col("__y") - F.lit(st["mny"])) / F.lit(wy)).alias("cy"),
    ).agg(F.count(F.lit(1)).alias("w"), F.avg("__x").alias("vx"), F.avg("__y").alias("vy"))
    axis = spark.range(grid).select(F.col("id").cast("int").alias("k"))
    gx = axis.select(F.col("k").alias("i"), (F.lit(x0) + F.col("k") * F.lit((x1 - x0) / (grid - 1))).alias("x"))
    gy = axis.select(F.col("k").alias("j"), (F.lit(y0) + F.col("k") * F.lit((y1 - y0) / (grid - 1))).alias("y"))
    mesh = gx.crossJoin(gy)
    inv = (hyy / det, -hxy / det, hxx / det)
    dx = F.col("x") - F.col("vx")
    dy = F.col("y") - F.col("vy")
    quad = F.lit(inv[0]) * dx * dx + F.lit(2 * inv[1]) * dx * dy + F.lit(inv[2]) * dy * dy
    norm = 1.0 / (2 * math.pi * math.sqrt(det) * n)
    # The mesh has grid^2 rows.
    dens2 = cells.crossJoin(F.broadcast(mesh)).groupBy("i", "j", "x", "y").agg(
        (F.sum(F.col("w") * F.exp(F.lit(-0.5) * quad)) * F.lit(norm)).alias("density")
    )
    marg = []
    for axis_col, idx, grid_df in (("__x", "i", gx), ("__y", "j", gy.withColumnRenamed("y", "x"))):
        stats = kde_grid_stats(pts, axis_col, (), grid)
        points = grid_df.crossJoin(F.broadcast(stats.select("__n", "bandwidth")))
        marg.append(kde_on_points(pts, axis_col, points, (), name="m").select(idx, "m"))
    out = dens2.join(F.broadcast(marg[0].withColumnRenamed("m", "marginal_x")), "i").join(
        F.broadcast(marg[1].withColumnRenamed("m", "marginal_y")), "j"
    )
    return out.select("i", "j", "x", "y", "density", "marginal_x", "marginal_y")


def scatter_points(df: DataFrame, key: str, cols: Sequence[str], hue: str | None = None, max_points: int = 5000) -> DataFrame:
    """Up to ``max_points`` rows per hue, those with the smallest spread hash of the key.

    The hash is a bijection of the key, so the choice is exact and
    reproducible; the per-hue top-k is ranked in order buckets, so a hue
    holding most rows is neither sorted nor collected in one task.
    """
    parts = [hue] if hue else []
    hashed = df.select(key, *parts, *cols, spread_hash(key).alias("__h"))
    top = top_k_per_group(hashed, ["__h"], parts, max_points)
    return top.select(key, *parts, *cols)


def regression_band(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), grid: int = 100, level: float = 0.975, min_rows: int = 3
) -> DataFrame:
    """Least-squares line of y on x with a confidence band on a grid over each group's x range.

    lower/upper = fitted -/+ t(level, n-2) s sqrt(1/n + (x - mean x)^2 / Sxx), s^2 = SSR / (n - 2).
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    pts = df.select(*by, xs.alias("__x"), ys.alias("__y")).where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    stats = pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("__x").alias("mx"),
        F.avg("__y").alias("my"),
        F.regr_sxx("__y", "__x").alias("sxx"),
        F.regr_sxy("__y", "__x").alias("sxy"),
        F.regr_syy("__y", "__x").alias("syy"),
        F.min("__x").alias("xmin"),
        F.max("__x").alias("xmax"),
    ).where(F.col("n") >= min_rows)
    # A group whose x is constant has no line: its fitted values and band are missing.
    stats = stats.withColumn("b", F.try_divide("sxy", "sxx")).withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
    ssr = F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0))
    stats = stats.withColumn("s", F.sqrt(F.try_divide(ssr, F.col("n") - 2))).withColumn(
        "q", t_quantile_col(F.lit(level), (F.col("n") - 2).cast("double"))
    )
    step = (F.col("xmax") - F.col("xmin")) / F.lit(float(grid - 1))
    g = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k")).withColumn(
        "x", F.col("xmin") + F.col("k") * step
    )
    fitted = F.col("a") + F.col("b") * F.col("x")
    half = F.col("q") * F.col("s") * F.sqrt(
        F.lit(1.0) / F.col("n") + F.try_divide((F.col("x") - F.col("mx")) ** 2, F.col("sxx"))
    )
    return g.select(
        *by, F.col("k").cast("int").alias("k"), "x", fitted.alias("fitted"), (fitted - half).alias("lower"), (fitted + half).alias("upper")
    )


def bar_means(df: DataFrame, category: str, value: str, level: float = 0.975) -> DataFrame:
    """Mean per category with a Student t confidence interval (NULL below two rows)."""
    v = F.col(value).cast("double")
    stats = df.where(v.isNotNull()).groupBy(category).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")
    )
    q = t_quantile_col(F.lit(level), (F.col("n") - 1).cast("double"))
    half = F.when(F.col("n") >= 2, q * F.col("sd") / F.sqrt(F.col("n")))
    return stats.select(category, "n", "mean", "sd", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def wide_to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "series", value: str = "value") -> DataFrame:
    """Unpivot wide series columns into (ids..., series, value) rows, dropping missing values."""
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(list(ids), list(cols), name, value)
    return long.where(F.col(value).isNotNull())


def line_series(df: DataFrame, x: str, cols: Sequence[str], name: str = "series") -> DataFrame:
    """One averaged value per (x, series), with the number of contributing rows."""
    long = wide_to_long(df, [x], cols, name)
    return long.groupBy(x, name).agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"))
