"""Lines of least absolute residuals, which a few absurd values cannot pull away.

A line is told by its heights at the smallest and the largest x of its group, so
all lines are points of a plane, and the sum of absolute residuals is convex
there.  Each pass over the rows adds up that sum and its slope for a few lines
of every group.  A slope rules out all lines on its uphill side; what remains is a
polygon around the best line, and the next lines are tried inside of it.  A group
is done when no line of its polygon can be better than the best one tried by more
than the tolerance, so the result is as exact as asked for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import null_safe_join
from tessera.session import materialize

# Directions around a centre, and the lines tried in a pass: the centre and three rings.
_AROUND = np.array([[np.cos(a), np.sin(a)] for a in np.arange(8) * np.pi / 4 + 0.2])
_FIRST = np.concatenate([[[0.0, 0.0]], _AROUND, _AROUND / 5, _AROUND / 25])
_NEXT = np.concatenate([[[0.0, 0.0]], 0.5 * _AROUND, 1.0 * _AROUND, 1.5 * _AROUND])
_MOST_PASSES = 60


def cut_polygon(corners: np.ndarray, slope: np.ndarray, limit: float) -> np.ndarray:
    """The part of a convex polygon where ``corner @ slope <= limit``."""
    over = corners @ slope - limit
    kept = []
    for i in range(len(corners)):
        j = (i + 1) % len(corners)
        if over[i] <= 0:
            kept.append(corners[i])
        if (over[i] < 0 < over[j]) or (over[j] < 0 < over[i]):
            kept.append(corners[i] + (corners[j] - corners[i]) * (over[i] / (over[i] - over[j])))
    return np.array(kept).reshape(-1, 2)


def _frame(corners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre of a polygon and the two axes along which it spreads."""
    origin = corners[0]
    a, b = corners[1:-1] - origin, corners[2:] - origin
    areas = np.abs(a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0])
    if not areas.sum() > 0:
        centre = corners.mean(axis=0)
        spread = np.cov((corners - centre).T, bias=True)
    else:
        weights = areas / areas.sum()
        middle = weights @ (a + b) / 3
        # Second moments of a triangle with one corner at the origin.
        moments = np.einsum("t,ti,tj->ij", weights, a, a) + np.einsum("t,ti,tj->ij", weights, b, b)
        moments = (moments + np.einsum("t,ti,tj->ij", weights, a + b, a + b)) / 12
        centre, spread = origin + middle, moments - np.outer(middle, middle)
    sizes, axes = np.linalg.eigh(spread)
    return centre, axes * np.sqrt(np.maximum(sizes, 0))


def narrow(
    corners: np.ndarray | None, best: np.ndarray | None, tried: np.ndarray, n: int, relative: float, absolute: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The smaller polygon, the best line and the next lines to try, or None if the best is good enough.

    ``tried`` and ``best`` hold heights at both ends, the sum of absolute residuals and its two slopes.
    """
    if corners is None:
        # The best line's distances from the first one add up to no more than both sums of residuals.
        reach = 2 * tried[0, 2] * (1 + 1e-9) + absolute
        corners = tried[0, :2] + reach * np.array([[-1.0, -1], [1, -1], [1, 1], [-1, 1]])
    candidates = tried if best is None else np.concatenate([best[None], tried])
    best = candidates[np.argmin(candidates[:, 2])]
    for line in candidates:
        left = cut_polygon(corners, line[3:], line[3:] @ line[:2] + best[2] - line[2])
        if len(left) < 3:  # thinner than rounding allows
            break
        corners = left
    least = max(line[2] + np.min((corners - line[:2]) @ line[3:]) for line in candidates)
    if best[2] - least <= relative * best[2] + absolute * n:
        return corners, best, None
    centre, axes = _frame(corners)
    return corners, best, centre + _NEXT @ axes.T


def _start(points: DataFrame, by: list[str]) -> DataFrame:
    """Per group: count, range of x, and a first line through the medians of its lower and upper x."""
    ends = points.groupBy(*by).agg(
        F.sum("c").alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.avg("x").alias("middle")
    )
    ends = materialize(ends, "ends")
    halves = null_safe_join(points, ends.select(*by, "middle"), by)
    below = F.col("x") <= F.col("middle")

    def share(y, p: float):
        return F.percentile_approx(y, F.lit(p), F.lit(1000))

    halves = halves.groupBy(*by).agg(
        F.avg(F.when(below, F.col("x"))).alias("xa"),
        F.avg(F.when(~below, F.col("x"))).alias("xb"),
        share(F.when(below, F.col("y")), 0.5).alias("ya"),
        share(F.when(~below, F.col("y")), 0.5).alias("yb"),
        (share(F.col("y"), 0.75) - share(F.col("y"), 0.25)).alias("spread"),
    )
    slope = F.coalesce(F.try_divide(F.col("yb") - F.col("ya"), F.col("xb") - F.col("xa")), F.lit(0.0))
    start = null_safe_join(ends.drop("middle"), halves, by).withColumn("slope", slope)
    at = {name: F.col("ya") + F.col("slope") * (F.col(end) - F.col("xa")) for name, end in (("left", "x0"), ("right", "x1"))}
    return start.select(*by, "n", "x0", "x1", "spread", *[value.alias(name) for name, value in at.items()])


def least_absolute_line(
    df: DataFrame, y: str, x: str, by: Sequence[str], relative: float = 1e-5, absolute: float = 1e-3
) -> DataFrame:
    """Per group: ``n``, the line ``b0 + b1 x`` with the least sum of absolute residuals, and their mean.

    ``mean_abs_residual`` belongs to the returned line, and exceeds the smallest
    possible mean by at most ``relative`` of it plus ``absolute``.

    * Rows with a missing x or y are left out; equal rows each count.
    * Without two different x a group has no line: all but ``n`` is missing.
    * Where several lines are equally good, any of them may be returned.
    """
    by = list(by)
    keys = [f"g{i}" for i in range(len(by))]
    rows = df.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    points = materialize(rows.dropna(subset=["x", "y"]).groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("c")), "points")
    start = materialize(_start(points, keys), "start")
    groups = start.where("x1 > x0")
    key_types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in start.schema.fields[: len(keys)])
    schema = key_types + "n long, x0 double, x1 double, corners array<double>, best array<double>, lines array<array<double>>"

    ring = F.array(*[F.array(F.lit(float(a)), F.lit(float(b))) for a, b in _FIRST])
    size = F.greatest(F.col("spread"), F.lit(absolute))
    around = F.transform(ring, lambda p: F.array(F.col("left") + size * p[0], F.col("right") + size * p[1]))
    none = F.lit(None).cast("array<double>")
    state = groups.select(*keys, "n", "x0", "x1", none.alias("corners"), none.alias("best"), around.alias("lines"))

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            after = []
            for corners, best, tried, n in zip(batch["corners"], batch["best"], batch["tried"], batch["n"]):
                tried = np.array([list(line) for line in tried])[:, 1:]  # without their numbers
                corners = None if corners is None else np.reshape(corners, (-1, 2))
                corners, best, lines = narrow(corners, None if best is None else np.array(best), tried, n, relative, absolute)
                after.append((corners.ravel().tolist(), best.tolist(), None if lines is None else lines.tolist()))
            batch[["corners", "best", "lines"]] = pd.DataFrame(after, index=batch.index, columns=["corners", "best", "lines"])
            yield batch.drop(columns="tried")

    done = []
    for _ in range(_MOST_PASSES):
        lines = state.select(*keys, "x0", "x1", F.posexplode("lines").alias("k", "line"))
        lines = lines.select(*keys, "x0", "x1", F.struct("k", F.col("line")[0].alias("left"), F.col("line")[1].alias("right")).alias("line"))
        lines = lines.groupBy(*keys, "x0", "x1").agg(F.collect_list("line").alias("all"))
        share = (F.col("x") - F.col("x0")) / (F.col("x1") - F.col("x0"))
        each = null_safe_join(points, lines, keys).select(*keys, "y", "c", share.alias("share"), F.explode("all").alias("line"))
        off = F.col("y") - F.col("line.left") * (1 - F.col("share")) - F.col("line.right") * F.col("share")
        sums = each.withColumn("off", off).groupBy(*keys, "line").agg(
            F.sum(F.col("c") * F.abs("off")).alias("total"),
            F.sum(-F.col("c") * F.signum("off") * (1 - F.col("share"))).alias("by_left"),
            F.sum(-F.col("c") * F.signum("off") * F.col("share")).alias("by_right"),
        )
        tried = F.array(F.col("line.k").cast("double"), "line.left", "line.right", "total", "by_left", "by_right")
        tried = sums.groupBy(*keys).agg(F.sort_array(F.collect_list(tried)).alias("tried"))
        state = materialize(null_safe_join(state.drop("lines"), tried, keys).mapInPandas(step, schema), "lines")
        done.append(state.where("lines is null"))
        state = state.where("lines is not null")
        if state.isEmpty():
            break
    else:
        raise ArithmeticError("the values are too large for the tolerance")

    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    slope = (F.col("best")[1] - F.col("best")[0]) / (F.col("x1") - F.col("x0"))
    found = found.select(
        *keys, (F.col("best")[0] - slope * F.col("x0")).alias("b0"), slope.alias("b1"), (F.col("best")[2] / F.col("n")).alias("mean_abs_residual")
    )
    named = [F.col(k).alias(b) for b, k in zip(by, keys)]
    return null_safe_join(start.select(*keys, "n"), found, keys, "left").select(*named, "n", "b0", "b1", "mean_abs_residual")
