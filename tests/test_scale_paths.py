"""The paths that large tables take, forced by small limits, and groups without spread."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from tessera.operators import wrangle as W
from tessera.operators.charts import density, joint_density, regression_band
from tessera.operators.ordering import ordered_index, slice_by_position, with_order_buckets
from tessera.plans import policies, projects, trending


def test_order_of_texts_with_a_common_prefix(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["United States", "United Kingdom", None]), rng.choice([1, 2, None]), k) for k in range(3000)]
    df = spark.createDataFrame(rows, "country string, n int, id int")
    order = ["country", ("n", "desc"), "id"]
    got = {r.id: r.pos for r in ordered_index(df, order).collect()}
    ranked = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, -(r[1] or 0), r[2]))
    assert got == {r[2]: k for k, r in enumerate(ranked)}
    assert dict(ordered_index(df, order).dtypes)["pos"] == dict(ordered_index(df.limit(5), order).dtypes)["pos"] == "bigint"
    bucketed, _ = with_order_buckets(df, order)
    assert bucketed.groupBy("__bucket").count().agg(F.max("count")).first()[0] < 500
    assert [r.pos for r in slice_by_position(df, order, 10, 2000).orderBy("pos").collect()] == list(range(10, 2000))


def test_joint_density_with_far_outliers(spark):
    rng = random.Random(2)
    rows = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(3000)] + [(1e4, 1e4), (-1e4, 1e4), (1e4, -1e4), (-1e4, -1e4)]
    got = joint_density(spark.createDataFrame(rows, "x double, y double"), "x", "y", 11).collect()
    n = len(rows)
    mean = [sum(r[k] for r in rows) / n for k in (0, 1)]
    cov = [[sum((r[a] - mean[a]) * (r[b] - mean[b]) for r in rows) / (n - 1) * n ** (-1 / 3) for b in (0, 1)] for a in (0, 1)]
    det = cov[0][0] * cov[1][1] - cov[0][1] ** 2
    peak = max(r.density for r in got)
    for r in got:
        total = 0.0
        for x, y in rows:
            dx, dy = r.x - x, r.y - y
            total += math.exp(-0.5 * (cov[1][1] * dx * dx - 2 * cov[0][1] * dx * dy + cov[0][0] * dy * dy) / det)
        assert abs(r.density - total / (2 * math.pi * math.sqrt(det) * n)) <= 0.01 * peak


def test_charges_plot_per_smoker_value(spark, medium_dir):
    from statistics import NormalDist

    rows = policies.charges_by_smoker_qq(spark, medium_dir).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.smoker, []).append(r)
    assert len(rows) == policies.policies(spark, medium_dir).where("smoker is not null").count()
    for part in groups.values():
        part.sort(key=lambda r: r["rank"])
        n = len(part)
        assert [r["rank"] for r in part] == list(range(1, n + 1)) and [r.charges for r in part] == sorted(r.charges for r in part)
        assert part[-1].quantile == pytest.approx(NormalDist().inv_cdf(0.5 ** (1 / n)), abs=1e-9)
        assert (part[0].qq_slope is None) == (n < 2)


def test_two_runs_stay_readable(spark, small_dir, medium_dir):
    for job in (projects.label_encode, projects.model_table, projects.encoded_splits, trending.csv_ingest):
        first = job(spark, small_dir)
        rows = first.count()
        assert job(spark, medium_dir).count() > rows == len(first.collect())


def test_feature_table_matches_its_parts(spark, small_dir):
    table = {r.project_id: r for r in projects.feature_table(spark, small_dir).collect()}
    assert len(table) == projects.decided(projects.projects(spark, small_dir)).count()
    for part in (projects.model_table, projects.encoded_splits, projects.launch_activity, projects.category_interaction_codes):
        for r in part(spark, small_dir).collect():
            mine = table[r.project_id].asDict()
            for column, value in r.asDict().items():
                assert column == "interaction" or mine[column] == (pytest.approx(value) if isinstance(value, float) else value)


def test_align_to_keeps_the_targets_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    target = spark.createDataFrame([(2,), (1,), (None,)], "k int")
    assert {(r.k, r.v) for r in W.align_to(left, target, ["k"]).collect()} == {(1, "a"), (2, None), (None, "n")}
