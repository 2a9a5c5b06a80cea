"""Queries without a SQL statement of their result, checked against direct computations."""

from __future__ import annotations

import math
import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tessera.plans import policies, projects, reviews, synthetic, trending


@pytest.fixture(scope="module")
def used_cars(medium_dir):
    df = pd.read_parquet(os.path.join(medium_dir, "used_cars.parquet"))
    return df[df["price"].notna()]


WHITE = "\t\n\u000b\u000c\r \u0085                 　"


def test_normalize_text_columns(spark, medium_dir):
    got = policies.normalize_text_columns(spark, medium_dir).toPandas().set_index("policy_id")
    raw = pd.read_parquet(os.path.join(medium_dir, "policies.parquet")).set_index("policy_id")
    for col in ["sex", "smoker", "region"]:
        want = raw[col].map(lambda v: None if v is None else v.strip(WHITE).lower())
        assert got[col].tolist() == want.loc[got.index].tolist()


def test_intervals_and_bar_means(spark, medium_dir):
    raw = pd.read_parquet(os.path.join(medium_dir, "policies.parquet"))
    bars = {r.region: r for r in policies.bar_means(spark, medium_dir).collect()}
    intervals = {(r.region, r.dist, r.prob): r for r in policies.mean_interval(spark, medium_dir).collect()}
    tests = {r.region: r for r in policies.mean_test(spark, medium_dir).collect()}
    for region, part in raw.groupby("region"):
        v = part["charges"].to_numpy(float)
        n, mean, sd = len(v), v.mean(), v.std(ddof=1)
        se = sd / math.sqrt(n)
        z = NormalDist().inv_cdf(0.975)
        assert intervals[(region, "normal", 0.975)].lower == pytest.approx(mean - z * se, rel=1e-9)
        q_t = intervals[(region, "t", 0.975)].q
        assert z < q_t < z * 1.05
        assert bars[region].lower == pytest.approx(mean - q_t * se, rel=1e-9)
        stat = (mean - 13000) / se
        assert tests[region].stat == pytest.approx(stat, rel=1e-9)
        assert tests[region].p_normal == pytest.approx(NormalDist().cdf(stat), abs=1e-12)


def test_profiles_and_missing_counts(spark, medium_dir):
    raw = pd.read_parquet(os.path.join(medium_dir, "reviews.parquet"))
    missing = {r.column: r.n_missing for r in reviews.missing_counts(spark, medium_dir).collect()}
    assert missing == {c: int(raw[c].isna().sum()) for c in raw.columns}
    prof = sorted(reviews.table_profile(spark, medium_dir).collect(), key=lambda r: r.ordinal)
    assert [r.column for r in prof] == list(raw.columns)
    assert {r.n_rows for r in prof} == {len(raw)} and {r.n_cols for r in prof} == {len(raw.columns)}
    assert prof[0].type == "bigint"


def test_approximate_quartiles_within_one_percent(spark, medium_dir):
    raw = pd.read_parquet(os.path.join(medium_dir, "reviews.parquet"))
    for r in reviews.describe_numeric_approx(spark, medium_dir).collect():
        v = np.sort(raw[r.column].dropna().to_numpy(float))
        n = len(v)
        assert r["count"] == n and r.mean == pytest.approx(v.mean()) and r.std == pytest.approx(v.std(ddof=1))
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_synthetic_checks(spark, small_dir):
    moments = synthetic.moment_check(spark, small_dir).collect()
    for r in moments:
        assert abs(r.mean - r.expected_mean) <= 5 * r.expected_std / math.sqrt(r.n), r.column
    qq = {r.column: r.r for r in synthetic.normal_qq_check(spark, small_dir).collect()}
    assert qq["z"] > qq["t3"] and qq["z"] > qq["mixture"]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_view_quartiles_from_summaries(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = trending.trending(spark, base).select("region", trending.trend_day().alias("day"), "views").toPandas()
    rows["month"] = pd.to_datetime(rows.day).dt.strftime("%Y-%m-01")
    views = {key: part.views.to_numpy() for key, part in rows.groupby(["region", "month"])}
    found = trending.monthly_view_quartiles(spark, base).collect()
    assert {(r.region, str(r.month)) for r in found} == set(views)
    for r in found:
        of_month = views[r.region, str(r.month)]
        assert r.n == len(of_month)
        for share, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (of_month < value).mean() <= share + 0.01 and (of_month <= value).mean() >= share - 0.01


def test_feature_drift(spark, medium_dir):
    table = projects.projects(spark, medium_dir)
    train = {r[0] for r in projects.model_table(spark, medium_dir).where("split = 'train'").select("project_id").collect()}
    rows = table.select("project_id", "state", "goal", "launched", "category", "currency", "country").toPandas()
    a, b = rows[rows.project_id.isin(train)], rows[rows.state == "live"]
    found = {r.feature: r for r in projects.feature_drift(spark, medium_dir).collect()}
    assert len(found) == 8 and {(r.n_train, r.n_live) for r in found.values()} == {(len(a), len(b))}
    for name in ("category", "currency", "country"):
        shares = [x[name].fillna("(none)").value_counts(normalize=True) for x in (a, b)]
        assert np.isclose(found[name].distance, shares[0].sub(shares[1], fill_value=0).abs().sum() / 2)
    for name, value in {"goal": lambda x: x.goal, "year": lambda x: x.launched.dt.year, "hour": lambda x: x.launched.dt.hour}.items():
        x, y = np.sort(value(a)), np.sort(value(b))
        at = np.concatenate([x, y])
        gaps = np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)
        assert np.isclose(found[name].distance, np.abs(gaps).max())
