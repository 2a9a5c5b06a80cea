"""Operators on small hand-built tables with known answers (nulls, ties, window edges, unseen values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import summarize as S
from tessera.operators import wrangle as W
from tessera.operators.charts import fixed_histograms
from tessera.operators.ordering import ordered_index, ordered_split, previous_values, running_sum
from tessera.functions.scalars import binary_label, is_not

# A made-up review table with missing values and ties.
REVIEWS = [
    (0, "Italy", "Tuscany", "A", 90, None, "dry and tropical"),
    (1, "Italy", "Tuscany", "A", 90, 30.0, "Tropical finish"),
    (2, "Italy", "Sicily", "B", 84, 12.0, "crisp"),
    (3, "France", "Loire", "C", 91, 13.0, "subtropical fruit"),
    (4, None, None, "D", 88, 44.0, "oak"),
    (5, "US", "Oregon", "E", 85, None, None),
]
REVIEW_SCHEMA = "id bigint, country string, province string, winery string, points bigint, price double, description string"

# A made-up project table around a seven-day window edge.
PROJECTS = [
    (0, "b", dt.datetime(2024, 1, 1), 1000.0, "successful"),
    (1, "a", dt.datetime(2024, 1, 2), 5000.0, "failed"),
    (2, "b", dt.datetime(2024, 1, 2), 2000.0, "successful"),
    (3, "b", dt.datetime(2024, 1, 8), 100000.0, "canceled"),
    (4, "a", dt.datetime(2024, 1, 9), 250000.0, None),
    (5, "c", dt.datetime(2024, 1, 20), 0.0, "successful"),
    (6, "a", dt.datetime(2024, 1, 21), 700.0, "live"),
]
PROJECT_SCHEMA = "id bigint, category string, launched timestamp_ntz, goal double, state string"


@pytest.fixture()
def reviews(spark):
    return spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)


@pytest.fixture()
def projects(spark):
    df = spark.createDataFrame(PROJECTS, PROJECT_SCHEMA)
    return df.where(is_not("state", "live")).withColumn("outcome", binary_label("state", "successful"))


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_filters(reviews):
    both = W.filter_rows(reviews, all_of=[F.col("country") == "Italy", F.col("points") >= 90])
    either = W.filter_rows(reviews, any_of=[F.col("country") == "Italy", F.col("points") >= 90])
    assert sorted(r.id for r in both.collect()) == [0, 1]
    assert sorted(r.id for r in either.collect()) == [0, 1, 2, 3]
    assert sorted(r.id for r in W.exclude_value(reviews, "country", "Italy").collect()) == [3, 4, 5]


def test_describe_and_counts(reviews):
    d = S.describe_numeric(reviews, ["points"]).collect()[0]
    assert d["count"] == 6 and d["mean"] == 88 and d["min"] == 84 and d["max"] == 91
    assert d["std"] == pytest.approx(2.898275, abs=1e-6)
    assert (d["q25"], d["q50"], d["q75"]) == (85.75, 89.0, 90.0)
    counts = {r.country: r.n for r in S.value_counts(reviews, "country").collect()}
    assert counts == {"Italy": 3, "France": 1, "US": 1}
    assert S.count_containing(reviews, "description", "tropical").collect()[0][0] == 2


def test_argmax_first_and_best(reviews):
    from tessera.functions.scalars import ratio

    best = S.argmax_row(reviews, ratio("points", "price"), ["id"]).collect()[0]
    assert best.id == 2
    first = {r.winery: r.first for r in S.group_first(reviews, ["winery"], "price", ["id"], "first").collect()}
    assert first["A"] is None
    top = S.group_argmax(reviews, ["country", "province"], "points", ["id"], ["id"]).collect()
    assert sorted(r.id for r in top) == [0, 2, 3, 5]
    summary = S.group_summary(
        reviews, ["country"], [F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi")]
    )
    got = {r.country: (r.n, r.lo, r.hi) for r in summary.collect()}
    assert got == {"Italy": (3, 12.0, 30.0), "France": (1, 13.0, 13.0), "US": (1, None, None)}


def test_ordered_split(projects):
    split = ordered_split(projects, "id", 0.2)
    assert by_id(split, "split") == ["train"] * 4 + ["valid", "test"]
    with pytest.raises(ValueError):
        ordered_split(projects, "id", 0.1)


def test_positions_and_running_sums_match_plain_windows(spark):
    from pyspark.sql import Window

    df = spark.range(0, 2000).select(
        (F.col("id") * 7919 % 2003).alias("k"), (F.col("id") % 5).alias("g"), (F.col("id") % 3).alias("v")
    )
    ours = ordered_index(df, ["k"], by=["g"], name="pos")
    ours = running_sum(ours, ["k"], "v", by=["g"], name="run")
    ours = previous_values(ours, ["k"], ["v"], by=["g"])
    w = Window.partitionBy("g").orderBy("k")
    plain = df.select(
        "k", "g",
        (F.row_number().over(w) - 1).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.lag("v").over(w).alias("prev_v"),
    )
    a = sorted(tuple(r) for r in ours.select("k", "g", "pos", "run", "prev_v").collect())
    b = sorted(tuple(r) for r in plain.collect())
    assert a == b


def test_join_and_stack_multiplicity(spark):
    left = spark.createDataFrame(
        [("x", "d1", 1), ("x", "d1", 2), ("y", "d1", 3), (None, "d1", 4)], "title string, trending_date string, views bigint"
    )
    right = spark.createDataFrame(
        [("x", "d1", 5), ("x", "d1", 6), ("z", "d1", 7), (None, "d1", 8)], "title string, trending_date string, views bigint"
    )
    joined = W.join_with_suffixes(left, right, ["title", "trending_date"], ("_l", "_r"))
    assert joined.count() == 6
    assert set(joined.columns) == {"title", "trending_date", "views_l", "views_r"}
    assert W.concat_rows([left, right]).count() == 8


def test_drop_missing_column_is_an_error(reviews):
    with pytest.raises(KeyError):
        W.drop_columns(reviews, ["nope"])


def test_hot_leading_value_is_split_and_exact(spark):
    from pyspark.sql import Window

    from tessera.operators.ordering import with_order_buckets

    # A third of the rows share one leading value.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("k2"),
        (F.col("id") % 7).alias("v"),
    )
    bucketed, _ = with_order_buckets(df, ["k", "k2"])
    largest = max(r["count"] for r in bucketed.groupBy("__bucket").count().collect())
    assert largest < 1000
    ours = running_sum(ordered_index(df, ["k", "k2"], name="pos"), ["k", "k2"], "v", name="run")
    w = Window.orderBy("k", "k2")
    plain = df.select(
        "k", "k2", (F.row_number().over(w) - 1).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    assert sorted(tuple(r) for r in ours.select("k", "k2", "pos", "run").collect()) == sorted(
        tuple(r) for r in plain.collect()
    )


def test_text_order_matches_code_point_order(spark):
    # Made-up strings with shared prefixes, accents, emoji and a missing value.
    words = ["b", "a", "ab", "aé", "Z", "é", "😀", "abcdefghij1", "abcdefghij0", "", None, "a b"]
    df = spark.createDataFrame([(w,) for w in words] * 40, "w string").distinct()
    got = [r.w for r in ordered_index(df, ["w"], name="pos").orderBy("pos").collect()]
    present = sorted((w for w in words if w is not None), key=lambda w: w.encode("utf-8"))
    assert got == present + [None]
    # Many distinct values, so that several buckets are ranked.
    many = [f"{chr(0x61 + i % 26)}{chr(0xe9 + i % 7)}{i * 7919 % 1000:03d}" for i in range(2000)] + ["😀x", None]
    df = spark.createDataFrame([(w,) for w in many], "w string")
    got = [r.w for r in ordered_index(df, ["w"], name="pos").orderBy("pos").collect()]
    present = sorted((w for w in many if w is not None), key=lambda w: w.encode("utf-8"))
    assert got == present + [None]


def test_top_k_per_group_with_a_hot_group(spark):
    from pyspark.sql import Window

    from tessera.operators.ordering import top_k_per_group

    # Group 0 holds most rows; keys are scattered so buckets interleave.
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id") % 10).alias("g"),
        (F.col("id") * 7919 % 4003).alias("h"),
        F.col("id"),
    )
    got = sorted(r.id for r in top_k_per_group(df, ["h"], ["g"], 50).collect())
    w = Window.partitionBy("g").orderBy("h")
    want = sorted(r.id for r in df.withColumn("rn", F.row_number().over(w)).where("rn <= 50").collect())
    assert got == want
