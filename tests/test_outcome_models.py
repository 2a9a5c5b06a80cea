"""The outcome models: accuracy on later projects, scoring with a saved model, and feature selection."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F
from tessera.plans import projects


@pytest.fixture(autouse=True)
def usual_buckets(spark):
    """The models are not about ordering, so they run with buckets of the usual size."""
    name = "spark.tessera.order.rowsPerBucket"
    before = spark.conf.get(name)
    spark.conf.set(name, "1000000")
    yield
    spark.conf.set(name, before)


@pytest.fixture
def few_rounds(monkeypatch):
    monkeypatch.setattr(projects, "_fit_outcome_model", partial(projects._fit_outcome_model, max_rounds=3))


def test_validation_curve_marks_the_best_round(spark, small_dir, few_rounds):
    rows = projects.boosting_validation_curve(spark, small_dir).orderBy("round").collect()
    assert [r["round"] for r in rows] == [1, 2, 3]
    assert [r["valid_auc"] for r in rows if r["kept"]] == [max(r["valid_auc"] for r in rows)]


def test_feature_sets_are_compared_on_validation_rows(spark, small_dir, few_rounds):
    rows = projects.feature_set_comparison(spark, small_dir).collect()
    assert {r["feature_set"]: r["n_features"] for r in rows} == {
        "activity": 11, "base": 8, "catboost": 11, "count": 11, "kbest": 6, "target": 11
    }
    assert [r["valid_auc"] for r in rows if r["best"]] == [max(r["valid_auc"] for r in rows)]


def test_unselected_features_are_zero_and_constant_ones_marked(spark, small_dir):
    train = projects.model_table(spark, small_dir).where("split = 'train'")
    chosen = [r["feature"] for r in projects.kbest_features(spark, small_dir).where("selected").collect()]
    expected = train.select("project_id", *[F.col(f).cast("double") if f in chosen else F.lit(0.0) for f in projects.FEATURES])
    masked = projects.kbest_masked(spark, small_dir)
    assert len(chosen) == 6 and masked.exceptAll(expected).isEmpty() and masked.count() == train.count()
    distinct = train.agg(*[F.count_distinct(f).alias(f) for f in projects.FEATURES]).first().asDict()
    varies = {r["feature"]: r["nonconstant"] for r in projects.nonconstant_features(spark, small_dir).collect()}
    assert varies == {f: n > 1 for f, n in distinct.items()}
