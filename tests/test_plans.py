"""Physical plans: filters reach the scan, and global orders are not ranked in one task."""

from __future__ import annotations

from tessera.operators.ordering import ordered_index
from tessera.plans import projects, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, medium_dir):
    plan = _plan(reviews.filter_countries(spark, medium_dir))
    assert "PushedFilters: [In(country" in plan or "PushedFilters: [IsNotNull(country), In(country" in plan
    assert "ReadSchema: struct<review_id:bigint,country:string>" in plan


def test_positions_rank_in_buckets(spark, medium_dir):
    df = projects.projects(spark, medium_dir).select("project_id")
    plan = _plan(ordered_index(df, ["project_id"], name="pos"))
    # Rows are shuffled by order bucket; the one single-partition exchange
    # carries the per-bucket totals, a table with one row per bucket.
    assert "hashpartitioning(__bucket" in plan
    assert plan.count("SinglePartition") <= 1
