"""Each query against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tessera.plans import policies, projects, reviews, trending
from tests.oracle import assert_same


MEDIUM = [
    (projects.success_by_goal_decile, projects.SUCCESS_BY_GOAL_DECILE_SQL),
    (projects.launch_activity, projects.LAUNCH_ACTIVITY_SQL),
    (projects.encoded_splits, projects.ENCODED_SPLITS_SQL),
    (projects.outcome_auc_by_main_category, projects.OUTCOME_AUC_SQL),
    (reviews.sort_rows, reviews.SORT_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", MEDIUM, ids=[q.__name__ for q, _ in MEDIUM])
def test_matches_reference_sql_medium(spark, medium_dir, query, sql):
    assert_same(query(spark, medium_dir), sql, medium_dir)
