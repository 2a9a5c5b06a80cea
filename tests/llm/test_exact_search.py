"""Top-k search against SQL over all pairs and on small vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_search as S
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_embeddings_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same(S.nearest_embeddings(spark, data), S.NEAREST_EMBEDDINGS_SQL, data) > 0


def test_small_vectors_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(S, "CANDIDATES_PER_BLOCK", 3)
    monkeypatch.setattr(S, "QUERIES_PER_BLOCK", 1)
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (0, [1.0, 0.0]), (50, [0.0, -1.0]), (1, [0.5, 9.0]), (2, [0.5, 0.0]), (3, [0.5]), (4, [2.0, 1.0, 7.0]),
        (5, None), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [9.0, 9.0]), (9, []), (10, [-0.001, 0.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("other"))
    got = {}
    for r in S.top_k(frame, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert got[0] == [(1, 4, 131072), (2, 1, 32768), (3, 2, 32768), (4, 3, 32768), (5, 9, 0)]
    assert got[50] == [(1, 0, 0), (2, 0, 0), (3, 2, 0), (4, 3, 0), (5, 9, 0)]
    assert S.top_k(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0
