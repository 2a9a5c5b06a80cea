"""Ranked search against scores that are computed for every document and item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import ranked_search as R

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_all_documents_and_items(spark, medium_dir, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/benchmark.parquet").select("item_id", "text").collect()]
    want = expected(docs, items, 10)
    assert sorted(tuple(r) for r in R.documents_for_items(spark, medium_dir).collect()) == want
    # Several blocks of postings and several passes give the same.
    monkeypatch.setattr(R, "POSTINGS_AT_ONCE", 5_000)
    some = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in R.rank_documents(*some, item_chars=3_000).collect()) == want


def test_odd_rows(spark):
    docs = [(3, "Red fox"), (1, "red fox"), (2, None), (4, ""), (5, "fox " * 3_000 + "Ärger"), (6, "... --"), (7, "a_b"), (7, "a_b")]
    docs += [(n, "other words here") for n in range(10, 16)]
    rows = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, `a.b` string")
    items = [(1, "RED fox, red!"), (2, "nowhere"), (4, "b"), (5, "Ärger ärger")]
    given = spark.createDataFrame([*items, (1, "RED fox, red!"), (3, None), (6, "")], "item_id long, text string")
    found = R.rank_documents(rows, given, k=2)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, items, 2)
    assert R.rank_documents(rows.limit(0), given).count() == 0
    assert R.rank_documents(rows, given.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_lists_are_read_far_enough(seed):
    draw = np.random.default_rng(seed)
    held = np.argwhere(draw.random((400, 12)) < 0.3)
    impact = draw.integers(1, 9, len(held))
    lists = R.ImpactLists(held[:, 0], held[:, 1], impact, 12)
    for _ in range(3):
        item = {int(t): int(draw.integers(1, 3)) for t in draw.choice(12, 4, replace=False)}
        scores = np.zeros(400, np.int64)
        np.add.at(scores, held[:, 0], impact * np.array([item.get(int(t), 0) for t in held[:, 1]]))
        documents, total = lists.best(item, 5)
        assert {int(d): int(s) for d, s in zip(documents, total)} == {
            d: int(scores[d]) for d in np.flatnonzero(scores >= max(1, np.sort(scores)[-5]))
        }
