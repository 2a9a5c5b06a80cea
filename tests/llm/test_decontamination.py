"""Benchmark leaks against a plain greedy tiling, and planted passages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm import decontamination as D


def plain_coverage(item, doc, width):
    """Greedy string tiling by comparing all places, longest match first."""
    free_item, free_doc, covered = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(doc)):
                n = 0
                while a + n < len(item) and b + n < len(doc) and item[a + n] == doc[b + n] and free_item[a + n] and free_doc[b + n]:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < width:
            return covered / len(item)
        covered += n
        for k in range(n):
            free_item[a + k] = free_doc[b + k] = False


def test_tiling_matches_plain_tiling():
    rng = random.Random(5)
    for _ in range(150):
        item = [rng.choice("abcd") for _ in range(rng.randint(3, 25))]
        doc = [rng.choice("abcdx") for _ in range(rng.randint(0, 60))]
        at = rng.randint(0, len(item) - 1)
        doc += item[at:] + ["x"] + item[:at] + item[: rng.randint(0, len(item))]
        want = plain_coverage(item, doc, 3)
        found = D.Benchmark([(7, " ".join(item))], 3).leaks(" ".join(doc), 0.01)
        assert (found[0]["coverage"] if found else 0) == pytest.approx(want)


ITEM = "The quick brown fox jumps over the lazy dog, while seven wise owls watch from an old oak."


def test_planted_passages(spark):
    words = ITEM.split()
    half = " ".join(words[9:]) + " -- " + " ".join(words[:9])
    rows = [
        (1, "Before. " + ITEM + " After."), (2, "x " * 100_000 + half.upper()), (3, " ".join(words[:9])), (4, None), (5, ""),
        (6, "Nothing in common with any of it."), (7, ITEM), (7, ITEM),
    ]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, leaked string")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "too short"), (None, "an item without any number here")], "item_id long, text string")
    for chars in (D.BLOCK_CHARS, 40):
        kept = D.remove_leaks(docs, items, block_chars=chars)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert D.remove_leaks(docs, items.limit(0)).count() == len(rows)
    assert D.remove_leaks(docs.limit(0), items).count() == 0


def test_short_items_are_found_whole():
    items = [(1, "What is DNA?"), (2, "Who wrote Hamlet?"), (3, "what is dna"), (4, "Osmosis"), (5, "?"), (6, ITEM)]
    known = D.Benchmark(items, 5)
    found = lambda text: [(r["item_id"], r["coverage"], r["tiles"]) for r in known.leaks(text, 0.8)]
    assert found("So, what is DNA? What is DNA!") == [(1, 1.0, 1), (3, 1.0, 1)]
    assert found("What DNA is. Who wrote it? Hamlet") == found("") == found(None) == []
    assert found("osmosis " + ITEM) == [(4, 1.0, 1), (6, 1.0, 1)]


@pytest.mark.parametrize("item", ["中国的首都是哪里？", "日本で一番高い山は何ですか。", "เมืองหลวงของประเทศไทยคืออะไร", "水的化学式"])
def test_scripts_without_spaces(item):
    known = D.Benchmark([(1, item)], 5)
    assert [r["item_id"] for r in known.leaks(f"前文{item}後文 and more", 0.8)] == [1]
    assert known.leaks(item[:3] + " x " + item[-2:], 0.8) == []


def test_documents_that_hold_a_whole_item_are_found(spark, medium_dir):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    want = {(d.doc_id, i) for d in docs for i, text in items if text in d.text}
    rows = D.benchmark_leaks(spark, medium_dir).collect()
    assert want and want <= {(r.doc_id, r.item_id) for r in rows}
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})


def test_window_hashes_roll_over_equal_words():
    hashes = D.window_hashes(np.array([1, 2, 3, 1, 2, 3]), 3)
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3
    assert len(D.window_hashes(np.array([1, 2]), 3)) == 0


def test_items_of_all_blocks_are_found(spark):
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "seven eight nine ten eleven")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five"), (2, "seven eight nine ten eleven"), (3, "ten eleven")], "item_id long, text string")
    for chars in (20, 1_000):
        rows = D.find_leaks(docs, items, block_chars=chars).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in rows) == [(1, 1, 1.0), (2, 2, 1.0), (2, 3, 1.0)]
