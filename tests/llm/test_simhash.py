"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash as S


def plain_simhash(text, k=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, max_bits=4):
    """Smallest id reachable from every row, by comparing all pairs."""
    parent = list(range(len(rows)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                parent[top(i)] = top(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids[top(i)] = min([x for x in (ids.get(top(i)), doc) if x is not None], default=None)
    return [ids[top(i)] for i in range(len(rows))]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_documents_match_all_pairs(spark, request, folder):
    data = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()
    rows = [(r.doc_id, plain_simhash(r.text)) for r in docs]
    want = Counter((d, f"{p:016x}", c) for (d, p), c in zip(rows, plain_groups(rows)))
    assert Counter(map(tuple, S.near_duplicate_groups(spark, data).collect())) == want


def test_dense_chained_and_random_fingerprints(spark):
    rng = random.Random(7)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    centre, chain = rng.getrandbits(64), [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip(chain[-1], 4))
    prints = [flip(centre, rng.randint(0, 6)) for _ in range(900)] + chain + [rng.getrandbits(64) for _ in range(400)]
    prints += prints[:50] + [0, 0, 1, 2**64 - 1]
    rows = [(k * 7 % 1511, p - 2**64 if p >> 63 else p) for k, p in enumerate(prints)]
    for bits in (0, 4):
        got = S.similarity_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"), max_bits=bits)
        assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got.collect()) == Counter(
            (d, p, c) for (d, p), c in zip(rows, plain_groups(rows, bits))
        )


@pytest.mark.parametrize("count", [10, 10**7, 10**12])
def test_every_close_pair_shares_a_top_node(count):
    masks = S._top_masks(count, 4).tolist()
    for _ in range(300):
        differing = sum(1 << b for b in random.sample(range(64), 4))
        assert any(not differing & m for m in masks)


def test_index_finds_all_links_of_a_large_node():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1, np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 20, (3000, 5), np.uint64)).sum(axis=1).astype(np.uint64)
    prints = np.unique(near)
    prints = prints[np.argsort(S._gray_rank(prints))]
    for bits in (1, 2, 4):
        root = S.linked_roots(prints, bits)
        want = [int(x) for x in plain_groups([(i, int(p)) for i, p in enumerate(prints[:700])], bits)]
        assert [int(x) for x in S.linked_roots(prints[:700], bits)] == want
        assert len(root) == len(prints)


def test_crowded_nodes_are_split_without_losing_links(spark):
    # All share the upper 44 bits, so the first search finds nodes that hold every fingerprint.
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 1 << 20, 3_000).astype(np.uint64)) | np.uint64(0xABCDE << 44)
    prints = prints[np.argsort(S._gray_rank(prints))]
    for bits in (2, 3):
        root = S.linked_roots(prints, bits)
        want = {frozenset(prints[root == r].tolist()) for r in np.unique(root)}
        table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
        links = np.array(S.fingerprint_links(table, bits, crowded=100).collect(), np.int64).view(np.uint64)
        place = {int(x): i for i, x in enumerate(prints)}
        pairs = np.array([[place[int(a)], place[int(b)]] for a, b in links])
        found = np.arange(len(prints))
        S._join_roots(found, pairs[:, 0], pairs[:, 1])
        assert {frozenset(prints[found == r].tolist()) for r in np.unique(found)} == want


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "a"), (1, text, "b"), (1, text, "b"), (None, text, "c"), (4, None, "d"), (5, "", "e"), (6, "else " * 9, "f"), (None, "other words", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = S.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == ["b", "d", "f", "g"]
    assert S.keep_one_per_group(docs.limit(0)).count() == 0


def test_very_long_text(spark):
    long = " ".join(f"w{k % 977}" for k in range(200_000))
    got = spark.createDataFrame([(long,)], "text string").select(S.fingerprint(F.col("text"), 4)).first()[0]
    assert got & (2**64 - 1) == plain_simhash(long)
