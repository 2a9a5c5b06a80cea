"""Collocations against phrases that are counted one by one."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tessera.llm import collocations as C

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, k, least, percent=50):
    counts = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(zip(*(words[i:] for i in range(size))))
    rows = []
    for lang, count in counts.items():
        total = sum(n for p, n in count.items() if len(p) == 1)
        phrases = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        part = {q for p, n in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if q in phrases and 100 * n >= percent * phrases[q]}
        ranked = []
        for p, a in phrases.items():
            if p not in part:
                cuts = [(10**6 * a * a // (count[p[:n]] * count[p[n:]]), n, count[p[:n]], count[p[n:]]) for n in range(1, len(p))]
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:k], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(rows)


def test_whole_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("lang", "text")
    assert sorted(tuple(r) for r in C.document_collocations(spark, medium_dir).collect()) == expected(docs.collect(), 2_000, 10)


@pytest.mark.parametrize("group_size", [3, 40, 1_000_000])
def test_odd_rows_and_groups_of_any_size(spark, group_size):
    docs = [("en", "The red fox. THE red fox!\tthe red\tfox"), ("en", "red fox the red"), (None, "a b a b a b"), ("en", None), ("en", "")]
    docs += [("en", "the the the the red"), ("en", "the red fox"), ("en", "the red fox"), ("fr", "ça va\nça va\rça va, ça  va"), ("fr", "Ça va;Ça va")]
    docs += [("fr", "va " * 5_000)]
    rows = spark.createDataFrame([(*d, "kept") for d in docs], "lang string, text string, `phrase.n` string")
    for k, least in ((100, 2), (2, 1)):
        found = C.rank_collocations(rows, k=k, least=least, group_size=group_size)
        assert sorted(tuple(r) for r in found.collect()) == expected(docs, k, least)
    assert C.rank_collocations(rows.limit(0)).count() == 0


def test_long_texts_are_taken_in_parts(spark, monkeypatch):
    monkeypatch.setattr(C, "_CHARS_AT_ONCE", 50)
    monkeypatch.setattr(C, "_WORDS_AT_ONCE", 7)
    texts = ["one two three four. two three four five " * 30, "no end of a piece " * 20]
    batch = pa.record_batch({"lang": ["en"] * 2, "text": texts})
    seen = Counter()
    for _, known, ids in C._numbered_words([batch]):
        words = [known[i].decode() for i in ids]
        seen.update(p for p in zip(words[:7], words[1:], words[2:]) if "." not in p)
    want = Counter()
    for text in texts:
        for piece in text.split("."):
            words = piece.split()
            want.update(zip(words, words[1:], words[2:]))
    assert seen == want
