"""Tokens against the tokenizer library on whole texts, and round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import byte_bpe as B


@pytest.fixture(scope="module")
def coder():
    return B.encoding(B.load_ranks())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_documents_match_the_library(spark, coder, request, folder):
    data = request.getfixturevalue(folder)
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{data}/documents.parquet").collect()]
    want = []
    for doc, text in texts:
        ids = coder.encode_ordinary(text)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), text.encode())]
        want.append((doc, len(ids), *digests))
    assert sorted(map(repr, map(tuple, B.document_tokens(spark, data).collect()))) == sorted(map(repr, want))


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab1 .'s\n\t\xa0é　<|>"), max_size=400))
def test_parts_encode_like_the_whole(coder, text):
    before = B._PART
    B._PART = 7
    try:
        assert B.encode(text, coder) == coder.encode_ordinary(text)
    finally:
        B._PART = before


@pytest.mark.parametrize("space", [" ", "\n", "　", " \n"])
@pytest.mark.parametrize("after", ["", "word", "!"])
def test_long_runs_of_white_space(coder, space, after):
    text = "start" + space * 60_000 + after
    assert B.encode(text, coder) == coder.encode_ordinary(text)
    longer = "start" + space * 1_000_000 + after  # more than the pattern's look-ahead can take at once
    assert coder.decode(B.encode(longer, coder)) == longer


def test_very_long_word_and_special_tokens(coder):
    for text in ("a" * 2_000_000, "<|endoftext|> " * 20_000, "é" * 300_000):
        assert coder.decode(B.encode(text, coder)) == text


def test_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "", "y")], "doc_id long, text string, IDS string")
    rows = B.add_tokens(docs).collect()
    assert rows[0].asDict() == {"doc_id": 1, "text": None, "n_tokens": 0, "ids": b""}
    assert len(rows) == 3 and B.add_tokens(docs.limit(0)).count() == 0
