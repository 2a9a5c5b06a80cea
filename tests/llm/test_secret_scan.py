"""Secrets against patterns run over whole texts.  All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import secret_scan as S

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_documents_match_plain_patterns(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = Counter()
    for r in spark.read.parquet(f"{data}/documents.parquet").collect():
        spans = plain_spans(r.text or "")
        kinds = Counter(k for k, _, _ in spans)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want[(r.doc_id, kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(joined.encode()).hexdigest())] += 1
    rows = S.document_secrets(spark, data).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want and any(r.spans for r in rows)


PIECES = ["token", "TOKEN", "secret", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "abcd1234", "AKIA", "AKIAABCDEFGH1234", "0123abcd" * 4, "İ", "ſ", "K", "\n", "é"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_mixed_pieces_match_plain_patterns(text):
    found = S.find_secrets(text, S.keyword_automaton())
    assert [(k, a, b) for a, b, k in found] == plain_spans(text)


def checksummed(prefix, body):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = S.BASE62[digit] + digits
    return prefix + body + digits


def test_checksums_decide():
    good = [checksummed(p, "Ab3" * 10) for p in ("ghp_", "npm_")]
    raw = bytes.fromhex("0488ade4") + bytes(74)
    raw += hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    value, key = int.from_bytes(raw, "big"), ""
    while value:
        value, digit = divmod(value, 58)
        key = S.BASE58[digit] + key
    automaton = S.keyword_automaton()
    for secret in [*good, key]:
        assert len(S.find_secrets(f"see {secret}.", automaton)) == 1
        wrong = secret[:-1] + ("1" if secret[-1] != "1" else "2")
        assert S.find_secrets(f"see {wrong}.", automaton) == []


def test_null_empty_and_long_texts(spark):
    long = "word " * 400_000 + "token=abcdefgh1"
    frame = spark.createDataFrame([(None,), ("",), (long,)], "text string")
    found = [r[0] for r in frame.select(S.secret_spans(F.col("text"))).collect()]
    assert found[:2] == [[], []] and found[2][0].end == len(long)
    assert frame.limit(0).select(S.secret_spans(F.col("text"))).count() == 0
