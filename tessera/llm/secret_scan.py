"""Secrets in texts: keyword search, patterns near the hits, and embedded checksums.

An Aho-Corasick automaton finds the keywords that secrets start with.  Patterns
are tried only where a keyword was found, anchored there.  Token formats that
carry a checksum count only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import each_text
from tessera.sources.tables import load_table

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
UPPER_TO_LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _crc32_suffix(token: str) -> bool:
    """Whether the last six digits are the base-62 CRC-32 of the rest after the prefix."""
    body, digits = token.partition("_")[2][:-6], token[-6:]
    value = 0
    for digit in digits:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def _base58_check(token: str) -> bool:
    """Whether the last four bytes are the double SHA-256 of those before."""
    value = 0
    for digit in token:
        value = value * 58 + BASE58.index(digit)
    raw = value.to_bytes(82, "big") if value < 1 << 656 else b""
    return raw[-4:] == hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4]


# Kinds in the order in which they are listed at equal starts: keywords (in lower
# case), pattern, and what a match must fulfil.
KINDS = [
    (
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        lambda m: len(m[1]) >= 8,
    ),
    ("access", ["akia"], re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", [], re.compile(r"[0-9a-f]{32,}"), None),
    (
        "github",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
        re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
        lambda m: _crc32_suffix(m[0]),
    ),
    ("npm", ["npm_"], re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: _crc32_suffix(m[0])),
    ("xprv", ["xprv"], re.compile(rf"xprv[{BASE58}]{{107}}(?![0-9A-Za-z])"), lambda m: _base58_check(m[0])),
]


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for name, keywords, _, _ in KINDS:
        for word in keywords:
            automaton.add_word(word, (name, len(word)))
    automaton.make_automaton()
    return automaton


def _lower_ascii(text: str) -> str:
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else text.translate(UPPER_TO_LOWER)


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start, then in the order of the kinds."""
    hits: dict[str, set[int]] = {}
    for end, (name, length) in automaton.iter(_lower_ascii(text)):
        hits.setdefault(name, set()).add(end - length + 1)
    found = []
    for name, keywords, pattern, valid in KINDS:
        if not keywords:  # a run of hexadecimal digits has no keyword to look for
            found += [(m.start(), m.end(), name) for m in pattern.finditer(text)]
            continue
        free = 0
        for start in sorted(hits.get(name, ())):
            if start >= free and (m := pattern.match(text, start)):
                free = m.end()
                if valid(m):
                    found.append((start, free, name))
    order = {name: k for k, (name, *_) in enumerate(KINDS)}
    return sorted(found, key=lambda x: (x[0], order[x[2]]))


def secret_spans(text: Column) -> Column:
    """Array of (``kind``, ``start``, ``end``) for a text column.

    Offsets count code points; the end is exclusive.  Null and empty texts have
    an empty array.  Matches of one kind don't overlap, those of two kinds may.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = keyword_automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for column in columns:
            yield pa.array(
                [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t or "", automaton)] for t in each_text(column)],
                kind,
            )

    return of_texts(text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each basic kind of secret per document, a digest of their places, and all places."""
    docs = load_table(spark, sf_dir, "documents")
    rows = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return rows.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
