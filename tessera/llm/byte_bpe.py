"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import column, each_text
from tessera.sources.tables import load_table

# How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Characters that long texts are cut into, at the next safe boundary.
_PART = 100_000
# A match of the pattern never runs from a letter or digit into a following space.
_SAFE = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
# White space of the pattern in runs too long for its look-ahead.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(raw: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file's lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}


def encoding(raw_ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(raw_ranks), special_tokens={})


def _parts(text: str) -> Iterator[str]:
    """The text in parts that encode to the same tokens as the whole."""
    start = 0
    while len(text) - start > _PART and (cut := _SAFE.search(text, start + _PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, coder: tiktoken.Encoding) -> list[int]:
    """Tokens of a text of any length, special tokens read as plain text."""
    if len(text) <= _PART:
        runs = []
    else:
        runs = _LONG_SPACE.finditer(text)
    tokens, start = [], 0
    for run in runs:
        # The pattern leaves the last white space to what follows it.
        end = run.end() - (run.end() < len(text))
        for part in _parts(text[start : run.start()]):
            tokens += coder.encode_ordinary(part)
        tokens += coder._encode_single_piece(text[run.start() : end])
        start = end
    for part in _parts(text[start:]):
        tokens += coder.encode_ordinary(part)
    return tokens


def tokenize(text: Column, ranks: bytes) -> Column:
    """Struct of ``n_tokens``, ``ids`` and ``decoded`` for a text column.

    ``ids`` packs the token ids as little-endian unsigned 32-bit numbers, ready
    for training shards, and ``decoded`` holds the bytes they decode to.  A null
    text counts as empty.  ``ranks`` is the content of a rank file.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @arrow_udf("n_tokens long, ids binary, decoded binary")
    def of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoding(shared.value)
        for column in columns:
            counts, ids, decoded = [], [], []
            for text in each_text(column):
                tokens = encode(text or "", coder)
                counts.append(len(tokens))
                ids.append(np.array(tokens, "<u4").tobytes())
                decoded.append(coder.decode_bytes(tokens))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["n_tokens", "ids", "decoded"],
            )

    return of_texts(text)


def load_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def add_tokens(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> DataFrame:
    """The documents with ``n_tokens`` and packed ``ids``; columns of these names are replaced."""
    kept = [c for c in docs.columns if c.lower() not in ("n_tokens", "ids")]
    tokens = tokenize(column(text_col), load_ranks(folder))
    rows = docs.select(F.struct(*map(column, kept)).alias("row"), tokens.alias("tokens"))
    return rows.select("row.*", "tokens.n_tokens", "tokens.ids")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = load_table(spark, sf_dir, "documents")
    tokens = docs.select("doc_id", tokenize(F.col("text"), load_ranks()).alias("t"))
    return tokens.select(
        "doc_id",
        "t.n_tokens",
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
