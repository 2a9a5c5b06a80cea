"""Documents that contain benchmark texts, found by greedy string tiling.

A benchmark text counts as leaked when matches with the document cover most of
its words.  Matches are runs of equal words; the longest free run is marked
first, then the next longest, so passages are found in any order.  Rolling
Karp-Rabin hashes of word windows supply the places where runs can lie, and a
document without a window in common is done after one look-up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import column, each_text, free_name
from tessera.session import materialize
from tessera.sources.tables import load_table

# Characters of benchmark text that are sent to the executors together; larger
# benchmarks are matched in several blocks of this size.
BLOCK_CHARS = 20_000_000
_WORD = re.compile(r"\w+")
# Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ecd\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff"
)
_UNSPACED_LETTER = re.compile(f"[{_UNSPACED}]")
_WORD_OR_LETTER = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Words in lower case; in scripts without spaces every letter counts as a word."""
    text = (text or "").lower()
    unspaced = not text.isascii() and _UNSPACED_LETTER.search(text)
    return (_WORD_OR_LETTER if unspaced else _WORD).findall(text)


def window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``width`` numbers, modulo 2^64."""
    windows = max(0, len(ids) - width + 1)
    hashes = np.zeros(windows, np.uint64)
    for k in range(width):
        hashes *= _BASE
        hashes += ids[k : k + windows].astype(np.uint64) + np.uint64(1)
    return hashes


def tiles(item: np.ndarray, doc: np.ndarray, i: np.ndarray, j: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the windows ``item[i]`` and ``doc[j]`` of equal hash: (item place, document place, length)."""
    same = np.ones(len(i), bool)
    for k in range(width):
        same &= item[i + k] == doc[j + k]
    i, j = i[same], j[same]
    order = np.lexsort((i, j - i))
    i, j = i[order], j[order]
    found = []
    while len(i):
        # Windows that follow each other on one diagonal form a run.
        new = np.concatenate([[True], (np.diff(i) != 1) | (np.diff(j) != 1)])
        starts = np.flatnonzero(new)
        lengths = np.diff(np.concatenate([starts, [len(i)]])) + width - 1
        best = starts[np.lexsort((j[starts], i[starts], -lengths))[0]]
        length = int(lengths.max())
        a, b = int(i[best]), int(j[best])
        found.append((a, b, length))
        free = ((i + width <= a) | (i >= a + length)) & ((j + width <= b) | (j >= b + length))
        i, j = i[free], j[free]
    return found


class Benchmark:
    """Benchmark texts as word numbers, with their windows in hash order."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.width = width
        self.vocabulary: dict[str, int] = {}
        self.ids, self.words = [], []
        short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if len(words) >= width:
                self.ids.append(item_id)
                self.words.append(np.array(words, np.int64))
            elif words:
                short.setdefault(len(words), {}).setdefault(tuple(words), []).append(item_id)
        # Items shorter than a window, by length: their hashes in order, and their ids by words.
        self.short = {n: (np.sort(window_hashes(np.array([*known]).ravel(), n)[::n]), known) for n, known in short.items()}
        hashes = [window_hashes(w, width) for w in self.words]
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, np.int64)])
        hashes = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]

    def leaks(self, text: str | None, coverage: float) -> list[dict[str, float]]:
        """Items of which at least this share of words is covered by tiles."""
        number = self.vocabulary.get
        doc = np.array([number(w, -1) for w in words_of(text)], np.int64)
        return self._whole(doc) + self._tiled(doc, coverage)

    def _whole(self, doc: np.ndarray) -> list[dict[str, float]]:
        """Short items whose words all follow each other in the document."""
        found = []
        for n, (hashes, known) in self.short.items():
            there = window_hashes(doc, n)
            at = np.flatnonzero(hashes[np.searchsorted(hashes[:-1], there)] == there)
            for words in sorted({tuple(doc[k : k + n].tolist()) for k in at}):
                found += [{"item_id": i, "coverage": 1.0, "tiles": 1} for i in known.get(words, ())]
        return found

    def _tiled(self, doc: np.ndarray, coverage: float) -> list[dict[str, float]]:
        known = np.cumsum(np.concatenate([[0], doc >= 0]))
        at = np.flatnonzero(known[self.width :] - known[: -self.width] == self.width)
        if not len(at) or not len(self.hashes):
            return []
        hashes = np.zeros(len(at), np.uint64)
        for k in range(self.width):
            hashes = hashes * _BASE + (doc[at + k].astype(np.uint64) + np.uint64(1))
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        count = high - low
        if not count.any():
            return []
        j = np.repeat(at, count)
        seed = np.arange(len(j)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        item, i = self.item[seed], self.place[seed]
        order = np.argsort(item, kind="stable")
        item, i, j = item[order], i[order], j[order]
        edges = np.flatnonzero(np.diff(item)) + 1
        found = []
        for a, b in zip([0, *edges], [*edges, len(item)]):
            words = self.words[item[a]]
            # Words that any window touches bound what tiles can cover.
            touched = np.zeros(len(words) + 1, np.int64)
            ends = np.unique(i[a:b])
            np.add.at(touched, ends, 1)
            np.add.at(touched, ends + self.width, -1)
            if (np.cumsum(touched)[:-1] > 0).sum() < coverage * len(words):
                continue
            marked = tiles(words, doc, i[a:b], j[a:b], self.width)
            covered = sum(length for _, _, length in marked) / len(words)
            if covered >= coverage:
                found.append({"item_id": self.ids[item[a]], "coverage": covered, "tiles": len(marked)})
        return found


def benchmark_blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> list[DataFrame]:
    """The items (``item_id``, ``text``) of a benchmark, in parts of about ``chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // chars) or 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) for block in range(blocks)]


def leaked_items(text: Column, block: DataFrame, width: int = 5, coverage: float = 0.8) -> Column:
    """Array of the benchmark items (``item_id``, ``coverage``, ``tiles``) that a text column contains.

    ``block`` is one of the ``benchmark_blocks``; it is read through the driver.  Case and punctuation don't
    count.  Matches of fewer than ``width`` words are ignored, but items with
    fewer words are found where all their words follow each other.  So an item
    of one word is found in every text with that word.  In scripts without
    spaces, such as Chinese or Thai, each letter counts as a word.  Null and
    empty texts contain nothing.
    """
    held = block.sparkSession.sparkContext.broadcast(sorted((tuple(r) for r in block.collect()), key=repr))

    @arrow_udf("array<struct<item_id: long, coverage: double, tiles: long>>")
    def of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Benchmark(held.value, width)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int64())]))
        for texts in columns:
            yield pa.array([known.leaks(t, coverage) for t in each_text(texts)], kind)

    return of_texts.asNondeterministic()(text)  # keeps a filter on the result from running it again


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", width: int = 5, coverage: float = 0.8, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The documents that contain no benchmark item; all columns stay as they are.

    Each further block of a large benchmark goes over the written documents that the one before left.
    """
    leaked = free_name(docs.columns, "leaked")
    for n, block in enumerate(benchmark_blocks(benchmark, block_chars)):
        docs = materialize(docs, "without_leaks") if n else docs
        docs = docs.withColumn(leaked, leaked_items(column(text_col), block, width, coverage)).where(F.size(leaked) == 0).drop(leaked)
    return docs


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document's id with each item it contains: ``item_id``, ``coverage`` (share of its words) and ``tiles`` (matches).

    A task compares its documents with one block of the benchmark.
    """

    def within(block: DataFrame) -> DataFrame:
        leaked = leaked_items(column(text_col), block)
        return docs.select(column(id_col), F.explode(leaked).alias("leak")).select(column(id_col), "leak.*")

    return reduce(DataFrame.union, [within(block) for block in benchmark_blocks(benchmark, block_chars)])


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document and benchmark item it contains, with the share of the item covered and the number of matches."""
    return find_leaks(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
