"""Ranked search for the documents that fit a text best, by the Best Position Algorithm.

Every term of the searched texts has an impact list: the documents that hold it,
by how much it adds to their score.  The lists of a text are read side by side
from the top.  A document met for the first time gets its whole score by direct
access to the other lists, which also tells its places there.  Up to a list's
best position every place has been seen, so a document not met yet lies behind
all best positions, and the impacts there bound its score.  Reading stops once
that bound is below the last score that is wanted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import column, each_bytes
from tessera.session import materialize
from tessera.sources.tables import load_table

# Characters of searched texts that are sent to the executors together; more are searched in several passes.
ITEM_CHARS = 5_000_000
# Postings whose lists a task holds at once.
POSTINGS_AT_ONCE = 4_000_000
# Places read from each list before the stopping rule is first checked; doubled each time.
_FIRST_DEPTH = 16

# Letters and digits, A-Z in lower case, and bytes beyond ASCII; blanks for all others.
_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; A-Z in lower case."""
    return text.translate(_TERMS).split()


class ImpactLists:
    """Documents as postings (``document``, ``term``, ``impact``), by document and by falling impact of each term."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        order = np.argsort(document, kind="stable")
        self.document, self.term, self.impact = document[order], term[order], impact[order]
        self.first = np.searchsorted(self.document, np.arange(int(document.max(initial=-1)) + 2))
        self.listed = np.lexsort((self.document, -self.impact, self.term))
        self.start = np.searchsorted(self.term[self.listed], np.arange(terms + 1))
        self.place = np.empty(len(order), np.int64)
        self.place[self.listed] = np.arange(len(order))
        self.seen = np.zeros(len(order) + 1, bool)
        self.times = np.zeros(terms, np.int64)

    def _postings(self, documents: np.ndarray) -> np.ndarray:
        """Numbers of all postings of these documents."""
        first, size = self.first[documents], self.first[documents + 1] - self.first[documents]
        return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())

    def best(self, item: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the k highest scores, and all that tie with the last of them, with their scores.

        ``item`` tells how often the searched text has each term.
        """
        lists = [t for t in item if self.start[t + 1] > self.start[t]]
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        times = np.array([item[t] for t in lists], np.int64)
        begin, end = self.start[lists], self.start[np.array(lists, np.int64) + 1]
        self.times[lists] = times
        position = begin.copy()  # the first place of each list that has not been seen
        known = np.zeros(len(self.first) - 1, bool)
        found, scores, marked = [], [], []
        depth, step = 0, _FIRST_DEPTH
        while (position < end).any():
            read = np.concatenate([self.listed[min(a + depth, b) : min(a + depth + step, b)] for a, b in zip(begin, end)])
            new = np.unique(self.document[read])
            new = new[~known[new]]
            known[new] = True
            depth, step = depth + step, step * 2
            if len(new):
                at = self._postings(new)
                at = at[self.times[self.term[at]] > 0]
                gained = self.times[self.term[at]] * self.impact[at]
                found.append(new)
                scores.append(np.add.reduceat(gained, np.searchsorted(self.document[at], new)))
                marked.append(self.place[at])
                self.seen[marked[-1]] = True
            for n, (a, b) in enumerate(zip(position, end)):
                while a < b and self.seen[a]:
                    ahead = self.seen[a : min(b, a + 1024)]
                    a += len(ahead) if ahead.all() else int(ahead.argmin())
                position[n] = a
            # What the last seen place of each list gives; a list seen to its end gives nothing to other documents.
            last = self.impact[self.listed[np.maximum(position - 1, begin)]]
            bound = (times * last)[(position < end)].sum()
            total = np.concatenate(scores)
            if len(total) >= k and np.partition(total, len(total) - k)[len(total) - k] > bound:
                break
        for places in marked:
            self.seen[places] = False
        self.times[lists] = 0
        documents, total = np.concatenate(found), np.concatenate(scores)
        least = np.partition(total, len(total) - k)[len(total) - k] if len(total) > k else 0
        chosen = np.flatnonzero((total >= least) & (total > 0))
        return documents[chosen], total[chosen]


def _matches(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, with the searched terms it holds and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in each_bytes(batch.column(1)):
                words = terms_of(text or b"")
                held = Counter(map(number, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(held.keys(), np.int32, len(held)))
                times.append(np.fromiter(held.values(), np.int32, len(held)))
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x or [np.zeros(0, np.int32)]))) for x in (terms, times)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "size", "terms", "times"])

    return docs.mapInArrow(count, "id long, size long, terms array<int>, times array<int>")


def _search(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """The k best documents of each item within every block of postings: (``item_id``, ``id``, ``score``)."""
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    wanted = [
        (item_id, Counter(numbers.setdefault(t, len(numbers)) for t in terms_of(text.encode("utf-8", "replace")))) for item_id, text in items
    ]
    matches = materialize(_matches(docs, numbers), "matches")
    n_docs, n_terms = matches.where("size > 0").agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # One row for each searched term: the terms of one pass, bounded by ITEM_CHARS.
    held = matches.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("term").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2).cast("double") / (2 * F.col("df") + 1)))
    weights = np.zeros(len(numbers), np.int64)
    for term, value in held.select("term", weight).collect():
        weights[term] = value
    shared = spark.sparkContext.broadcast((wanted, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        waiting, size = [], 0

        def found() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids, sizes = table["id"].to_numpy(), table["size"].to_numpy()
            terms, times = (table[c].combine_chunks() for c in ("terms", "times"))
            document = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * sizes * n_docs // max(1, n_terms)
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[document]))
            lists = ImpactLists(document, term, impact, len(weights))
            rows = [(i, *lists.best(item, k)) for i, (_, item) in enumerate(items)]
            return pa.record_batch(
                [
                    pa.array([items[i][0] for i, places, _ in rows for _ in places], pa.int64()),
                    pa.array(np.concatenate([ids[:0], *[ids[places] for _, places, _ in rows]])),
                    pa.array(np.concatenate([ids[:0], *[scores for *_, scores in rows]])),
                ],
                names=["item_id", "id", "score"],
            )

        for batch in batches:
            waiting.append(batch)
            size += len(batch.column(2).flatten())
            if size >= POSTINGS_AT_ONCE:
                yield found()
                waiting, size = [], 0
        if waiting:
            yield found()

    return matches.mapInArrow(best, "item_id long, id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 10, item_chars: int = ITEM_CHARS
) -> DataFrame:
    """The k documents of ``docs`` that fit each text of ``items`` (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` (from 1), the document's id under its own name,
    and ``score``.  Rare terms weigh more, and so do terms that a short document
    repeats; all scores are whole numbers.

    * Equal scores go to the smaller id; documents that share no term with an item are not returned.
    * Null and empty texts hold no terms.  Documents without an id take no part.
    * Repeated rows of ``docs`` each have a rank.  Texts of items that share an id count as one text.
    * Without documents or items the result is empty.

    Items are searched in passes of about ``item_chars`` characters, which the
    driver reads; every pass goes over all documents.
    """
    texts = items.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
    texts = texts.agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    passes = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // item_chars) or 1
    rows = docs.where(column(id_col).isNotNull()).select(column(id_col).cast("long"), column(text_col))
    found = []
    for n in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect()
        found.append(_search(rows, sorted((tuple(r) for r in part), key=repr), k))
        if passes > 1:
            found[-1] = materialize(found[-1], "found")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.col("id").alias(id_col), "score")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
