"""Phrases whose words belong together, from counts in suffix trees that are built in parts.

Every word of a piece of text starts a suffix, of which the first three words
matter.  Suffixes are dealt out by their first word, so that all that share it
meet in one group, and each group builds its subtree without the others.  A first
word that alone would fill a group is extended by the next ones.  The leaves of a
subtree count equal suffixes; a phrase's count is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import column, each_bytes
from tessera.operators.ordering import top_k_per_group
from tessera.session import materialize
from tessera.sources.tables import load_table

# Suffixes that a group holds, about 25 MB.
GROUP_SIZE = 250_000
# Bits of a table that marks words by how often they occur, at most (16 MB).
MARK_BITS = 1 << 27
_PART_BITS = 1 << 15  # of one row of Spark's bitmap functions
_CHARS_AT_ONCE = 2_000_000
_ROWS_AT_ONCE = 50_000
_WORDS_AT_ONCE = 2_000_000  # its cube fits a bigint

# A-Z in lower case, tabs as blanks, and a full stop for all that ends a piece.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


def _parts(text: bytes) -> Iterator[bytes]:
    """The prepared text; a very long one in parts that end with a piece."""
    text = text.translate(_PIECES)
    start = 0
    while start < len(text):
        end = text.find(b".", start + _CHARS_AT_ONCE) + 1 or len(text)
        yield text[start:end]
        start = end


def _numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, its different words and the number of every word, many texts at a time.

    Number 0 stands between pieces.  Rows are (``lang``, ``text``).  At most
    ``_WORDS_AT_ONCE`` words come together; the next two follow them, and come again.
    """

    def numbered(lang: str, texts: list[bytes]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        words = b".".join([*texts, b""]).replace(b".", b" . ").split()
        for start in range(0, len(words), _WORDS_AT_ONCE):
            some = words[start : start + _WORDS_AT_ONCE + 2]
            number = dict.fromkeys([b".", *some])
            known = list(number)
            number.update(zip(known, range(len(known))))
            yield lang, known, np.fromiter(map(number.__getitem__, some), np.int64, len(some))

    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), each_bytes(batch.column(1))):
            for part in _parts(text or b""):
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sum(sizes.values()) > _CHARS_AT_ONCE:
                    largest = max(sizes, key=sizes.get)
                    sizes.pop(largest)
                    yield from numbered(largest, waiting.pop(largest))
    for lang, texts in waiting.items():
        yield from numbered(lang, texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, known, ids in _numbered_words(batches):
        counts = np.bincount(ids[:_WORDS_AT_ONCE], minlength=len(known))
        words = pa.array(known, pa.binary())
        yield pa.record_batch([pa.repeat(lang, len(known)), words, pa.array(counts)], names=["lang", "phrase", "n"]).filter(
            pa.array((counts > 0) & (np.arange(len(known)) > 0))
        )


class Marks:
    """Marked words, by hash: a word that was not marked may look so, but never the reverse."""

    def __init__(self, words: DataFrame, most: int):
        """From (``lang``, ``phrase``); ``most`` rows decide the size, up to ``MARK_BITS``."""
        self.bits = _PART_BITS
        while self.bits < min(MARK_BITS, 16 * most):
            self.bits *= 2
        place = F.xxhash64(F.concat(F.col("lang").cast("binary"), F.lit(b" "), "phrase")).bitwiseAND(F.lit(self.bits - 1)) + 1
        parts = words.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held"))
        table = np.zeros((self.bits // _PART_BITS, _PART_BITS // 8), np.uint8)
        for part, held in parts.collect():
            table[part - 1] = np.frombuffer(held, np.uint8)
        self.table = table.ravel()

    def of(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(self.bits - 1)
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _suffixes(texts: DataFrame, frequent: Marks, large: Marks, groups: int) -> DataFrame:
    """Suffixes of two or three words with their counts, each batch's equal ones as one row.

    ``pair`` is the language, a line end and the first two words.  If other groups
    have suffixes with the same pair, ``group`` is below zero.
    A suffix ends before a word that is not frequent, as no frequent phrase holds one.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent, large))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, large = shared.value
        for lang, known, ids in _numbered_words(batches):
            start = lang.encode() + b" "
            hashes = np.array([xxhash.xxh64_intdigest(start + word, 42) for word in known], np.uint64)
            often = frequent.of(hashes)
            often[0] = False
            words = np.where(often[ids], ids, 0)
            a, b, c = words[:_WORDS_AT_ONCE], np.append(words[1:], 0)[:_WORDS_AT_ONCE], np.append(words[2:], [0, 0])[:_WORDS_AT_ONCE]
            real = (a > 0) & (b > 0)
            size = len(known)
            keys, counts = np.unique((a[real] * size + b[real]) * size + c[real], return_counts=True)
            a, b, c = keys // size // size, keys // size % size, keys % size
            wide = large.of(hashes)
            split = wide[a] & wide[b]
            group = hashes[a] + np.where(wide[a], hashes[b] * np.uint64(3), np.uint64(0)) + np.where(split, hashes[c] * np.uint64(5), np.uint64(0))
            group = ((group >> np.uint64(8)) % np.uint64(groups)).astype(np.int32)
            group[split] = -1 - group[split]
            texts = pa.array([b"", *known[1:]], pa.binary())
            for at in range(0, len(keys), _ROWS_AT_ONCE):
                first, second, third = (texts.take(pa.array(x[at : at + _ROWS_AT_ONCE])) for x in (a, b, c))
                pair = pc.binary_join_element_wise(pc.binary_join_element_wise(lang.encode(), first, b"\n"), second, b" ")
                columns = [pa.array(group[at : at + _ROWS_AT_ONCE]), pair, third, pa.array(counts[at : at + _ROWS_AT_ONCE])]
                yield pa.record_batch(columns, names=["group", "pair", "third", "n"])

    return texts.mapInArrow(count, "group int, pair binary, third binary, n long")


def _nodes(suffixes: DataFrame, least: int) -> DataFrame:
    """Phrases of two or three words that occur ``least`` times, with their counts (``lang``, ``phrase``, ``n``)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [*batches]
        if not rows:
            return
        leaves = pa.Table.from_batches(rows).group_by(["group", "pair", "third"]).aggregate([("n", "sum")])
        pairs = leaves.group_by(["group", "pair"]).aggregate([("n_sum", "sum")])
        # Pairs that other groups hold too are complete only together with theirs.
        pairs = pairs.filter((pc.field("n_sum_sum") >= least) | (pc.field("group") < 0))
        leaves = leaves.filter((pc.field("n_sum") >= least) & (pc.field("third") != b""))
        yield from pa.table({"node": pairs["pair"], "n": pairs["n_sum_sum"]}).to_batches()
        yield from pa.table({"node": pc.binary_join_element_wise(leaves["pair"], leaves["third"], b" "), "n": leaves["n_sum"]}).to_batches()

    nodes = suffixes.mapInArrow(build, "node binary, n long")
    counts = nodes.groupBy("node").agg(F.sum("n").alias("n")).where(F.col("n") >= least).withColumn("node", F.col("node").cast("string"))
    phrase = F.substring_index("node", "\n", -1)
    lang = F.expr("substring(node, 1, length(node) - length(phrase) - 1)")
    return counts.withColumn("phrase", phrase).select(lang.alias("lang"), "phrase", "n")


def phrase_counts(texts: DataFrame, least: int = 10, group_size: int = GROUP_SIZE) -> tuple[DataFrame, DataFrame]:
    """Counts of all frequent phrases of one to three words, and of all words of each language.

    ``texts`` has ``lang``, never null, and ``text``.  The first result has
    ``lang``, ``phrase`` and ``n`` of at least ``least``; the second ``lang`` and ``total``.
    """
    counted = texts.mapInArrow(_count_words, "lang string, phrase binary, n long")
    words = materialize(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    totals = materialize(words.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    frequent, large = words.where(F.col("n") >= least), words.where(F.col("n") > group_size)
    groups = (totals.agg(F.sum("total")).first()[0] or 0) // group_size + 1
    suffixes = _suffixes(texts, Marks(frequent, frequent.count()), Marks(large, large.count()), groups)
    frequent = frequent.select("lang", F.col("phrase").cast("string"), "n")
    return materialize(_nodes(suffixes.repartition(groups, "group"), least).union(frequent), "phrases"), totals


def rank_collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    k: int = 2_000,
    least: int = 10,
    part_percent: int = 50,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """The k phrases of two or three words that hold together best, for each language.

    Words end at blanks and tabs, pieces at ``. , ; : ! ?`` and line ends; A-Z
    are lower-cased.  A phrase that occurs ``a`` times, at least ``least``, is cut
    into a first part that occurs ``l`` times and a rest that occurs ``r`` times.
    Its ``score`` is a million times a * a / (l * r), rounded down, at the cut where
    that is lowest; ``n`` is the number of words of its language.

    * A phrase is left out if a longer one around it occurs at least ``part_percent`` percent as often.
    * Equal scores are ranked by count, then by phrase; of equal cuts the first counts.
    * A null language is ``und``; null and empty texts hold no words.
    * Repeated rows count as often as they occur; an empty table gives no phrases.
    """
    texts = docs.select(F.coalesce(column(lang_col).cast("string"), F.lit("und")).alias("lang"), column(text_col).alias("text"))
    counts, totals = phrase_counts(texts, least, group_size)
    size = F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1
    phrases = counts.withColumn("size", size).where("size > 1").withColumnRenamed("n", "a")

    pairs = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    longer = phrases.where("size = 3").select("lang", F.explode(pairs).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < part_percent * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"),
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(1000000 * cast(a AS decimal(16, 0)) * cast(a AS decimal(16, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = materialize(scored.select("lang", "phrase", "a", "best.l", "best.r", "best.score"), "scored")
    best = top_k_per_group(scored, [("score", "desc"), ("a", "desc"), "phrase"], ["lang"], k, "place")
    return best.join(totals, "lang").select("lang", (F.col("place") + 1).alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language of the documents that hold together best."""
    return rank_collocations(load_table(spark, sf_dir, "documents"))
