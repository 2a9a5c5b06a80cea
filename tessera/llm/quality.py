"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  What a line looks like, and what its
neighbours look like, speaks for one or the other, and neighbouring lines tend
to share their label.  Forward and backward sums give each line's probability
of being good; their mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import column, each_text, free_name
from tessera.session import materialize
from tessera.sources.tables import load_table

# Labelled documents that the field is fitted on, and their characters, at most about this many.
SAMPLE_TEXTS = 4_000
SAMPLE_CHARS = 20_000_000
STEPS = 300
# Documents scoring less are rejected.
THRESHOLD = 0.3
_CHARS_AT_ONCE = 2_000_000

UPPER, DIGIT, SPACE, SENTENCE, SYMBOL = 1, 2, 3, 4, 5
_CLASS = np.zeros(256, np.uint8)  # letters and bytes beyond ASCII: 0
_CLASS[:128] = SYMBOL
_CLASS[[*range(97, 123)]] = 0
_CLASS[[*range(65, 91)]] = UPPER
_CLASS[[*range(48, 58)]] = DIGIT
_CLASS[[9, 10, 11, 12, 13, 32]] = SPACE
_CLASS[[*b".,;:'\"?()-"]] = SENTENCE


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of their neighbours; each text's number of lines; bytes of each line."""
    joined = "\n".join(texts) + "\n"
    lines = joined.split("\n")[:-1]
    kinds = _CLASS[np.frombuffer(joined.encode("utf-8", "replace"), np.uint8)]
    ends = np.flatnonzero(np.frombuffer(joined.encode("utf-8", "replace"), np.uint8) == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - starts
    count = {c: np.add.reduceat(kinds == c, starts, dtype=np.int64) for c in (UPPER, DIGIT, SPACE, SENTENCE, SYMBOL)}
    inked = np.maximum(1, sizes + 1 - count[SPACE])
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    repeats = np.array([sum(map(eq, w, w[1:])) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    some = np.maximum(1, n_words)
    own = np.stack(
        [
            *(count[c] / inked for c in (SYMBOL, UPPER, DIGIT, SENTENCE)),
            repeats / some,
            1 - distinct / some,
            np.log1p(sizes) / 8,
            np.minimum(1, inked / some / 20),
        ],
        axis=1,
    )
    n_lines = np.array([t.count("\n") + 1 for t in texts])
    after = np.cumsum(n_lines)
    before, behind = np.zeros_like(own), np.zeros_like(own)
    before[1:], behind[:-1] = own[:-1], own[1:]
    before[after - n_lines], behind[after - 1] = 0, 0
    return np.concatenate([own, before, behind, np.ones((len(own), 1))], axis=1), n_lines, np.maximum(1, sizes)


class LineField:
    """Weights of the features for a good line, and of each pair of neighbouring labels."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def sums(self, odds: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of a good line from the lines up to it, and from those behind it."""
        order = np.argsort(-n_lines, kind="stable")
        first = (np.cumsum(n_lines) - n_lines)[order]
        last = first + n_lines[order] - 1
        longer = np.searchsorted(-n_lines[order], -np.arange(n_lines.max()), "left")  # texts with more lines than this
        forward, backward = odds.copy(), np.zeros_like(odds)
        t = self.pairs
        for k in range(1, len(longer)):
            texts = longer[k]
            at = first[:texts] + k
            x = forward[at - 1]
            forward[at] += np.logaddexp(t[0, 1], t[1, 1] + x) - np.logaddexp(t[0, 0], t[1, 0] + x)
            at = last[:texts] - k
            x = backward[at + 1] + odds[at + 1]
            backward[at] = np.logaddexp(t[1, 0], t[1, 1] + x) - np.logaddexp(t[0, 0], t[0, 1] + x)
        return forward, backward

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of each text that is good, by the bytes of its lines."""
        features, n_lines, sizes = line_features(texts)
        forward, backward = self.sums(features @ self.weights, n_lines)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        first = np.cumsum(n_lines) - n_lines
        return np.add.reduceat(good * sizes, first) / np.add.reduceat(sizes, first)


def fit(texts: list[str], good: np.ndarray) -> LineField:
    """Maximum likelihood with a small penalty, by Adam; every line has the label of its text."""
    features, n_lines, _ = line_features(texts)
    spread = np.sqrt((features**2).mean(axis=0)) + 1e-6
    features /= spread
    labels = np.repeat(good.astype(np.int64), n_lines)
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(n_lines) - n_lines] = False
    here = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[here - 1], labels[here]), 1)
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    moments = [np.zeros((2, *w.shape)) for w in (field.weights, field.pairs)]
    for step in range(1, STEPS + 1):
        odds = features @ field.weights
        forward, backward = field.sums(odds, n_lines)
        error = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500))) - labels
        x, y = forward[here - 1], (odds + backward)[here]
        joint = np.stack([np.zeros_like(x), y, x, x + y]) + field.pairs.reshape(4, 1)
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slopes = [
            features.T @ error / len(labels) + 1e-5 * field.weights,
            (expected - seen) / len(labels) + 1e-4 * field.pairs,
        ]
        for w, slope, moment in zip((field.weights, field.pairs), slopes, moments):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.001 * (slope**2 - moment[1])
            w -= 0.1 * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    field.weights /= spread
    return field


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS
) -> LineField | None:
    """A field learned from about ``texts`` labelled documents, drawn by hash; none without labels.

    ``labels`` has the documents' ids and ``quality``, 1 for good and 0 for bad.
    Rows that share an id count once.  If the drawn texts have more than ``chars``
    characters, fewer are taken, whatever their length.
    """
    known = labels.where(F.col("quality").isNotNull() & column(id_col).isNotNull()).select(column(id_col).alias("id"), "quality")
    total = known.count()
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000_007)) / 1_000_000_007
    found = docs.where(column(text_col).isNotNull()).select(column(id_col).alias("id"), column(text_col).alias("text"))
    drawn = found.join(F.broadcast(known.where(draw * total < texts)), "id").groupBy("id").agg(F.min(F.struct("text", "quality")).alias("row"))
    drawn = materialize(drawn, "quality_sample")
    size = drawn.agg(F.sum(F.length("row.text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(1_000_000_007)) / 1_000_000_007
    rows = sorted(tuple(r) for r in drawn.where(part * size < chars).select("row.*").collect())
    return fit([t for t, _ in rows], np.array([q for _, q in rows])) if rows else None


def quality_score(text: Column, field: LineField | None) -> Column:
    """Score from 0 to 1 of a text column; null counts as empty, and without a field every text scores 1."""
    if field is None:
        return F.lit(1.0)

    @arrow_udf("double")
    def of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            scores, waiting, size = [], [], 0
            for value in each_text(column):
                waiting.append(value or "")
                size += len(waiting[-1])
                if size > _CHARS_AT_ONCE:
                    scores.append(field.scores(waiting))
                    waiting, size = [], 0
            if waiting:
                scores.append(field.scores(waiting))
            yield pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())

    return of_texts.asNondeterministic()(text)  # keeps a filter on the score from running it again


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score ``THRESHOLD`` or more; all columns stay as they are."""
    score = free_name(docs.columns, "score")
    field = fit_quality(docs, labels, id_col, text_col)
    return docs.withColumn(score, quality_score(column(text_col), field)).where(F.col(score) >= THRESHOLD).drop(score)


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from; a fifth of the documents, by checksum of the id, is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = load_table(spark, sf_dir, "documents")
    field = fit_quality(docs, learning_labels(load_table(spark, sf_dir, "labels")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
