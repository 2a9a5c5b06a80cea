"""Toxic documents, found by a support vector machine over subsequences of letters.

Two words are alike if they share subsequences of three characters; the further
these are spread, the less they count.  So an insult with letters slipped in, or
with gaps between them, still resembles the plain one.  Nyström landmarks, words
that stand for all others, turn this kernel into vectors on which a linear machine
learns from labelled sentences.  A sentence is as toxic as its worst word, and a
document as its worst sentence.

As the kernel is a sum over subsequences, the fitted machine folds into one weight
for each subsequence, and scoring needs no landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.quality import learning_labels
from tessera.llm.texts import column, each_bytes
from tessera.session import materialize
from tessera.sources.tables import load_table

# Labelled documents of either kind that are learned from, and their characters, at most about this many.
SAMPLE_TEXTS = 800
SAMPLE_CHARS = 8_000_000
LANDMARKS = 256
ROUNDS = 6
# Weight of each character that a subsequence is spread over, and the widest spread.
_DECAY, _SPREAD = 0.6, 8
# Landmarks at least this much like a word stand for it at first.
_ALIKE = 0.6
_PENALTY = 1e-4
_LONGEST = 18
_CHARS_AT_ONCE = 4_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MARKS = bytes(b for b in range(128) if not chr(b).isalnum() and b not in b" \t\n\x0b\x0c\r")
_SENTENCE_END = re.compile(rb"[.!?]+\s|[\n\r]")
_SPELLED_OUT = re.compile(rb"(?<!\S)[a-z0-9](?: [a-z0-9]){2,}(?!\S)")
# 64 kinds of characters: letters, digits, start and end of a word, bytes beyond ASCII.
_START, _END = b"<", b">"
_KIND = np.zeros(256, np.int64)
_KIND[97:123] = np.arange(1, 27)
_KIND[48:58] = 27
_KIND[[*_START, *_END]] = 28, 29
_KIND[128:] = 30 + np.arange(128) % 34


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case, without punctuation; letters that stand alone in a row are one word."""
    text = text.translate(_LOWER, _MARKS)
    return _SPELLED_OUT.sub(lambda m: m[0].replace(b" ", b""), text).split()


def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the three characters of each subsequence of a word, and weights of length 1."""
    places = np.array([p for p in combinations(range(length), 3) if p[2] - p[0] < _SPREAD])
    weights = _DECAY ** (places[:, 2] - places[:, 0])
    return places.T, weights / np.sqrt((weights**2).sum())


_SUBSEQUENCES = {n: _subsequences(n) for n in range(3, _LONGEST + 1)}


def _spelled(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers of words of equal length, with their subsequences (one of 64^3) and the weights of these.

    Long words come as several overlapping parts.
    """
    parts, owner = [], []
    for n, word in enumerate(words):
        word = _START + word + _END
        for start in range(0, max(1, len(word) - _LONGEST // 2), _LONGEST // 2) if len(word) > _LONGEST else (0,):
            parts.append(word[start : start + _LONGEST])
            owner.append(n)
    sizes, owner = np.array([*map(len, parts)], np.int64), np.array(owner, np.int64)
    for size in np.unique(sizes):
        of_size = np.flatnonzero(sizes == size)
        (i, j, k), weights = _SUBSEQUENCES[size]
        for start in range(0, len(of_size), 4096):
            at = of_size[start : start + 4096]
            kinds = _KIND[np.frombuffer(b"".join([parts[n] for n in at]), np.uint8)].reshape(-1, size)
            yield owner[at], (kinds[:, i] * 64 + kinds[:, j]) * 64 + kinds[:, k], weights


def likeness(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel of every word with every landmark: 1 for equal words without repeated subsequences."""
    held = [*_spelled(landmarks)]
    row = np.zeros(64**3, np.int32)  # of each subsequence; 0 for those that no landmark has
    different = np.unique(np.concatenate([found.ravel() for _, found, _ in held]))
    row[different] = np.arange(1, len(different) + 1)
    spread = np.zeros((len(different) + 1, len(landmarks)), np.float32)
    for owner, found, weights in held:
        np.add.at(spread, (row[found], owner[:, None]), weights.astype(np.float32))
    alike = np.zeros((len(words), len(landmarks)), np.float32)
    for owner, found, weights in _spelled(words):
        weights = weights.astype(np.float32)
        for start in range(0, len(owner), 64):
            some, parts = np.unique(owner[start : start + 64], return_index=True)
            alike[some] = np.maximum(alike[some], np.maximum.reduceat(weights @ spread[row[found[start : start + 64]]], parts))
    return alike


class ToxicWords:
    """Weight of each subsequence, and the line that turns a document's worst word into log-odds."""

    def __init__(self, weights: np.ndarray, slope: float, offset: float):
        self.weights, self.slope, self.offset = weights, slope, offset

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        scores = np.full(len(words), -np.inf)
        for owner, found, weights in _spelled(words):
            np.maximum.at(scores, owner, self.weights[found] @ weights)
        return scores

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without words."""
        words = [words_of(t) for t in texts]
        number = dict.fromkeys(w for some in words for w in some)
        number.update(zip(number, range(len(number))))
        of_words = self.word_scores([*number])
        worst = np.array([of_words[np.fromiter(map(number.__getitem__, some), np.int64, len(some))].max() if some else -np.inf for some in words])
        return np.where(np.isfinite(worst), 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -700, 700))), 0)


def _machine(vectors: np.ndarray, sides: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    vectors = np.concatenate([vectors, np.ones((len(vectors), 1))], axis=1)
    penalty = np.full(vectors.shape[1], _PENALTY * weights.sum())
    penalty[-1] = 1e-6
    w = np.zeros(vectors.shape[1])
    for _ in range(30):
        margin = sides * (vectors @ w)
        near = margin < 1
        held = vectors[near] * weights[near, None]
        slope = penalty * w - held.T @ (sides * (1 - margin))[near]
        step = np.linalg.solve(held.T @ vectors[near] + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _log_odds_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic regression of y on x, with a small penalty on the slope."""
    rows, w = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        held = rows * (p * (1 - p) + 1e-6)[:, None]
        step = np.linalg.solve(held.T @ rows + np.diag([0.01, 1e-9]), rows.T @ (p - y) + [0.01 * w[0], 0])
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit(texts: list[bytes], toxic: np.ndarray, landmarks: int = LANDMARKS) -> ToxicWords:
    """Learn from the sentences of texts that are toxic (1) or not (0); both must occur.

    All sentences of clean texts are clean.  Of a toxic text only the sentences
    with its worst word count, and which these are is found in turn with the
    machine.  Each insult is also learned with a letter slipped in.
    """
    bags, of_text = [], []
    number: dict[bytes, int] = {}
    for n, text in enumerate(texts):
        for sentence in _SENTENCE_END.split(text):
            if words := words_of(sentence):
                bags.append([number.setdefault(w, len(number)) for w in words])
                of_text.append(n)
    words, of_text = [*number], np.array(of_text, np.int64)
    sizes = np.array([*map(len, bags)], np.int64)
    first = np.cumsum(sizes) - sizes
    word, bag = np.concatenate(bags), np.repeat(np.arange(len(bags)), sizes)

    def shares(of_word: np.ndarray, of_text: np.ndarray, count: int) -> np.ndarray:
        """How much more often toxic texts have each word than others, in standard errors."""
        bad = np.bincount(of_word, toxic[of_text], count)
        all_ = np.bincount(of_word, minlength=count)
        n_bad, n_good = toxic.sum(), (1 - toxic).sum()
        return (bad / n_bad - (all_ - bad) / n_good) / np.sqrt((all_ + 2) * (1 / n_bad + 1 / n_good) / len(toxic))

    held = np.unique(word * len(texts) + of_text[bag])
    in_word, in_text = held // len(texts), held % len(texts)
    tied, known = np.argsort(-shares(in_word, in_text, len(words)), kind="stable"), np.argsort(-np.bincount(in_word), kind="stable")
    mixed = np.random.default_rng(0).permutation(len(words))
    chosen = [*dict.fromkeys([*tied[: landmarks // 2], *known[: landmarks // 4], *mixed[: landmarks // 4]])]
    marks = [words[n] for n in chosen]
    alike = likeness(words, marks)
    values, axes = np.linalg.eigh(alike[chosen].astype(float))
    kept = values > 1e-3 * values.max()
    root = (axes[:, kept] / np.sqrt(values[kept])).astype(np.float32)

    # Words of one family stand together in their landmark's figures; these name the worst words at first.
    families, texts_of_word = np.zeros(len(marks)), np.bincount(in_word)
    for n, near in enumerate(np.ascontiguousarray((alike > _ALIKE).T)):
        with_family = np.unique(in_text[np.repeat(near, texts_of_word)])
        families[n] = shares(np.zeros_like(with_family), with_family, 1)[0]
    scores = np.array([(some * np.maximum(families, 0)).max() for some in alike])
    vectors = alike @ root
    del alike
    letters = np.random.default_rng(1)
    for _ in range(ROUNDS):
        worst = np.maximum.reduceat(scores[word], first)
        speaks = np.zeros(len(bags), np.int64)
        top = np.flatnonzero(scores[word] >= worst[bag])
        speaks[bag[top]] = word[top]
        of_texts = np.full(len(texts), -np.inf)
        np.maximum.at(of_texts, of_text, worst)
        bad = toxic[of_text] == 1
        clean, insults = speaks[~bad], speaks[bad & (worst >= of_texts[of_text])]
        clean, times = np.unique(clean, return_counts=True)
        places = [(words[n], int(letters.integers(1, max(2, len(words[n])))), letters.integers(97, 123)) for n in insults]
        slipped = likeness([w[:at] + bytes([letter]) + w[at:] for w, at, letter in places], marks) @ root
        sides = np.repeat([-1.0, 1.0], [len(clean), 2 * len(insults)])
        weights = np.concatenate([times, np.full(2 * len(insults), times.sum() / max(1, 2 * len(insults)))])
        w = _machine(np.concatenate([vectors[clean], vectors[insults], slipped]), sides, weights)
        scores = vectors @ w[:-1]
    folded = np.zeros(64**3)
    for owner, found, weights in _spelled(marks):
        np.add.at(folded, found, (root @ w[:-1])[owner][:, None] * weights)
    model = ToxicWords(folded, 1.0, 0.0)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, of_text[bag], model.word_scores(words)[word])
    some = np.isfinite(worst)
    model.slope, model.offset = _log_odds_line(worst[some], toxic[some])
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS
) -> ToxicWords | None:
    """Learn from about ``texts`` toxic and as many other documents, drawn by hash; none if either kind is missing.

    ``labels`` has the documents' ids and ``toxic``, 1 or 0.  Equal texts count
    once, as toxic if any of them is.  If the drawn texts have more than ``chars``
    characters, fewer are taken, whatever their length.
    """
    known = labels.where(F.col("toxic").isNotNull() & column(id_col).isNotNull()).select(column(id_col).alias("id"), "toxic")
    count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("id", F.lit("toxic")), F.lit(1_000_000_007)) / 1_000_000_007
    drawn = known.where(draw * F.when(F.col("toxic") == 1, count.get(1, 0)).otherwise(count.get(0, 0)) < texts)
    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text")).where(F.length("text") > 0).join(F.broadcast(drawn), "id")
    rows = materialize(rows.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxic_sample")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000_007)) / 1_000_000_007
    found = sorted((bytes(t), y) for t, y in rows.where(part * size < chars).select(F.col("text").cast("binary"), "toxic").collect())
    found = [(t, y) for t, y in found if words_of(t)]
    toxic = np.array([y for _, y in found], np.int64)
    return fit([t for t, _ in found], toxic) if 0 < toxic.sum() < len(toxic) else None


def toxicity(text: Column, model: ToxicWords | None) -> Column:
    """Probability from 0 to 1 that a text is toxic; 0 for null and empty texts, and for all texts without a model."""
    if model is None:
        return F.lit(0.0)

    @arrow_udf("double")
    def of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            scores, waiting, size = [np.zeros(0)], [], 0
            for value in each_bytes(texts):
                waiting.append(value or b"")
                size += len(waiting[-1])
                if size > _CHARS_AT_ONCE:
                    scores.append(model.scores(waiting))
                    waiting, size = [], 0
            if waiting:
                scores.append(model.scores(waiting))
            yield pa.array(np.concatenate(scores), pa.float64())

    return of_texts.asNondeterministic()(text)  # keeps a filter on the score from running it again


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, and whether that is at least one half.

    Each row is scored by its text alone, so equal texts have equal scores.
    """
    docs = load_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, learning_labels(load_table(spark, sf_dir, "labels")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
