"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of a fixed length.  Filters of several widths slide
over the embedded bytes, the strongest response of each over the window feeds a
softmax, and a text's score is the mean over its windows, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import each_text
from tessera.sources.tables import load_table

WINDOW = 256
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
# Texts of each language that the network learns from, at most about this many.
TEXTS_PER_LANGUAGE = 600
EPOCHS = 6
_WINDOWS_AT_ONCE = 256
UNDETERMINED = "und"


class ByteNetwork:
    """Embedding, filters of several widths, max pooling and softmax."""

    def __init__(self, classes: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        widest, filters = max(WIDTHS), FILTERS * len(WIDTHS)
        self.embedding = draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        # Narrow filters have zeros where they don't reach.
        self.reach = np.zeros((widest, EMBEDDING, filters), np.float32)
        for k, width in enumerate(WIDTHS):
            self.reach[:width, :, k * FILTERS : (k + 1) * FILTERS] = 1
        self.filters = draw.normal(0, 0.3, self.reach.shape).astype(np.float32) * self.reach
        self.bias = np.zeros(filters, np.float32)
        self.output = draw.normal(0, 0.1, (filters, classes)).astype(np.float32)
        self.output_bias = np.zeros(classes, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output, self.output_bias]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes below each filter place, and all responses there."""
        below = np.lib.stride_tricks.sliding_window_view(windows, max(WIDTHS), axis=1)
        places = self.embedding[windows]
        views = np.lib.stride_tricks.sliding_window_view(places, max(WIDTHS), axis=1).transpose(0, 1, 3, 2)
        flat = views.reshape(-1, max(WIDTHS) * EMBEDDING) @ self.filters.reshape(-1, self.filters.shape[2])
        return below, flat.reshape(len(windows), -1, self.filters.shape[2])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self._responses(windows)[1].max(axis=1) + self.bias, 0)
        return _softmax(pooled @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy; only the place of each filter's strongest response matters."""
        below, responses = self._responses(windows)
        rows, columns = np.arange(len(windows))[:, None], np.arange(self.filters.shape[2])
        strongest = responses.argmax(axis=1)
        pooled = np.maximum(responses[rows, strongest, columns] + self.bias, 0)
        error = _softmax(pooled @ self.output + self.output_bias)
        error[np.arange(len(windows)), classes] -= 1
        error /= len(windows)
        back = (error @ self.output.T) * (pooled > 0)
        taken = below[rows, strongest]  # window, filter, byte
        of_filters = np.einsum("nf,nfwe->wef", back, self.embedding[taken]) * self.reach
        of_embedding = np.zeros_like(self.embedding)
        np.add.at(of_embedding, taken, np.einsum("nf,wef->nfwe", back, self.filters))
        return [of_embedding, of_filters, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, classes: np.ndarray, count: int, seed: int = 5) -> ByteNetwork:
    """Fit a network by Adam on labelled windows."""
    network, draw = ByteNetwork(count), np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.01 * (1 - epoch / EPOCHS) + 0.0005
        order = draw.permutation(len(windows))
        for start in range(0, len(order), 64):
            chosen = order[start : start + 64]
            step += 1
            for w, g, (first, second) in zip(network.weights(), network.gradients(windows[chosen], classes[chosen]), moments):
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-7)
    return network


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, zero-padded; each text's first window; the bytes in each window."""
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(1, -(-sizes // WINDOW))
    first = np.cumsum(counts) - counts
    padded = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    for text, start in zip(texts, first * WINDOW):
        padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
    used = np.full(int(counts.sum()), WINDOW)
    used[first + counts - 1] = np.maximum(1, sizes - (counts - 1) * WINDOW)
    return padded.reshape(-1, WINDOW), first, used


def classify(texts: list[bytes], network: ByteNetwork) -> np.ndarray:
    """Mean class probabilities of each text's windows, weighted by their bytes."""
    windows, first, used = cut_windows(texts)
    shares = np.concatenate(
        [network.probabilities(windows[k : k + _WINDOWS_AT_ONCE]) for k in range(0, len(windows), _WINDOWS_AT_ONCE)]
    )
    total = np.add.reduceat(shares * used[:, None], first, axis=0)
    return total / total.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], ByteNetwork | None]:
    """Languages and network learned from a sample of the labelled documents.

    About ``texts`` different texts of each language are drawn by hash, and from
    each some windows at places drawn alike; copies count once.  Without labels
    there is no network.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).agg(F.approx_count_distinct(text_col)).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], None
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col(lang_col))
    draw = F.pmod(F.xxhash64(text_col, F.lit("sample")), F.lit(1_000_000_007)) / 1_000_000_007
    place = F.pmod(F.xxhash64(text_col, F.lit("place")), F.greatest(F.lit(1), F.length(text_col) - 3 * WINDOW)) + 1
    drawn = known.where(draw * size < texts).select(lang_col, F.substring(text_col, place, F.lit(3 * WINDOW))).distinct()
    rows = sorted(tuple(r) for r in drawn.collect())
    windows, first, used = cut_windows([text.encode("utf-8", "replace") for _, text in rows])
    counts = np.diff(np.concatenate([first, [len(windows)]]))
    classes = np.repeat([languages.index(lang) for lang, _ in rows], counts)
    return languages, train(windows, classes, len(languages))


def predict_language(text: Column, languages: list[str], network: ByteNetwork | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for null, without a letter, or without a network."""
    @arrow_udf("place long, score double")
    def of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            shares = [np.zeros((0, len(languages)))]
            waiting, size = [], 0
            for value in each_text(column):
                waiting.append((value or "").encode("utf-8", "replace"))
                size += len(waiting[-1])
                if size > 1_000_000:
                    shares.append(classify(waiting, network))
                    waiting, size = [], 0
            if waiting:
                shares.append(classify(waiting, network))
            share = np.concatenate(shares)
            place = share.argmax(axis=1)
            score = np.clip(share[np.arange(len(share)), place], 0, 1)
            yield pa.StructArray.from_arrays([pa.array(place, pa.int64()), pa.array(score, pa.float64())], names=["place", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    found = of_texts(text)
    named = F.element_at(F.array(*map(F.lit, languages)), (found["place"] + 1).cast("int"))
    return F.when(text.rlike(r"\p{L}"), F.struct(named.alias("lang"), found["score"].alias("score"))).otherwise(unknown)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by checksum of the id, is held out from learning."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages, network = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), languages, network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
