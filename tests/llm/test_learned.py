"""Held-out accuracy of the learned operators, and texts they must cope with."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language as L
from tessera.llm import quality as Q

ODD_TEXTS = [None, "", "\n\n", "123 !!", "é", "word " * 300_000, "a\n" * 50_000]


def test_language_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    found = L.document_languages(spark, medium_dir)
    assert found.count() == docs.count()
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_network_gradients():
    network = L.ByteNetwork(3)
    draw = np.random.default_rng(1)
    windows, classes = draw.integers(0, 256, (5, L.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(5), classes]).mean()

    for weights, slope in zip(network.weights(), network.gradients(windows, classes)):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = weights[place]
        weights[place] = before + 1e-2
        above = loss()
        weights[place] = before - 1e-2
        below = loss()
        weights[place] = before
        assert np.isclose((above - below) / 2e-2, slope[place], rtol=0.1, atol=1e-4)


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the and of " * 9, "en"), ("der und die " * 9, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    frame = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    for docs in (labelled, labelled.limit(0)):
        rows = [r[0] for r in frame.select(L.predict_language(F.col("text"), *L.fit_languages(docs))).collect()]
        assert [r.lang for r in rows[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in rows)
        assert all(r.lang in ("en", "de") for r in rows[4:]) or docs is not labelled


def test_copies_neither_fill_nor_empty_the_samples(spark, monkeypatch):
    # Made-up corpus: one German text makes up most rows, and one document's row is repeated.
    rows = [(k, f"der Hund {k} und die Katze schlafen", "de") for k in range(40)] + [(99, "immer gleich", "de")] * 3_000
    rows += [(100 + k, f"the dog {k} and the cat are asleep", "en") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, network = L.fit_languages(docs, texts=60)
    found = L.classify([b"die Katze und der Hund schlafen", b"the cat and the dog are asleep"], network)
    assert [languages[k] for k in found.argmax(axis=1)] == ["de", "en"]
    sampled = []
    monkeypatch.setattr(Q, "fit", lambda texts, good: sampled.extend(texts))
    Q.fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")).distinct())
    assert len(sampled) == 81


def test_quality_of_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    found = Q.document_quality(spark, medium_dir)
    rows = found.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert sum(r.predicted for r in good) >= 0.98 * len(good) and sum(r.predicted for r in bad) <= 0.2 * len(bad)


def test_line_sums_match_all_labelings():
    field = Q.LineField(np.zeros(1), np.array([[0.7, -0.4], [0.1, 0.9]]))
    odds, n_lines = np.array([0.3, -1.0, 2.0, 0.5, -0.2, 0.1, 0.4]), np.array([4, 1, 2])
    forward, backward = field.sums(odds, n_lines)
    got, start = 1 / (1 + np.exp(-forward - backward)), 0
    for n in n_lines:
        weights, good = 0.0, np.zeros(n)
        for labeling in np.ndindex(*[2] * n):
            total = sum(odds[start + k] * y for k, y in enumerate(labeling)) + sum(field.pairs[a, b] for a, b in zip(labeling, labeling[1:]))
            weights += np.exp(total)
            good += np.exp(total) * np.array(labeling)
        assert np.allclose(got[start : start + n], good / weights)
        start += n


def test_quality_of_odd_texts(spark):
    frame = spark.createDataFrame([(k, t, 1.0) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(4, 1, None), (5, 0, 1), (5, None, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    rows = frame.select(Q.quality_score(F.col("text"), Q.fit_quality(frame, labels)).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in rows)
    assert Q.keep_good(frame, labels).columns == frame.columns
    assert Q.keep_good(frame, labels.limit(0)).count() == len(ODD_TEXTS)
    assert Q.keep_good(frame.limit(0), labels).count() == 0
