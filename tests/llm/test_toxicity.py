"""Toxicity: the kernel against a count of subsequences, held-out accuracy, odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tessera.llm import toxicity as T

# Made up for these tests: sentences with a rude word, and without.
RUDE = ["you are a blorgish person", "what a Blorg he is", "such blorgs everywhere", "go away blorgling"]
KIND = ["you are a kind person", "what a day it is", "such birds everywhere", "go home little one", "the border is open", "a blue organ"]


def test_likeness_counts_shared_subsequences():
    def spread(word):
        word, found = f"<{word}>", {}
        for i, j, k in combinations(range(len(word)), 3):
            if k - i < 8:
                letters = word[i] + word[j] + word[k]
                found[letters] = found.get(letters, 0) + 0.6 ** (k - i)
        return found, sum(0.6 ** (2 * (k - i)) for i, j, k in combinations(range(len(word)), 3) if k - i < 8) ** 0.5

    words = ["idiot", "idxiot", "banana", "o", "toidi"]
    alike = T.likeness([w.encode() for w in words], [w.encode() for w in words])
    for a, row in zip(words, alike):
        for b, value in zip(words, row):
            (x, nx), (y, ny) = spread(a), spread(b)
            assert np.isclose(value, sum(n * y.get(u, 0) for u, n in x.items()) / nx / ny, atol=1e-5)
    assert alike[0, 1] > 0.4 > alike[0, 4]


def test_words_and_their_disguises():
    assert T.words_of(b"I. am a  St-u*pid\tMAN") == [b"i", b"am", b"a", b"stupid", b"man"]
    assert T.words_of(b"you i d i o t now") == [b"you", b"idiot", b"now"]
    texts = [f"{a}. {b}. {c}".encode() for a in RUDE for b in KIND for c in KIND] + [f"{a}. {b}. {c}".encode() for a in KIND for b in KIND for c in KIND]
    toxic = np.repeat([1, 0], [len(RUDE) * 36, 216])
    model = T.fit(texts, toxic)
    assert ((model.scores(texts) >= 0.5) == toxic).all()
    disguised = model.scores([b"what a b l o r g", b"a bl-org", b"a blxorg", b"Blorg" + b" the day" * 50_000, b"blue border", b"", b"..."])
    assert (disguised[:4] > 0.5).all() and (disguised[4:] < 0.5).all() and disguised[5] == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = T.document_toxicity(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    known = rows.join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null"), "doc_id").where("held_out").collect()
    right = np.mean([r.predicted == r.toxic for r in known])
    assert len(known) > 500 and right > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate([*RUDE, *KIND, None, "", *RUDE])], "doc_id long, text string, `a.b` string")
    labels = spark.createDataFrame([(n, int(n < 4)) for n in range(10)] + [(None, 1), (11, None), (99, 1)], "doc_id long, toxic int")
    model = T.fit_toxicity(docs, labels)
    scores = [r[0] for r in docs.select(T.toxicity(docs.text, model)).collect()]
    assert scores[10:12] == [0, 0] and scores[12:] == scores[:4] and min(scores[:4]) > max(scores[4:10])
    assert T.fit_toxicity(docs, labels.where("toxic = 0")) is None and T.fit_toxicity(docs.limit(0), labels) is None
    assert {r[0] for r in docs.select(T.toxicity(docs.text, None)).collect()} == {0.0}
