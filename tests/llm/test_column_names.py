"""Operators that return their input's columns: names with dots, in other case, or equal to those that are added."""

from __future__ import annotations

import pytest

from tessera.llm import byte_bpe, decontamination, pseudonyms, quality, simhash, url_rules

# Made up for the test.
TEXTS = ["Write to ann.lee@example.org today.", "A plain text about the sea and the sky.", None, ""]
NAMES = ["doc_id", "Text", "a.b", "leaked", "score", "row_no", "fingerprint", "row", "tick`ed"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, t, *"abcdefg") for n, t in enumerate(TEXTS)], ", ".join(f"`{c.replace('`', '``')}` string" for c in NAMES))


def kept(rows, docs, count):
    assert rows.columns[: len(NAMES)] == docs.columns
    found = rows.collect()
    assert len(found) == count and {tuple(r)[2:9] for r in found} == {tuple("abcdefg")}
    return {r[0]: r[1] for r in found}


def test_columns_stay(spark, docs):
    found = kept(pseudonyms.replace_personal_data(docs, key="k"), docs, 4)
    assert "ann.lee@" not in found["0"] and found["1"] == TEXTS[1] and found["2"] is None
    items = spark.createDataFrame([(1, "about the sea and the sky")], "item_id long, text string")
    assert set(kept(decontamination.remove_leaks(docs, items), docs, 3)) == {"0", "2", "3"}
    kept(simhash.keep_one_per_group(docs), docs, 3)
    kept(quality.keep_good(docs, spark.createDataFrame([], "doc_id string, quality int")), docs, 4)
    kept(byte_bpe.add_tokens(docs), docs, 4)
    kept(url_rules.apply_url_rules(docs, spark.createDataFrame([], "verdict string, rule string"), url="Text"), docs, 4)
