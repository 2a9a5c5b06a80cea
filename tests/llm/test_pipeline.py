"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import corpus_pipeline


def test_stages_in_turn(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, medium_dir)
    assert result.columns == [*docs.columns, "n_tokens", "ids"]
    rows = result.collect()
    assert 0.6 * docs.count() < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows) and all(len(r.ids) == 4 * r.n_tokens for r in rows)


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
