"""From raw documents to tokenized training text, stage by stage.

Low-quality documents go first, then near duplicates, then documents that
contain benchmark texts.  What is left has its personal data replaced and is
tokenized.  Each stage's result is written to the session's shared folder, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_bpe import add_tokens
from tessera.llm.decontamination import remove_leaks
from tessera.llm.pseudonyms import replace_personal_data
from tessera.llm.quality import keep_good, learning_labels
from tessera.llm.simhash import keep_one_per_group
from tessera.session import materialize
from tessera.sources.tables import load_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return keep_good(docs, learning_labels(load_table(spark, sf_dir, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles link within four bits."""
    return keep_one_per_group(docs, shingle=4, max_bits=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark text."""
    return remove_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    return replace_personal_data(docs).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token count and packed token ids."""
    return add_tokens(docs)


STAGES = [
    ("good_quality", good_quality),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
