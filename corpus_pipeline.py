"""Build training sequences from raw documents: quality filtering, near and substring deduplication, mixing and packing.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
the input columns. Edge-case handling follows the underlying operators: the quality rules drop null and empty texts,
duplicate rows are reduced to one, and rows with a null ID pass through deduplication unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.corpus import (
    read_table,
    build_training_mixture,
    count_training_tokens,
    load_training_vocabulary,
)
from tillhouse.llm.near_dedup import NearDuplicateDetector
from tillhouse.llm.packing import SequencePacker
from tillhouse.llm.quality_rules import filter_by_policy
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.tasks import materialize_and_clean_shuffle

MIXED_PERCENT = 80


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the default quality policy. Null and empty texts fail the minimum word count."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster (similarity >= 0.8), plus all documents with no words or a null ID."""
    return NearDuplicateDetector(percent=80).keep_one(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document, recompute ``n_chars`` and drop empty documents."""
    return (
        remove_duplicate_substrings(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .filter("n_chars > 0")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``MIXED_PERCENT`` of the tokens without replacement, matching the target weights as closely as possible."""
    token_counts_df, total_tokens = count_training_tokens(docs)
    mixture = build_training_mixture(max_epochs=1)
    return mixture.select(
        docs, mixture.plan(token_counts_df, total_tokens * MIXED_PERCENT // 100)
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence."""
    return SequencePacker().pack(docs, load_training_vocabulary(spark))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs
