"""Queries that apply each corpus operator to a full table in a data directory, using the training settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.corpus import (
    SITE_RULES,
    read_table,
    build_training_mixture,
    count_training_tokens,
    load_training_vocabulary,
)
from tillhouse.llm.lm_scoring import CrossEntropyDifference
from tillhouse.llm.near_dedup import NearDuplicateDetector
from tillhouse.llm.packing import SequencePacker
from tillhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tillhouse.llm.quality_rules import BASE, STANDARD, ledger
from tillhouse.llm.substring_dedup import deduplicate_substrings
from tillhouse.llm.tasks import materialize_and_clean_shuffle
from tillhouse.llm.top_k import quantize_embeddings, find_top_k
from tillhouse.llm.url_filter import classify_urls


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document; return removal counts and a hash of the kept text."""
    deduped_df = deduplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped_df.select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture, upsampling scarce sources to at most two epochs."""
    token_counts, total_tokens = count_training_tokens(
        read_table(spark, data_dir, "documents")
    )
    mixture = build_training_mixture(max_epochs=2)
    sampled_df = mixture.select(
        token_counts, mixture.plan(token_counts, budget=total_tokens)
    )
    return sampled_df.select(
        "document.*", col("path")[0].alias("domain"), "epoch", "place"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality rule results for all documents and evaluate the base and standard policies."""
    ledger_df = materialize_and_clean_shuffle(
        ledger(read_table(spark, data_dir, "documents")), "ledger"
    )
    failures = col("failures")
    return ledger_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE.keeps(failures)).alias("base_failed"),
        STANDARD.keeps(failures).alias("kept"),
        failures,
        lit(STANDARD.version).alias("policy_version"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus; lower is more similar."""
    target_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    return CrossEntropyDifference().score(
        read_table(spark, data_dir, "documents"), target_df
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return NearDuplicateDetector(percent=85).components(
        read_table(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the site rules, falling back to the term blocklist."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified_df.withColumns(
        {name: concat_ws(" ", name) for name in ("strict_terms", "soft_terms")}
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product, excluding self, for embeddings with an id divisible by 50."""
    vectors_df = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return find_top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return SequencePacker().pack(
        read_table(spark, data_dir, "documents"), load_training_vocabulary(spark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score every document. A quarter of the ids are held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )
