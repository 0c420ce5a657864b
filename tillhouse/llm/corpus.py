"""Corpus table schemas and default configuration for the built-in jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.llm.mixing import MixtureLevel, Mixture
from tillhouse.llm.tasks import materialize_and_clean_shuffle
from tillhouse.llm.tokens import BroadcastTokenizer, count_tokens
from tillhouse.llm.url_filter import SiteRule

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

# Documents have no domain column, so the domain is derived from the source. Unlisted sources default to web.
_CURATED_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "reference": ("src16", "src17", "src18", "src19"),
}
_DOMAIN_WEIGHTS = {"web": 0.6, "books": 0.25, "reference": 0.15}
_LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
_OTHER_LANGUAGE_WEIGHT = 0.05


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_training_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BroadcastTokenizer:
    """Load the tokenizer for token budgets and sequence lengths from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return BroadcastTokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def build_training_mixture(max_epochs: int) -> Mixture:
    """Build a mixture weighted by domain, then by language, with equal weights for the sources in each group."""
    curated = (
        when(col("source").isin(*sources), domain)
        for domain, sources in _CURATED_SOURCES.items()
    )
    domains = MixtureLevel(coalesce(*curated, lit("web")), _DOMAIN_WEIGHTS)
    return Mixture(
        [
            domains,
            MixtureLevel("lang", _LANGUAGE_WEIGHTS, _OTHER_LANGUAGE_WEIGHT),
            MixtureLevel("source"),
        ],
        max_epochs,
    )


def count_training_tokens(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return ``doc_id, lang, source, n_tokens`` rows and the total token count, including end-of-document tokens."""
    counts = count_tokens(
        documents,
        load_training_vocabulary(documents.sparkSession),
        "doc_id",
        "lang",
        "source",
    )
    counts = materialize_and_clean_shuffle(
        counts.withColumn("n_tokens", col("n_tokens") + 1), "tokens"
    )
    return counts, counts.agg(F.sum("n_tokens")).first()[0] or 0
