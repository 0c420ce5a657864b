"""A learned quality score: a sparse ensemble of readable rules over text statistics.

Only the text goes into a score. Scoring is a single built-in expression per row, with no Python and no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tillhouse.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tillhouse.llm.text_statistics import compute_text_stats

FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(n_letters, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "sentence_ends_per_word": "n_sentence_ends / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> RuleEnsemble:
    """Learn from ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of their id. That bounds both the labels
    that are broadcast and the rows of statistics that are collected. Labels that are null or name no document are
    skipped, and repeated rows count once. With no label at all, every score is 0.5.
    """
    usable = (
        labels.select("doc_id", "quality")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .distinct()
    )
    known = usable.join(documents.select("doc_id"), "doc_id", "left_semi")
    drawn = known.orderBy(xxhash64("doc_id"), "quality").limit(sample_rows)
    examples = _extract_features(
        documents.select("doc_id", "text").join(broadcast(drawn), "doc_id"),
        "doc_id",
        "quality",
    )
    sample = examples.distinct().orderBy(*examples.columns).limit(sample_rows).toArrow()
    features = {name: sample[name].to_numpy() for name in FEATURES}
    return fit_rule_ensemble(features, sample["quality"].to_numpy().astype(np.float64))


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Per input row: ``doc_id`` and ``score``, the chance from 0 to 1 that its whole text would be labelled 1.

    A null text scores as an empty one. Null and repeated ids pass through, and other columns are ignored.
    """
    score = model.probability({name: col(name) for name in FEATURES})
    return _extract_features(documents, "doc_id").select("doc_id", score.alias("score"))


def _extract_features(documents: DataFrame, *carried: str) -> DataFrame:
    counts = documents.select(
        *carried, compute_text_stats(col("text")).alias("counts")
    ).select(*carried, "counts.*")
    return counts.select(
        *carried,
        *(
            expr(formula).cast("double").alias(name)
            for name, formula in FEATURES.items()
        ),
    )
