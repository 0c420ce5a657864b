"""Product category prediction from the words in product names.

The model is naive Bayes, smoothed towards catalogue-wide word frequencies. In this form only words observed in a
category contribute to its score, so the model is a sparse table and scoring is a join on words.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    upper,
)

from tillhouse.functions.dates import day_start
from tillhouse.functions.text import normalize_label
from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_max_per_key
from tillhouse.plans.sales import get_current_products
from tillhouse.session import materialize

# Weight of per-category word frequencies relative to catalogue-wide frequencies.
_OWN_WEIGHT = 4.0
# Pseudocount added to each word's total, so that a word seen once or twice is weak evidence.
_RARE_WORD_PRIOR = 2


def predict_categories(products: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for each product that has none, or whose row was created on or after ``cutoff``.

    Names with no in-vocabulary words fall back to the most common category.
    """
    known_category = normalize_label("category")
    is_training_row = known_category.isNotNull() & (
        col("created_at") < day_start(cutoff)
    )
    catalogue = get_current_products(products, through="category").select(
        "product_id",
        known_category.alias("known_category"),
        coalesce(is_training_row, lit(False)).alias("is_example"),
        regexp_extract_all(
            upper(lower("product_name")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        ).alias("words"),
    )
    catalogue = materialize(catalogue, "catalogue")
    training_df = catalogue.filter("is_example")
    inference_df = catalogue.filter("NOT is_example")

    words = inference_df.select("product_id", explode("words").alias("word"))
    weighted_words = skew_join(words, _compute_word_weights(training_df), ["word"])
    scores = weighted_words.groupBy("product_id", "category").agg(
        F.sum("weight").alias("score")
    )
    top_categories = get_max_per_key(scores, ["product_id"], ["score", "category"])
    most_common = (
        training_df.groupBy("known_category")
        .count()
        .agg(F.max(struct("count", "known_category")))
        .scalar()
    )
    predicted = coalesce("category", most_common["known_category"]).alias(
        "predicted_category"
    )
    return inference_df.join(top_categories, "product_id", "left").select(
        "product_id", "known_category", predicted
    )


def _compute_word_weights(training_df: DataFrame) -> DataFrame:
    """Compute each word's weight per category, using decimals so that identical names get identical sums."""
    occurrences = training_df.select(
        col("known_category").alias("category"), explode("words").alias("word")
    )
    counts = materialize(occurrences.groupBy("word", "category").count(), "word-counts")
    with_totals = counts
    for key in ("word", "category"):
        with_totals = skew_join(
            with_totals,
            counts.groupBy(key).agg(F.sum("count").alias(f"{key}_uses")),
            [key],
        )
    category_freq = col("count") / col("category_uses")
    overall_freq = (col("word_uses") + _RARE_WORD_PRIOR) / counts.agg(
        F.sum("count")
    ).scalar()
    weight = log1p(_OWN_WEIGHT * category_freq / overall_freq).cast("decimal(8, 6)")
    return with_totals.select("word", "category", weight.alias("weight"))
