"""Repeat purchase propensity model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from tillhouse.functions.dates import day_of
from tillhouse.plans.sales import deduplicate_transactions
from tillhouse.session import cached, materialize

_FEATURE_COLUMNS = (
    "past_transactions",
    "recency_days",
    "visit_days",
    "recent_visit_days",
    "tenure_days",
)


def score_repeat_purchases(
    transactions: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the ``horizon_days`` from ``cutoff``.

    Only customers seen before ``cutoff`` are scored. A logistic regression is trained on a snapshot from one horizon
    earlier, so all labels predate ``cutoff``. If there is only one class, all customers get the smoothed purchase rate.
    """
    deduplicated = deduplicate_transactions(transactions, ["customer_id"])
    daily_counts = materialize(
        deduplicated.groupBy("customer_id", day_of().alias("date")).count(),
        "customer-days",
    )
    with cached(
        _build_labeled_features(
            daily_counts, cutoff - timedelta(days=horizon_days), horizon_days
        )
    ) as training_df:
        score = _fit_score_expression(training_df)
    inference_df = _build_labeled_features(daily_counts, cutoff, horizon_days)
    return inference_df.select(
        "customer_id",
        "past_transactions",
        "recency_days",
        "bought_again",
        score.alias("score"),
    )


def _fit_score_expression(training_df: DataFrame) -> Column:
    """Fit the model and return it as a plain column expression."""
    num_examples, num_positives = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    features = [log1p(name) for name in _FEATURE_COLUMNS]
    labeled = training_df.select(
        array_to_vector(array(*features)), col("bought_again").cast("double")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        labeled.toDF("features", "label")
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_labeled_features(
    daily_counts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each customer's features as of ``cutoff``, labeled by whether they purchased in the following horizon."""
    age_days = datediff(lit(cutoff), "date")
    is_before_cutoff = age_days > 0
    features_df = daily_counts.groupBy("customer_id").agg(
        F.sum(when(is_before_cutoff, col("count"))).alias("past_transactions"),
        F.min(when(is_before_cutoff, age_days)).alias("recency_days"),
        count_if(is_before_cutoff).alias("visit_days"),
        count_if(age_days.between(1, horizon_days)).alias("recent_visit_days"),
        F.max(age_days).alias("tenure_days"),
        bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
    )
    return features_df.filter("visit_days > 0")
