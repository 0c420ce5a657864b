"""Entry points that run each model on a data folder. Models with a cutoff train only on rows before it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    categories,
    clusters,
    demand,
    identity,
    recommendations,
    repeat_purchase,
)
from tillhouse.sources.inputs import DataFolder


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts by person using shared email addresses."""
    return identity.resolve_identities(DataFolder(spark, data_dir).customers)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with purchases into five segments by recency, frequency and spend."""
    data = DataFolder(spark, data_dir)
    return clusters.segment_customers(data.transactions, data.products)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 13)
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the four weeks from the cutoff."""
    return repeat_purchase.score_repeat_purchases(
        DataFolder(spark, data_dir).transactions, cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 27)
) -> DataFrame:
    """Recommend ten products per customer that they had not purchased before the cutoff."""
    return recommendations.recommend_products(
        DataFolder(spark, data_dir).transactions, cutoff
    )


def product_category_fill(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 9, 1)
) -> DataFrame:
    """Predict a category from the name for products that have none or were created on or after the cutoff."""
    return categories.predict_categories(DataFolder(spark, data_dir).products, cutoff)


def store_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 27)
) -> DataFrame:
    """Return each store's forecast and actual daily transactions for the two weeks from the cutoff."""
    return demand.forecast_traffic(DataFolder(spark, data_dir).transactions, cutoff)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    data = DataFolder(spark, data_dir)
    return demand.estimate_price_elasticity(data.transactions, data.products)
