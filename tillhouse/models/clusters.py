"""k-means clustering on DataFrame columns, and customer segmentation built on it."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.reports.customers import build_purchase_profiles

_SEED = 7


def assign_clusters(
    df: DataFrame,
    features: Column,
    num_clusters: int,
    output_col: str,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add the k-means cluster id for ``features``, an array of doubles. ``tolerance`` is the convergence threshold."""
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    features_df = df.withColumn("_point", array_to_vector(features))
    kmeans = KMeans(
        k=num_clusters,
        featuresCol="_point",
        predictionCol=output_col,
        tol=tolerance,
        maxIter=100,
        seed=_SEED,
    )
    # The block solver fails when there are fewer distinct points than clusters.
    return (
        kmeans.setSolver("row").fit(features_df).transform(features_df).drop("_point")
    )


def segment_customers(
    transactions: DataFrame, products: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, number of sales and revenue (RFM).

    Features are log-transformed and standardised, so that neither feature scale nor a few big spenders dominate.
    """
    profiles = build_purchase_profiles(transactions, products)
    profiles = profiles.select(
        "customer_id", "recency_days", "sale_count", col("revenue").cast("double")
    )
    log_features = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "sale_count", "revenue")
    ]
    stats = profiles.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    return assign_clusters(profiles, array(*scaled), num_segments, "segment")
