"""Price history and a fact table priced as of the time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.history import detect_changes, add_validity_periods
from tillhouse.plans.sales import deduplicate_transactions, filter_not_null


def get_price_points(products: DataFrame) -> DataFrame:
    """Return one price per product and timestamp, taking the highest if there are several."""
    valid_products = filter_not_null(products, "created_at", "price")
    return valid_products.groupBy("product_id", "created_at").agg(
        F.max("price").alias("price")
    )


def detect_price_changes(prices: DataFrame) -> DataFrame:
    """Return each product's first price and subsequent changes, with ``previous_price`` (null for the first)."""
    return detect_changes(prices, "product_id", ["price"]).selectExpr(
        *prices.columns, "previous.price AS previous_price"
    )


def build_price_history(products: DataFrame) -> DataFrame:
    """Build each product's SCD type 2 price history: one row per period of unchanged price, no gaps or overlaps."""
    return add_validity_periods(
        detect_price_changes(get_price_points(products)), "product_id"
    ).select(
        "product_id",
        "version_no",
        "price",
        "previous_price",
        "valid_from",
        "valid_to",
        "is_current",
    )


def build_fact_at_sale_prices(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Price deduplicated transactions of known products as of the sale time; null before a product's first price."""
    deduplicated = deduplicate_transactions(
        transactions, ["product_id"], ["customer_id", "store_id", "quantity"]
    )
    prices = get_price_points(products).withColumnsRenamed(
        {"created_at": "price_since", "price": "unit_price"}
    )
    versions = prices.unionByName(
        products.select("product_id").distinct(), allowMissingColumns=True
    )
    return as_of_join(
        deduplicated,
        versions,
        key="product_id",
        moment="created_at",
        since="price_since",
    ).select(
        "transaction_id",
        "customer_id",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "price_since",
        (col("unit_price") * col("quantity")).cast("double").alias("total_amount"),
        "created_at",
    )
