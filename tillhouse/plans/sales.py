"""The cleaned sales view used by reports and models: deduplicated transactions, each with a single price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_max_per_key

# A product's current row is its latest by created_at; the remaining columns break ties, in this order.
_CURRENT_ROW_ORDER = ("created_at", "price", "product_name", "category", "stock")


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the rows in which all of ``cols`` are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))


def get_current_products(products: DataFrame, through: str = "stock") -> DataFrame:
    """Return each product's latest row, with tie-breakers up to and including ``through``; the rest are pruned."""
    return get_max_per_key(
        products,
        ["product_id"],
        _CURRENT_ROW_ORDER[: _CURRENT_ROW_ORDER.index(through) + 1],
    )


def get_latest_value(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the latest value of ``column`` per key, breaking timestamp ties by the greatest value."""
    return get_max_per_key(df, [key], ["created_at", column]).select(key, column)


def deduplicate_transactions(
    transactions: DataFrame,
    required_cols: Sequence[str],
    optional_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate transactions, dropping those with a null in ``created_at`` or any of ``required_cols``.

    Rows with the same ID are exact duplicates, so only the ID, ``created_at`` and the requested columns are
    shuffled, after map-side deduplication.
    """
    selected_cols = dict.fromkeys(
        ["transaction_id", "created_at", *required_cols, *optional_cols]
    )
    return (
        filter_not_null(transactions, "created_at", *required_cols)
        .select(*selected_cols)
        .distinct()
    )


def filter_known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the rows whose product exists in ``products``. Duplicate products do not multiply rows."""
    return skew_join(
        df, products.select("product_id").distinct(), ["product_id"], "left_semi"
    )


def add_amount(transactions: DataFrame, current_products: DataFrame) -> DataFrame:
    """Join transactions to ``get_current_products`` output and add the exact ``amount``, dropping unpriced rows."""
    priced = skew_join(
        transactions,
        filter_not_null(current_products, "price").drop("created_at"),
        ["product_id"],
    )
    return priced.withColumn("amount", col("price") * col("quantity"))


def build_sales(
    transactions: DataFrame,
    products: DataFrame,
    *extra_cols: str,
    through: str = "price",
) -> DataFrame:
    """Return deduplicated transactions that have a timestamp, quantity and current price, with the exact ``amount``.

    Product returns have negative amounts. ``extra_cols`` lists additional transaction columns to keep, and
    ``through`` is the last product column to add, as in ``get_current_products``.
    """
    deduplicated = deduplicate_transactions(
        transactions, ["product_id", "quantity"], extra_cols
    )
    return add_amount(deduplicated, get_current_products(products, through))
