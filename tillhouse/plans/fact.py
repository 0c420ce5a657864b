"""The published transaction fact table: each staged transaction joined to every staged row of its product.

Neither side is deduplicated, so duplicates fan out in the join. Transactions with no matching product are dropped.
``plans.sales`` is the deduplicated view of sales; ``quality.balances`` measures the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import is_broadcastable, skew_join
from tillhouse.operators.layout import DayPartitioner
from tillhouse.schemas import (
    AMOUNT,
    TIMESTAMP_NTZ,
    DOUBLE,
    STRING,
    LONG,
    columns,
    conform,
)

FACT_TABLE = "fact_transactions"
FACT_SCHEMA = columns(
    transaction_id=STRING,
    customer_id=STRING,
    store_id=STRING,
    product_id=STRING,
    quantity=LONG,
    total_amount=DOUBLE,
    created_at=TIMESTAMP_NTZ,
)


def _select_prices(products: DataFrame) -> DataFrame:
    return products.select("product_id", "price", day_of().alias("known_from"))


def should_join_by_day(transactions: DataFrame, products: DataFrame) -> bool:
    """Return whether ``transactions`` can be re-read from files and a regular join would shuffle them by product."""
    return bool(transactions.inputFiles()) and not is_broadcastable(
        _select_prices(products)
    )


def build_fact(
    transactions: DataFrame,
    products: DataFrame,
    as_of: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Build fact rows from the batch or streaming ``transactions`` that have a non-null ``created_at``.

    With ``as_of``, a transaction only joins to product rows created on or before its own day.
    With ``by_day`` (batch only), the join's single shuffle also partitions the rows for a day-partitioned write.
    """
    dated_transactions = transactions.filter(col("created_at").isNotNull())
    prices = _select_prices(products)
    join_fn = (
        DayPartitioner(dated_transactions, day_of(), ["customer_id", "created_at"]).join
        if by_day
        else skew_join
    )
    joined = join_fn(dated_transactions, prices, ["product_id"])
    if as_of:
        joined = joined.filter(col("known_from") <= day_of())
    return conform(
        joined.withColumn("total_amount", col("price") * col("quantity")), FACT_SCHEMA
    )


def compute_fact_measures(fact: DataFrame) -> DataFrame:
    """Compute the additive measures that marts are built from, with one row per stored fact row.

    When summed, ``fact_rows`` counts rows, ``priced_rows`` counts rows with an amount, and ``units`` and ``amount``
    give the totals. Amounts are cast back to exact cents before aggregation.
    """
    return fact.select(
        "store_id",
        "customer_id",
        "product_id",
        day_of().alias("date"),
        lit(1).alias("fact_rows"),
        col("total_amount").isNotNull().cast("int").alias("priced_rows"),
        col("quantity").alias("units"),
        col("total_amount").cast(AMOUNT).alias("amount"),
    )


def compute_staged_measures(
    transactions: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Compute the same measures as ``compute_fact_measures`` directly from staging, with one row per transaction.

    Products are pre-aggregated, so the join fan-out is counted without generating the extra rows.
    With ``how="left"``, transactions with no matching product are kept with a null ``fact_rows``.
    """
    product_totals = products.groupBy("product_id").agg(
        count("*").alias("fact_rows"),
        count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
    )
    quantity = col("quantity")
    return skew_join(
        transactions.filter(col("created_at").isNotNull()),
        product_totals,
        ["product_id"],
        how,
    ).select(
        "store_id",
        "customer_id",
        "product_id",
        day_of().alias("date"),
        "fact_rows",
        when(quantity.isNotNull(), col("prices")).otherwise(0).alias("priced_rows"),
        (quantity * col("fact_rows")).alias("units"),
        (quantity * col("price_sum")).alias("amount"),
    )
