"""Reports on returns (transactions with a negative quantity): purchase matching and cashier return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import max_before, sum_before, add_running_aggregates
from tillhouse.plans.sales import deduplicate_transactions
from tillhouse.session import materialize


def match_returns_to_purchases(transactions: DataFrame) -> DataFrame:
    """Match each return to the oldest purchase with unreturned units (FIFO) and count the units covered by purchases.

    Uncovered units are not carried forward to later purchases. Only customer-product histories that contain a return
    are sorted. Purchases sort before returns with the same timestamp.
    """
    history_keys = ["customer_id", "product_id"]
    quantity = col("quantity")
    order_by = ["created_at", quantity < 0, "transaction_id"]
    keys_with_returns = (
        transactions.filter(quantity < 0).select(*history_keys).distinct()
    )
    histories = skew_join(
        transactions.filter(quantity != 0), keys_with_returns, history_keys, "left_semi"
    )
    running_sums = {
        "net": sum_before(quantity),
        "bought": sum_before(greatest(quantity, lit(0))),
    }
    balances = add_running_aggregates(
        deduplicate_transactions(histories, [*history_keys, "quantity"]),
        history_keys,
        order_by,
        **running_sums,
    )
    # The largest deficit in the running net balance equals the number of uncovered units returned so far.
    balances = add_running_aggregates(
        balances, history_keys, order_by, uncovered=max_before(-col("net") - quantity)
    )
    returnable_units = col("net") + greatest("uncovered", lit(0))
    balances = balances.withColumn("history", struct(*history_keys))

    purchases = balances.filter(quantity > 0).selectExpr(
        "history",
        "bought AS first_unit",
        "transaction_id AS purchase_id",
        "created_at AS bought_at",
    )
    returns = balances.filter(quantity < 0).withColumn(
        "oldest_held_unit", when(returnable_units > 0, col("bought") - returnable_units)
    )
    return as_of_join(
        returns, purchases, "history", "oldest_held_unit", "first_unit", how="left"
    ).select(
        "transaction_id",
        *history_keys,
        col("created_at").alias("returned_at"),
        (-quantity).alias("units"),
        "purchase_id",
        "bought_at",
        least(returnable_units, -quantity).alias("covered_units"),
        (returnable_units + quantity >= 0).alias("is_covered"),
    )


def compute_return_rates(transactions: DataFrame) -> DataFrame:
    """Compute each cashier's monthly return rate and its z-score against the chain-wide rate."""
    deduplicated = deduplicate_transactions(transactions, ["employee_id", "quantity"])
    grouped = deduplicated.groupBy("employee_id", month_start().alias("month_start"))
    counts = grouped.agg(
        count("*").alias("transaction_count"),
        count_if(col("quantity") < 0).alias("returns"),
    )
    counts = materialize(counts, "cashier-months")
    chain_rates = counts.groupBy("month_start").agg(
        (F.sum("returns") / F.sum("transaction_count")).alias("chain_rate")
    )
    expected_returns = col("transaction_count") * col("chain_rate")
    return skew_join(counts, chain_rates, ["month_start"]).withColumns(
        {
            "return_rate": col("returns") / col("transaction_count"),
            "z_score": try_divide(
                col("returns") - expected_returns,
                sqrt(expected_returns * (1 - col("chain_rate"))),
            ),
        }
    )
