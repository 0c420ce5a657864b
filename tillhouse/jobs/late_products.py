"""A fact table that handles late-arriving products without dropping sales.

The daily fact load drops transactions whose product is unknown on the transaction date and never retries them. Here
they are held in a pending table, then loaded into their original date partition once the product is staged.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillhouse.functions.dates import created_on, day_of
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.joins import skew_join
from tillhouse.plans.fact import FACT_SCHEMA
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import DATE, PRODUCTS, TRANSACTIONS, columns
from tillhouse.session import materialize
from tillhouse.sources.inputs import Source
from tillhouse.sources.rewrites import recover_pending_rewrite, rewrite_table
from tillhouse.sources.tables import DayPartitionedTable, Table
from tillhouse.warehouse import Warehouse


class LateProductFact:
    """Maintains ``fact``: the standard fact columns plus ``added_on``, the first day the row had a matching product."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.fact = DayPartitionedTable(
            warehouse.root / "fact_transactions_recovered",
            columns(FACT_SCHEMA, added_on=DATE),
        )
        self.waiting = Table(
            warehouse.root / "transactions_without_product", TRANSACTIONS.schema
        )

    def process(self, staging: Source, days: Collection[date]) -> None:
        """Process ``days`` as if each were a daily run, reading staged transactions for those days only.

        Each transaction is joined to the versions of its product staged on or before ``added_on``. The fact table is
        written before the pending table and skips transactions it already has, so it is safe to rerun an interrupted
        or completed call.
        """
        if not days:
            return
        recover_pending_rewrite(self.waiting)
        prices = staging.read(PRODUCTS).select(
            "product_id", "price", day_of().alias("staged_on")
        )
        prices = prices.filter(col("staged_on") <= lit(max(days)))
        first_staged_dates = prices.groupBy("product_id").agg(
            F.min("staged_on").alias("known_from")
        )
        first_staged_dates = materialize(first_staged_dates, "first-days")

        def join_prices(df: DataFrame) -> DataFrame:
            matched = skew_join(df, first_staged_dates, ["product_id"])
            matched = matched.withColumn("added_on", greatest(day_of(), "known_from"))
            joined = skew_join(
                matched,
                prices,
                ["product_id"],
                condition=col("staged_on") <= col("added_on"),
            )
            return joined.withColumn("total_amount", col("price") * col("quantity"))

        incoming = self._not_in_fact(
            filter_not_null(staging.read(TRANSACTIONS, days), "product_id"), days
        )
        pending = self.waiting.read().filter(~created_on(days))
        unmatched = skew_join(
            incoming.unionByName(pending),
            first_staged_dates,
            ["product_id"],
            "left_anti",
        )
        unmatched = materialize(unmatched, "waiting-transactions")
        retry_candidates = self._not_in_fact(
            pending, get_distinct_days(join_prices(pending), day_of())
        )
        self.fact.load(
            join_prices(incoming.unionByName(retry_candidates.hint("rebalance")))
        )
        rewrite_table(self.waiting, unmatched)

    def _not_in_fact(
        self, transactions: DataFrame, days: Collection[date]
    ) -> DataFrame:
        return transactions.join(
            self.fact.read(days).select("transaction_id"), "transaction_id", "left_anti"
        )
