"""Store metrics computed from the transaction stream: daily sales, daily top product and traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import ONE_DAY, interval_literal
from tillhouse.functions.numbers import safe_divide
from tillhouse.plans.marts import store_leaders
from tillhouse.plans.sales import filter_not_null, filter_known_products, add_amount
from tillhouse.schemas import AMOUNT, DATE, TIMESTAMP_NTZ, DOUBLE, STRING, LONG, columns
from tillhouse.session import cached, run_in_parallel, materialized
from tillhouse.sources.inputs import DELIVERED_TRANSACTIONS_SCHEMA
from tillhouse.sources.keyed import SUM, KeyedTable, overwritten
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.streaming.sinks import (
    IncrementalSummaryTable,
    build_foreach_batch_writer,
)
from tillhouse.warehouse import Warehouse

_STORE_DAY_SCHEMA = columns(store_id=STRING, date=DATE)


def _aggregate_by_product(transactions: DataFrame) -> DataFrame:
    """Aggregate before joining: Spark detects skew by compressed size, and identical narrow rows compress to almost nothing."""
    grouped = transactions.groupBy(*_STORE_DAY_SCHEMA.names, "product_id")
    return grouped.agg(
        F.sum("quantity").alias("quantity"), count("*").alias("sale_count")
    )


class StoreSales(IncrementalSummaryTable):
    """Revenue, sale count and average amount per store and day, using prices from ``get_current_products``."""

    def __init__(self, warehouse: Warehouse, catalogue: DataFrame) -> None:
        schema = columns(
            _STORE_DAY_SCHEMA, revenue=AMOUNT, sale_count=LONG, avg_amount=DOUBLE
        )
        table = DayPartitionedTable(
            warehouse.root / "live_store_sales", schema, "date", small_days=True
        )
        super().__init__(warehouse, KeyedTable(table, _STORE_DAY_SCHEMA.names))
        self.catalogue = catalogue

    def follow(self, transactions: DataFrame) -> DataStreamWriter:
        return self.writer(
            transactions, required=["product_id", "quantity"], optional=["store_id"]
        )

    def parts(self, new_transactions: DataFrame) -> DataFrame:
        priced_df = add_amount(_aggregate_by_product(new_transactions), self.catalogue)
        return priced_df.selectExpr(
            "store_id", "date", "amount AS revenue", "sale_count"
        )

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            super()
            .combine(existing_df, updates_df)
            .withColumn("avg_amount", safe_divide(col("revenue"), col("sale_count")))
        )


class TopProducts(IncrementalSummaryTable):
    """Top product per store and day, in ``leaders``. Tracks units for all products because returns can change the ranking."""

    def __init__(self, warehouse: Warehouse, products: DataFrame) -> None:
        key_schema = columns(_STORE_DAY_SCHEMA, product_id=STRING)
        units_table = DayPartitionedTable(
            warehouse.root / "live_product_units",
            columns(key_schema, units=LONG),
            "date",
        )
        super().__init__(warehouse, KeyedTable(units_table, key_schema.names))
        schema = columns(key_schema, total_terjual=LONG)
        top_products_table = DayPartitionedTable(
            warehouse.root / "live_top_products", schema, "date", small_days=True
        )
        self.leaders = KeyedTable(top_products_table, _STORE_DAY_SCHEMA.names)
        self.products = products

    def follow(self, transactions: DataFrame) -> DataStreamWriter:
        return self.writer(
            transactions, required=["product_id", "quantity"], optional=["store_id"]
        )

    def parts(self, new_transactions: DataFrame) -> DataFrame:
        return filter_known_products(
            _aggregate_by_product(new_transactions), self.products
        ).selectExpr(*self.table.keys, "quantity AS units")

    def merge(self, batch_name: str, updates_df: DataFrame, days: list[date]) -> None:
        """Update unit totals and re-rank only the (store, date) pairs in the batch."""
        with cached(updates_df), materialized(
            updates_df.select(*self.leaders.keys).distinct(), "store-days"
        ) as store_days:
            self.table.accumulate(batch_name, updates_df, {"units": SUM}, days)
            with materialized(
                store_leaders(self.table.read(days, among=store_days)), "leaders"
            ) as top_products:
                self.leaders.merge(batch_name, top_products, overwritten, days=days)


class StoreTraffic(IncrementalSummaryTable):
    """Transaction count and units per store in three-hour windows that slide every hour.

    Lateness is determined by each row's ``arrived_at`` rather than a watermark, so it does not depend on
    processing order. Rows that are more than a day late are written to ``too_late``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = columns(
            store_id=STRING,
            window_start=TIMESTAMP_NTZ,
            window_end=TIMESTAMP_NTZ,
            transaction_count=LONG,
            units=LONG,
        )
        table = DayPartitionedTable(
            warehouse.root / "live_store_traffic",
            schema,
            "date",
            "window_start",
            small_days=True,
        )
        super().__init__(
            warehouse, KeyedTable(table, ["store_id", "window_start", "window_end"])
        )
        self.too_late = DayPartitionedTable(
            warehouse.root / "too_late_transactions", DELIVERED_TRANSACTIONS_SCHEMA
        )

    def follow(self, transactions: DataFrame) -> DataStreamWriter:
        is_too_late = col("arrived_at") > col("created_at") + interval_literal(hours=24)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            on_time_df = batch_df.filter(~is_too_late).select(
                "transaction_id", "created_at", "store_id", "quantity"
            )
            write_tasks = [
                lambda: self.add(on_time_df, batch_id),
                lambda: self.too_late.append_new_by_day(
                    batch_df.filter(is_too_late).distinct(), ["transaction_id"]
                ),
            ]
            run_in_parallel(self.warehouse.spark, write_tasks)

        return build_foreach_batch_writer(
            filter_not_null(transactions, "created_at"),
            self.warehouse,
            self.table.folder.name,
            write_batch,
        )

    def touched_days(self, days: list[date]) -> list[date]:
        """Include each previous day, since a sale shortly after midnight also falls in windows that started the day before."""
        return sorted({*days, *(day - ONE_DAY for day in days)})

    def parts(self, new_transactions: DataFrame) -> DataFrame:
        windowed_df = new_transactions.select(
            "store_id", "quantity", window("created_at", "3 hours", "1 hour")
        )
        return windowed_df.selectExpr(
            "store_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "1L AS transaction_count",
            "zeroifnull(quantity) AS units",
        )
