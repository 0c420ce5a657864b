"""Monitor the transaction feed for late, low-volume or incomplete data from each store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import day_of, interval_literal, hour_start
from tillhouse.operators.days import get_distinct_days
from tillhouse.schemas import TIMESTAMP_NTZ, STRING, LONG, columns
from tillhouse.sources.keyed import KeyedTable, merge_by_sum
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.streaming.sinks import format_batch_name, build_foreach_batch_writer
from tillhouse.warehouse import Warehouse


def get_feed_health_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of row counts per store and arrival hour: total, over a day late, and too incomplete to price."""
    schema = columns(
        store_id=STRING,
        hour_start=TIMESTAMP_NTZ,
        row_count=LONG,
        stale_rows=LONG,
        incomplete_rows=LONG,
    )
    table = DayPartitionedTable(
        warehouse.root / "feed_health", schema, "date", "hour_start", small_days=True
    )
    return KeyedTable(table, ["store_id", "hour_start"])


def watch_feed(transactions: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count each delivered row exactly once under its arrival hour in ``feed_health``, however late its file arrives."""
    table = get_feed_health_table(warehouse)
    metrics_df = transactions.select(
        "store_id",
        hour_start("arrived_at").alias("hour_start"),
        lit(1).alias("row_count"),
        when(col("arrived_at") > col("created_at") + interval_literal(hours=24), 1)
        .otherwise(0)
        .alias("stale_rows"),
        (isnull("created_at") | isnull("product_id") | isnull("quantity"))
        .cast("int")
        .alias("incomplete_rows"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            format_batch_name(batch_id),
            batch_df,
            merge_by_sum(*table.keys),
            days=get_distinct_days(batch_df, day_of("hour_start")),
        )

    return build_foreach_batch_writer(metrics_df, warehouse, "watch_feed", write_batch)
