"""Streaming ingestion of transactions (into staging and the fact table), landed records and product offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, regexp_replace
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import day_of
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.jobs.landing_loads import write_parsed_records
from tillhouse.operators.picking import get_max_per_key
from tillhouse.plans.fact import FACT_SCHEMA, build_fact
from tillhouse.plans.records import parse_records
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import (
    PRICE,
    PRODUCTS,
    STRING,
    TRANSACTIONS,
    LONG,
    columns,
    conform,
)
from tillhouse.session import IterativeMaterializer, run_in_parallel
from tillhouse.sources.keyed import KeyedTable, overwritten, merge_by_sum
from tillhouse.sources.rewrites import append_once
from tillhouse.sources.tables import DayPartitionedTable, Table
from tillhouse.streaming.sinks import (
    format_batch_name,
    build_checkpointed_writer,
    build_foreach_batch_writer,
)
from tillhouse.warehouse import Warehouse

_FOLDER_COUNTS_SCHEMA = columns(
    folder=STRING,
    good_records=LONG,
    bad_records=LONG,
    misfiled_records=LONG,
    units=LONG,
)


def get_undated_transactions_table(warehouse: Warehouse) -> Table:
    """Return the table of streamed transactions with a null ``created_at``."""
    return Table(warehouse.root / "undated_transactions", TRANSACTIONS.schema)


def stage_transactions(
    transactions: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each transaction to its staging partition exactly once, however late it or its duplicates arrive."""
    staging_table = warehouse.staging(TRANSACTIONS)
    undated_table = get_undated_transactions_table(warehouse)
    key_cols = [TRANSACTIONS.key]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_tasks = [
            lambda: staging_table.append_distinct(
                filter_not_null(batch_df, "created_at"), key_cols
            ),
            lambda: undated_table.append_new(
                batch_df.filter("created_at IS NULL").distinct(), key_cols
            ),
        ]
        run_in_parallel(warehouse.spark, write_tasks)

    return build_checkpointed_writer(
        conform(transactions, TRANSACTIONS.schema), warehouse, "stage_transactions"
    ).foreachBatch(write_batch)


def get_streaming_fact_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the streaming fact table. Unlike file sink output, its partitions can be rewritten for data erasure."""
    return DayPartitionedTable(
        warehouse.root / "fact_transactions_streamed", FACT_SCHEMA
    )


def append_fact(
    transactions: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Price streamed transactions against the staged products and append them, using the same plan as the daily fact load."""
    fact_table = get_streaming_fact_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            fact_table, format_batch_name(batch_id), build_fact(batch_df, products)
        )

    return build_checkpointed_writer(
        transactions, warehouse, "append_fact"
    ).foreachBatch(write_batch)


def get_folder_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of valid, invalid and misfiled record counts and total units per daily landing folder."""
    return KeyedTable(
        Table(warehouse.root / "landing_folder_counts", _FOLDER_COUNTS_SCHEMA),
        ["folder"],
    )


def load_landed_transactions(
    records: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Route landed transaction records to staging or quarantine as they arrive, and update the folder counts table."""
    counts_table = get_folder_counts_table(warehouse)

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        write_tasks = [
            lambda: write_parsed_records(parsed_df, warehouse, TRANSACTIONS),
            lambda: counts_table.merge(
                format_batch_name(batch_id),
                _count_by_folder(parsed_df),
                merge_by_sum("folder"),
            ),
        ]
        run_in_parallel(warehouse.spark, write_tasks)

    return build_foreach_batch_writer(
        parse_records(records, TRANSACTIONS),
        warehouse,
        "load_landed_transactions",
        write_batch,
    )


def _count_by_folder(parsed_df: DataFrame) -> DataFrame:
    folder = regexp_replace("file_path", r"/[^/]*\z", "")
    is_misfiled = ~folder.endswith(
        concat(lit("created_date="), day_of().cast("string"))
    )
    return parsed_df.groupBy(folder.alias("folder")).agg(
        count_if(col("problem").isNull()).alias("good_records"),
        count("problem").alias("bad_records"),
        count_if(is_misfiled).alias("misfiled_records"),
        sum_or_zero("quantity").alias("units"),
    )


def get_current_offers_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each product's latest offer, with the count and minimum price across all its offers."""
    schema = columns(
        PRODUCTS.schema, offer_id=LONG, offer_count=LONG, lowest_price=PRICE
    )
    return KeyedTable(Table(warehouse.root / "current_offers", schema), ["product_id"])


def track_offers(offers: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert offers into the ``current_offers`` table. Offers may arrive out of order.

    The state store holds one row per product, and each batch emits only the products that changed.
    """
    table = get_current_offers_table(warehouse)
    materializer = IterativeMaterializer("changed-offers")
    latest_offers = get_max_per_key(
        offers,
        ["product_id"],
        ["offer_id", *PRODUCTS.schema.names[1:]],
        offer_count=count("*"),
        lowest_price=F.min("price"),
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Even a batch already merged before a restart must be fully evaluated, exactly once, to commit its state.
        table.merge(
            format_batch_name(batch_id), materializer.store(updates_df), overwritten
        )

    return (
        build_checkpointed_writer(latest_offers, warehouse, "track_offers")
        .outputMode("update")
        .foreachBatch(write_batch)
    )
