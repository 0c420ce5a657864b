"""Tables with one row per customer, updated incrementally from batches without rescanning history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tillhouse.functions.dates import week_start
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.layout import DayPartitioner
from tillhouse.operators.picking import get_max_per_key
from tillhouse.operators.running import sum_before, add_running_aggregates
from tillhouse.plans.sales import get_current_products, filter_not_null, add_amount
from tillhouse.schemas import (
    AMOUNT,
    BOOLEAN,
    TIMESTAMP_NTZ,
    DOUBLE,
    STRING,
    LONG,
    columns,
)
from tillhouse.session import materialize, create_scratch_folder
from tillhouse.sources.keyed import GREATEST, LEAST, SUM, KeyedTable
from tillhouse.sources.tables import DayPartitionedTable, Table
from tillhouse.warehouse import Warehouse

Batch = tuple[str, DataFrame]

CURRENT_CUSTOMERS_SCHEMA = columns(
    customer_id=STRING,
    customer_name=STRING,
    email=STRING,
    first_created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)
CUSTOMER_TOTALS_SCHEMA = columns(
    customer_id=STRING,
    sale_count=LONG,
    units=LONG,
    revenue=AMOUNT,
    avg_amount=DOUBLE,
    first_sale_at=TIMESTAMP_NTZ,
    last_sale_at=TIMESTAMP_NTZ,
)
CUSTOMER_KEYS_SCHEMA = columns(
    customer_key=LONG,
    customer_id=STRING,
    first_seen_at=TIMESTAMP_NTZ,
    is_inferred=BOOLEAN,
)


def get_current_customers_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        Table(warehouse.root / "dim_customers_current", CURRENT_CUSTOMERS_SCHEMA),
        ["customer_id"],
    )


def get_customer_totals_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        Table(warehouse.root / "customer_totals", CUSTOMER_TOTALS_SCHEMA),
        ["customer_id"],
    )


def split_into_weekly_batches(
    df: DataFrame, timestamp_col: str, grouped: bool = False
) -> list[Batch]:
    """Split ``df`` into one named batch per week of ``timestamp_col``, plus one for null timestamps.

    The rows are first written to a scratch table partitioned by week, so the input is read once, not once per batch.
    Set ``grouped`` if the input is already clustered by week.
    """
    with_week = df.withColumn("week", week_start(timestamp_col))
    weekly_table = DayPartitionedTable(
        create_scratch_folder(df.sparkSession, "weeks"),
        with_week.schema,
        partition="week",
    )
    weekly_table.append(with_week, grouped)
    return [
        (f"week-{week or 'unknown'}", weekly_table.read([week]).drop("week"))
        for week in weekly_table.stored_days()
    ]


def batch_sales_by_week(transactions: DataFrame, products: DataFrame) -> list[Batch]:
    """Return the sales that have a customer ID, batched by arrival week."""
    required_cols = ["customer_id", "product_id", "quantity", "created_at"]
    valid_df = filter_not_null(transactions, *required_cols).select(
        "transaction_id", *required_cols, "arrived_at"
    )
    catalogue = materialize(
        get_current_products(products, through="price").drop("created_at"), "catalogue"
    )
    sales = DayPartitioner(
        valid_df, week_start("arrived_at"), ["transaction_id"]
    ).distinct(add_amount(valid_df, catalogue))
    sales = sales.select(
        "customer_id", "quantity", "amount", "created_at", "arrived_at"
    )
    return split_into_weekly_batches(sales, "arrived_at", grouped=True)


def upsert_customers(batches: Iterable[Batch], warehouse: Warehouse) -> DataFrame:
    """Upsert batches of staged customers, in any order, into the current customer dimension and return it."""
    table = get_current_customers_table(warehouse)
    for batch_name, customers in batches:
        table.merge(batch_name, customers, _merge_latest_customers)
    return table.read()


def _merge_latest_customers(stored: DataFrame, customers: DataFrame) -> DataFrame:
    updates = customers.withColumnsRenamed(
        {"name": "customer_name", "created_at": "updated_at"}
    )
    return get_max_per_key(
        stored.unionByName(updates.withColumn("first_created_at", col("updated_at"))),
        ["customer_id"],
        ["updated_at", "customer_name", "email"],
        first_created_at=F.min("first_created_at"),
    )


def merge_customer_totals(batches: Iterable[Batch], warehouse: Warehouse) -> DataFrame:
    """Update and return each customer's lifetime totals, skipping sales batches that were already applied."""
    table = get_customer_totals_table(warehouse)
    aggregations = {
        "sale_count": SUM,
        "units": SUM,
        "revenue": SUM,
        "first_sale_at": LEAST,
        "last_sale_at": GREATEST,
    }
    for batch_name, sales in batches:
        table.accumulate(
            batch_name,
            _sales_to_totals(sales),
            aggregations,
            avg_amount=safe_divide(col("revenue"), col("sale_count")),
        )
    return table.read().withColumn("revenue", col("revenue").cast("double"))


def _sales_to_totals(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "customer_id",
        "1L AS sale_count",
        "quantity AS units",
        "amount AS revenue",
        "created_at AS first_sale_at",
        "created_at AS last_sale_at",
    )


def assign_customer_keys(
    df: DataFrame, warehouse: Warehouse, inferred: bool = False
) -> DataFrame:
    """Assign sequential surrogate keys to new customers in ``df``, in first-seen order, and return all keys.

    Keys never change, so marts and extracts can join on them instead of on a UUID. ``inferred`` flags IDs that
    are taken from transactions before the customer record has been staged.
    """
    key_table = Table(warehouse.root / "customer_keys", CUSTOMER_KEYS_SCHEMA)
    first_seen = (
        filter_not_null(df, "customer_id")
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("first_seen_at"))
    )
    new_customers = first_seen.join(key_table.read(), "customer_id", "left_anti")
    ranked = add_running_aggregates(
        new_customers, [], ["first_seen_at", "customer_id"], ahead=sum_before(lit(1))
    )
    max_key = key_table.read().agg(zeroifnull(F.max("customer_key"))).first()[0]
    key_table.append(
        ranked.withColumns(
            {"customer_key": col("ahead") + max_key + 1, "is_inferred": lit(inferred)}
        )
    )
    return key_table.read()
