"""Tables for dashboard filtering and drill-down: denormalized sales and a cube of subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tillhouse.functions.dates import day_of, month_start
from tillhouse.operators.joins import skew_join
from tillhouse.operators.layout import DayPartitioner, get_num_tasks
from tillhouse.plans.sales import (
    get_current_products,
    get_latest_value,
    filter_not_null,
    build_sales,
    add_amount,
)
from tillhouse.schemas import TRANSACTIONS
from tillhouse.session import materialize

# A task holds up to eight groups in memory for each of its sales.
_CUBE_SALES_PER_TASK = 100_000


def denormalize_sales(
    transactions: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    employees: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return every sale with its current store, employee, customer and product names, partitioned by day.

    The largest lookups are joined first, while rows are narrow. Deduplication runs last, in the partitioning shuffle.
    """

    def join_latest_name(
        df: DataFrame, lookup: DataFrame, join_key: str, name_col: str
    ) -> DataFrame:
        return skew_join(
            df, get_latest_value(lookup, join_key, name_col), [join_key], "left"
        )

    sales = filter_not_null(
        transactions, "created_at", "product_id", "quantity"
    ).select(*TRANSACTIONS.schema.names)
    catalogue = materialize(
        get_current_products(products, through="category").drop("created_at"),
        "catalogue",
    )
    enriched = join_latest_name(
        sales,
        customers.withColumnRenamed("name", "customer_name"),
        "customer_id",
        "customer_name",
    )
    enriched = join_latest_name(
        add_amount(enriched, catalogue), employees, "employee_id", "employee_name"
    )
    enriched = join_latest_name(enriched, stores, "store_id", "store_name")
    enriched = DayPartitioner(sales, day_of(), [TRANSACTIONS.key]).distinct(enriched)
    return enriched.select(
        "transaction_id",
        day_of().alias("date"),
        "store_id",
        "store_name",
        "employee_id",
        "employee_name",
        "customer_id",
        "customer_name",
        "product_id",
        "product_name",
        "category",
        "payment_method",
        "quantity",
        "price",
        col("amount").cast("double").alias("total_amount"),
    )


def build_sales_cube(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by every subset of month, store and category. ``all_`` flags distinguish subtotals from nulls.

    Sales are pre-aggregated per customer and cube cell, which limits skew from the walk-in account. After
    repartitioning by customer, all eight exact customer counts need no further shuffle, whereas ``cube`` would
    shuffle eight copies of the data.
    """
    flags = {
        "month_start": "all_months",
        "store_id": "all_stores",
        "category": "all_categories",
    }
    sales = build_sales(
        transactions, products, "store_id", "customer_id", through="category"
    )
    measures = sales.withColumns({"month_start": month_start(), "sale_count": lit(1)})
    measures = measures.withColumnsRenamed({"quantity": "units", "amount": "revenue"})
    sum_exprs = [F.sum(name).alias(name) for name in ("sale_count", "units", "revenue")]
    num_partitions = get_num_tasks(
        transactions, transactions.count(), _CUBE_SALES_PER_TASK
    )
    cells = (
        measures.groupBy(*flags, "customer_id")
        .agg(*sum_exprs)
        .repartition(num_partitions, "customer_id")
    )

    grouping_sets = [
        struct(*map(lit, flag_values))
        for flag_values in product([False, True], repeat=len(flags))
    ]
    expanded = cells.select("*", inline(array(*grouping_sets)).alias(*flags.values()))
    expanded = expanded.withColumns(
        {name: when(~col(flag), col(name)) for name, flag in flags.items()}
    )
    grouped = (
        expanded.groupBy(*flags, *flags.values(), "customer_id")
        .agg(*sum_exprs)
        .groupBy(*flags, *flags.values())
    )
    totals = grouped.agg(*sum_exprs, count("customer_id").alias("customer_count"))
    return totals.withColumn("revenue", col("revenue").cast("double"))
