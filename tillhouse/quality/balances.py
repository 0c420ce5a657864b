"""Reconciliation checks between layers: landing against staging, and staging against the fact table and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import created_on, day_of
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_max_per_key
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.dimensions import DIM_STORES
from tillhouse.plans.fact import compute_staged_measures
from tillhouse.plans.records import filter_valid_records, parse_records
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import AMOUNT, STRING, TRANSACTIONS


def reconcile_landing_with_staging(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Return transactions that are only in landing, only in staging or mismatched, for days present in both.

    Landing holds a few recent days and staging the full history, so the shared days are found first to limit the scan.
    """
    landed = filter_not_null(
        filter_valid_records(parse_records(records, TRANSACTIONS)),
        "transaction_id",
        "created_at",
    )
    shared_days = get_distinct_days(
        staged.filter(created_on(get_distinct_days(landed, day_of()))), day_of()
    )
    columns = TRANSACTIONS.schema.names
    combined = union_with_label(
        {"landed": landed.select(*columns), "staged": staged.select(*columns)},
        label="side",
    )
    # Landing files do not distinguish nulls from empty strings.
    empty_to_null = {
        c.name: nullif(c.name, lit(""))
        for c in TRANSACTIONS.schema[1:]
        if c.dataType == STRING
    }
    by_version = (
        combined.filter(created_on(shared_days))
        .withColumns(empty_to_null)
        .groupBy(*columns)
    )
    counts = by_version.agg(
        *(count_if(col("side") == side).alias(side) for side in ("landed", "staged"))
    )
    finding = (
        when(F.sum("staged") == 0, "not_staged")
        .when(F.sum("landed") == 0, "not_landed")
        .when(F.min("staged") == 0, "differs")
    )
    reconciled = counts.groupBy("transaction_id").agg(
        finding.alias("finding"),
        F.sum("landed").alias("landed_rows"),
        F.sum("staged").alias("staged_rows"),
    )
    return filter_not_null(reconciled, "finding")


def compute_daily_fact_totals(fact: DataFrame) -> DataFrame:
    """Compute daily control totals for a stored fact table: row count, distinct transactions and amount."""
    return fact.groupBy(day_of().alias("date")).agg(
        count("*").alias("fact_rows"),
        count_distinct("transaction_id").alias("transaction_count"),
        F.sum(col("total_amount").cast(AMOUNT)).cast("double").alias("total_amount"),
    )


def compute_daily_balance(
    transactions: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Reconcile daily totals: staged rows dropped or fanned out by the product join, then fanned out by store names."""
    measures = compute_staged_measures(transactions, products, how="left")
    store_days = measures.groupBy("store_id", "date").agg(
        count("*").alias("staged"),
        count("fact_rows").alias("matched"),
        sum_or_zero("fact_rows").alias("rows"),
        sum_or_zero("amount").alias("amount"),
    )
    name_counts = (
        DIM_STORES.build(stores).groupBy("store_id").agg(count("*").alias("names"))
    )
    store_fanout = coalesce("names", lit(1))
    by_date = skew_join(store_days, name_counts, ["store_id"], "left").groupBy("date")
    return by_date.agg(
        F.sum("staged").alias("staged_rows"),
        (F.sum("staged") - F.sum("matched")).alias("dropped_rows"),
        (F.sum("rows") - F.sum("matched")).alias("extra_rows"),
        F.sum("rows").alias("fact_rows"),
        F.sum(col("rows") * store_fanout).alias("mart_rows"),
        F.sum("amount").cast("double").alias("fact_amount"),
        F.sum(col("amount") * store_fanout).cast("double").alias("mart_amount"),
    )


def compute_product_fanout(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the published amount with the deduplicated amount for each product with multiple staged rows.

    Both sides are aggregated per product and the sums multiplied, which avoids materializing the join fan-out.
    """
    by_price = products.groupBy("product_id", "price").agg(
        F.max("created_at").alias("at"), count("*").alias("rows")
    )
    duplicate_products = get_max_per_key(
        by_price,
        ["product_id"],
        ["at", "price"],
        product_rows=F.sum("rows"),
        price_count=count("price"),
        price_sum=F.sum(col("price") * col("rows")),
    ).filter("product_rows > 1")
    row_counts = (
        filter_not_null(transactions, "created_at")
        .groupBy("transaction_id", "product_id", "quantity")
        .count()
    )
    quantity = col("quantity").cast("decimal(20,0)")
    product_sales = row_counts.groupBy("product_id").agg(
        F.sum("count").alias("staged_rows"),
        F.sum(quantity * col("count")).alias("staged_units"),
        F.sum(quantity).alias("units"),
    )
    published_amount = zeroifnull(col("price_sum") * col("staged_units"))
    deduplicated_amount = zeroifnull(col("price") * col("units"))
    return duplicate_products.join(product_sales, "product_id").select(
        "product_id",
        "product_rows",
        "price_count",
        (col("product_rows") * col("staged_rows")).alias("fact_rows"),
        published_amount.cast("double").alias("published_amount"),
        deduplicated_amount.cast("double").alias("single_amount"),
        (published_amount - deduplicated_amount).cast("double").alias("excess_amount"),
    )
