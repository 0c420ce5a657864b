"""Approximate sale amount percentiles and most frequently sold products (heavy hitters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, percentile_approx

from tillhouse.functions.dates import day_of, month_start, week_start
from tillhouse.operators.picking import get_top_n_per_key
from tillhouse.plans.sales import deduplicate_transactions, filter_not_null, build_sales

_PERCENTILES = (50, 90, 99)
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# A product outside a day's top 400 has under 0.25% of that day's rows, so it is undercounted by less than 0.25% of
# the week's rows. A 0.75% reporting threshold therefore includes every product whose true share is at least 1%.
_PRODUCTS_PER_DAY = 400
_MIN_REPORTED_SHARE = 0.0075


def estimate_amount_percentiles(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per store and month; each is an observed value."""
    grouped = build_sales(transactions, products, "store_id").groupBy(
        "store_id", month_start().alias("month_start")
    )
    percentiles = percentile_approx(
        col("amount").cast("double"), [p / 100 for p in _PERCENTILES], _RANK_ACCURACY
    )
    return grouped.agg(
        count("*").alias("sale_count"),
        *(percentiles[i].alias(f"p{p}") for i, p in enumerate(_PERCENTILES)),
    )


def summarize_daily_best_sellers(transactions: DataFrame) -> DataFrame:
    """Return transaction counts for each day's top 400 products, plus a daily total row with a null ``product_id``."""
    deduplicated = deduplicate_transactions(transactions, ["product_id"]).withColumn(
        "date", day_of()
    )
    counts = deduplicated.groupingSets(
        [["date", "product_id"], ["date"]], "date", "product_id"
    ).count()
    total_first_order = [desc("count"), asc_nulls_first("product_id")]
    return get_top_n_per_key(
        counts, ["date"], total_first_order, _PRODUCTS_PER_DAY + 1
    ).drop("place")


def estimate_weekly_best_sellers(summaries: DataFrame) -> DataFrame:
    """Find products with about 1% or more of a week's transactions, using only ``summarize_daily_best_sellers`` output."""
    grouped = summaries.groupBy(week_start("date").alias("week_start"), "product_id")
    estimates = grouped.agg(F.sum("count").alias("count_estimate"))
    week_total = F.max("count_estimate").over(Window.partitionBy("week_start"))
    product_estimates = filter_not_null(
        estimates.withColumn("week_transactions", week_total), "product_id"
    )
    return product_estimates.filter(
        col("count_estimate") >= _MIN_REPORTED_SHARE * col("week_transactions")
    )
