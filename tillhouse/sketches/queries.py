"""Entry points that run each approximate query against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sketches import customers, sales
from tillhouse.sources.inputs import DataFolder
from tillhouse.warehouse import Warehouse


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and chain-wide, by day, week and month, from stored daily sketches."""
    sketches = customers.build_daily_customer_sketches(
        DataFolder(spark, data_dir).transactions
    )
    published = Warehouse.temporary(spark).publish(
        "customer_sketches", sketches, partition="date", small_days=True
    )
    return customers.estimate_customers_per_period(published)


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of stores."""
    return customers.estimate_store_overlap(DataFolder(spark, data_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amount per store and month."""
    data = DataFolder(spark, data_dir)
    return sales.estimate_amount_percentiles(data.transactions, data.products)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's most frequently sold products from stored fixed-size daily summaries."""
    summaries = sales.summarize_daily_best_sellers(
        DataFolder(spark, data_dir).transactions
    )
    published = Warehouse.temporary(spark).publish(
        "daily_best_sellers", summaries, partition="date", small_days=True
    )
    return sales.estimate_weekly_best_sellers(published)
