"""Entry points that run each report against a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.run_log import get_last_logical_date
from tillhouse.reports import (
    customers,
    dashboard,
    growth,
    products,
    returns,
    stores,
    visits,
)
from tillhouse.sources.inputs import DataFolder
from tillhouse.warehouse import Warehouse


def dashboard_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated sales with current store, employee, customer and product attributes, partitioned by date."""
    data = DataFolder(spark, data_dir)
    sales = dashboard.denormalize_sales(
        data.transactions, data.products, data.stores, data.employees, data.customers
    )
    return Warehouse.temporary(spark).publish(
        "dashboard_sales", sales, partition="date", grouped=True
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, store and category, including all subtotals."""
    data = DataFolder(spark, data_dir)
    return dashboard.build_sales_cube(data.transactions, data.products)


def store_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics of the four store marts, computed from deduplicated sales, as one date-partitioned table."""
    data = DataFolder(spark, data_dir)
    summary = stores.build_daily_summary(data.transactions, data.products, data.stores)
    return Warehouse.temporary(spark).publish(
        "store_day_summary", summary, partition="date", small_days=True
    )


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with a moving average, month-to-date total and week-over-week change."""
    data = DataFolder(spark, data_dir)
    return stores.compute_sales_trend(data.transactions, data.products)


def store_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a store's transaction count was unusually high or low for that weekday."""
    return stores.detect_traffic_outliers(DataFolder(spark, data_dir).transactions)


def store_till_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkout load per store, weekday and hour, for shift planning."""
    return stores.compute_checkout_load(DataFolder(spark, data_dir).transactions)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sales by payment method for each store and month."""
    data = DataFolder(spark, data_dir)
    return stores.compute_payment_mix(data.transactions, data.products)


def employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per employee, with their rank in their home store."""
    data = DataFolder(spark, data_dir)
    return stores.compute_employee_sales(
        data.transactions, data.products, data.employees
    )


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's five best-selling products per week, with their rank in the previous week."""
    data = DataFolder(spark, data_dir)
    return products.rank_weekly_top_products(data.transactions, data.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    data = DataFolder(spark, data_dir)
    return products.assign_abc_classes(data.transactions, data.products)


def stock_run_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's remaining stock and stockout time; the source system never deducts sales."""
    data = DataFolder(spark, data_dir)
    return products.compute_remaining_stock(data.transactions, data.products)


def product_reorder_points(
    spark: SparkSession, data_dir: str, logical_date: date | None = None
) -> DataFrame:
    """Compute safety stock and reorder points from the four weeks up to ``logical_date`` (default: last successful ingest)."""
    data = DataFolder(spark, data_dir)
    return products.compute_reorder_points(
        data.transactions,
        data.products,
        logical_date or get_last_logical_date(data.daily_runs),
    )


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original purchase and flag returns not covered by prior purchases."""
    return returns.match_returns_to_purchases(DataFolder(spark, data_dir).transactions)


def cashier_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cashier's monthly return rate with the chain-wide rate, for loss prevention."""
    return returns.compute_return_rates(DataFolder(spark, data_dir).transactions)


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price and product range effects."""
    data = DataFolder(spark, data_dir)
    return growth.build_revenue_bridge(data.transactions, data.products)


def like_for_like_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide weekly growth using only store-days with sales in both weeks."""
    data = DataFolder(spark, data_dir)
    return growth.compute_like_for_like_growth(data.transactions, data.products)


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per week."""
    return growth.customer_lifecycle(DataFolder(spark, data_dir).transactions)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    data = DataFolder(spark, data_dir)
    return customers.compute_rfm_scores(data.transactions, data.products)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort that makes a purchase in each later week."""
    data = DataFolder(spark, data_dir)
    return customers.compute_cohort_retention(data.customers, data.transactions)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least three visits, with confidence and lift."""
    return visits.find_frequent_pairs(DataFolder(spark, data_dir).transactions)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought in the same visit."""
    return visits.find_frequent_product_sets(DataFolder(spark, data_dir).transactions)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return visits.compute_copurchase_rank(DataFolder(spark, data_dir).transactions)
