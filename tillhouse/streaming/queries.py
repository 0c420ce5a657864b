"""Entry points that run each streaming job against a data directory.

Input rows are replayed in arrival order. The job stops after every delivery and resumes from its
checkpoint, and each function returns the final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tillhouse.functions.dates import day_of
from tillhouse.plans.fact import FACT_SCHEMA
from tillhouse.plans.sales import get_current_products
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.inputs import DataFolder
from tillhouse.streaming import ingest, monitor
from tillhouse.streaming.customers import Sessions, SignupPurchases
from tillhouse.streaming.feeds import ReplayFeed, replay
from tillhouse.streaming.stores import StoreSales, StoreTraffic, TopProducts
from tillhouse.warehouse import Warehouse


def _open(
    spark: SparkSession, data_dir: str
) -> tuple[DataFolder, Warehouse, ReplayFeed]:
    source = DataFolder(spark, data_dir)
    return (
        source,
        Warehouse.temporary(spark),
        ReplayFeed.in_order_of(source.transactions, unix_date(day_of("arrived_at"))),
    )


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions, deduplicated and partitioned by day."""
    _, warehouse, transaction_feed = _open(spark, data_dir)
    replay(
        lambda: ingest.stage_transactions(transaction_feed.stream, warehouse),
        transaction_feed,
    )
    return warehouse.staging(TRANSACTIONS).content()


def stream_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction fact table, built incrementally as transactions arrive."""
    source, warehouse, transaction_feed = _open(spark, data_dir)
    replay(
        lambda: ingest.append_fact(transaction_feed.stream, source.products, warehouse),
        transaction_feed,
    )
    return ingest.get_streaming_fact_table(warehouse).read().select(*FACT_SCHEMA.names)


def stream_store_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sale count and average amount per store and day, updated with every batch."""
    source, warehouse, transaction_feed = _open(spark, data_dir)
    sales = StoreSales(
        warehouse,
        warehouse.publish(
            "current_prices", get_current_products(source.products, through="price")
        ),
    )
    replay(lambda: sales.follow(transaction_feed.stream), transaction_feed)
    return sales.table.read().withColumn("revenue", col("revenue").cast("double"))


def stream_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product per store and day, updated with every batch."""
    source, warehouse, transaction_feed = _open(spark, data_dir)
    top_products = TopProducts(warehouse, source.products)
    replay(lambda: top_products.follow(transaction_feed.stream), transaction_feed)
    return top_products.leaders.read()


def stream_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store traffic in sliding three-hour windows, excluding transactions that arrived over a day late."""
    _, warehouse, transaction_feed = _open(spark, data_dir)
    traffic = StoreTraffic(warehouse)
    replay(lambda: traffic.follow(transaction_feed.stream), transaction_feed)
    return traffic.table.read().drop("date")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, stale and incomplete row counts per store and arrival hour."""
    _, warehouse, transaction_feed = _open(spark, data_dir)
    replay(
        lambda: monitor.watch_feed(transaction_feed.stream, warehouse), transaction_feed
    )
    return monitor.get_feed_health_table(warehouse).read().drop("date")


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopping sessions per customer and store."""
    _, warehouse, transaction_feed = _open(spark, data_dir)
    sessions = Sessions(warehouse)
    replay(lambda: sessions.follow(transaction_feed.stream), transaction_feed)
    return sessions.table.read().drop("date")


def stream_signup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the customer and transaction streams and return purchases made within a day of a signup or account edit."""
    source, warehouse, transaction_feed = _open(spark, data_dir)
    customer_feed = ReplayFeed.in_order_of(source.customers, unix_date(day_of()))
    signup_purchases = SignupPurchases(warehouse)
    replay(
        lambda: signup_purchases.follow(customer_feed.stream, transaction_feed.stream),
        customer_feed,
        transaction_feed,
    )
    return signup_purchases.matches.read().drop("date")


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, invalid and misfiled record counts per daily folder, computed during the load."""
    warehouse = Warehouse.temporary(spark)
    record_feed = ReplayFeed.in_order_of(
        DataFolder(spark, data_dir).landing_records, col("record_id")
    )
    replay(
        lambda: ingest.load_landed_transactions(record_feed.stream, warehouse),
        record_feed,
    )
    return ingest.get_folder_counts_table(warehouse).read()


def stream_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current offer for each product. Offers are replayed by date, so their IDs arrive out of order."""
    warehouse = Warehouse.temporary(spark)
    offer_feed = ReplayFeed.in_order_of(
        DataFolder(spark, data_dir).offers, unix_date(day_of())
    )
    replay(lambda: ingest.track_offers(offer_feed.stream, warehouse), offer_feed)
    return ingest.get_current_offers_table(warehouse).read()
