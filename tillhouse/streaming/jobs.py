"""Registry of jobs that consume the transaction stream. Each uses the products staged at the time it starts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.sales import get_current_products
from tillhouse.schemas import PRODUCTS
from tillhouse.session import materialize
from tillhouse.streaming.customers import Sessions
from tillhouse.streaming.ingest import append_fact, stage_transactions
from tillhouse.streaming.monitor import watch_feed
from tillhouse.streaming.stores import StoreSales, StoreTraffic, TopProducts
from tillhouse.warehouse import Warehouse


def _snapshot_products(warehouse: Warehouse) -> DataFrame:
    """Snapshot the staged products so that ingestion can replace their files while the stream runs."""
    return materialize(warehouse.read(PRODUCTS), "products")


def _snapshot_catalogue(warehouse: Warehouse) -> DataFrame:
    return materialize(
        get_current_products(warehouse.read(PRODUCTS), through="price"), "catalogue"
    )


TRANSACTION_JOBS: dict[str, Callable[[DataFrame, Warehouse], DataStreamWriter]] = {
    "staging": stage_transactions,
    "fact": lambda stream, warehouse: append_fact(
        stream, _snapshot_products(warehouse), warehouse
    ),
    "store-sales": lambda stream, warehouse: StoreSales(
        warehouse, _snapshot_catalogue(warehouse)
    ).follow(stream),
    "top-products": lambda stream, warehouse: TopProducts(
        warehouse, _snapshot_catalogue(warehouse)
    ).follow(stream),
    "traffic": lambda stream, warehouse: StoreTraffic(warehouse).follow(stream),
    "sessions": lambda stream, warehouse: Sessions(warehouse).follow(stream),
    "feed-health": watch_feed,
}
