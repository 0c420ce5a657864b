"""Maintain a catalogue with one row per product, and merge incoming product offers into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, struct, when

from tillhouse.operators.picking import get_first_per_key
from tillhouse.schemas import BOOLEAN, PRODUCTS, columns
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.warehouse import Warehouse

FLAGGED_CATALOGUE_SCHEMA = columns(PRODUCTS.schema, inserted=BOOLEAN)

_ATTRIBUTE_COLUMNS = ("product_name", "category", "price", "stock")


def get_catalogue_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        Table(warehouse.root / "current_catalogue", PRODUCTS.schema), ["product_id"]
    )


def get_earliest_versions(products: DataFrame) -> DataFrame:
    """Return the earliest version of each product."""
    return get_first_per_key(
        products,
        ["product_id"],
        [asc_nulls_last(name) for name in ("created_at", *_ATTRIBUTE_COLUMNS)],
    )


def insert_if_absent(catalogue: Table, offers: DataFrame) -> None:
    """Append the first offer for each new product ID with ``inserted`` set to true. Existing rows are never updated."""
    first_offers = get_first_per_key(offers, ["product_id"], ["offer_id"])
    catalogue.append_new(first_offers.withColumn("inserted", lit(True)), ["product_id"])


def upserted(catalogue: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the catalogue with each product's latest offer upserted, skipping offers that change no attribute."""
    latest_offers = get_first_per_key(offers, ["product_id"], [desc("offer_id")])
    joined = _pack_attributes(catalogue, "old").join(
        _pack_attributes(latest_offers, "new"), "product_id", "full"
    )
    is_changed = col("new").isNotNull() & ~col("new.details").eqNullSafe(
        col("old.details")
    )
    merged = joined.withColumn(
        "row", when(is_changed, col("new")).otherwise(col("old"))
    )
    return merged.select("product_id", "row.details.*", "row.created_at")


def diff_catalogue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each row's ``action`` (inserted, updated or unchanged) and ``old_price``."""
    is_unchanged = col("old.details") == struct(*_ATTRIBUTE_COLUMNS)
    action = (
        when(col("old").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(_pack_attributes(before, "old"), "product_id", "left")
    return joined.select(
        *after.columns,
        action.alias("action"),
        col("old.details.price").alias("old_price"),
    )


def _pack_attributes(products: DataFrame, alias: str) -> DataFrame:
    return products.select(
        "product_id",
        struct(struct(*_ATTRIBUTE_COLUMNS).alias("details"), "created_at").alias(alias),
    )
