"""The five daily marts.

Each mart aggregates the fact measures before joining to its dimension. A dimension holds each name of an ID
once, so this is equivalent to aggregating after the join, but the join only processes one row per ID and day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_first_per_key
from tillhouse.plans.dimensions import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_STORES,
    Dimension,
)
from tillhouse.schemas import DATE, DOUBLE, STRING, LONG, columns, conform


def _average_amount() -> Column:
    return safe_divide(F.sum("amount"), F.sum("priced_rows"))


def store_figures(measures: DataFrame) -> DataFrame:
    """Compute total sales, fact row count and average amount per store and day. Three marts share this aggregation."""
    return measures.groupBy("store_id", "date").agg(
        F.sum("amount").alias("total_penjualan"),
        F.sum("fact_rows").alias("jumlah_transaksi"),
        _average_amount().alias("avg_transaksi"),
    )


def customer_figures(measures: DataFrame) -> DataFrame:
    """Compute the average amount per customer and day."""
    return measures.groupBy("customer_id", "date").agg(
        _average_amount().alias("avg_pembelian")
    )


def store_leaders(measures: DataFrame) -> DataFrame:
    """Return the top-selling product by units per store and day, breaking ties by lowest product ID."""
    units = measures.groupBy("store_id", "date", "product_id").agg(
        F.sum("units").alias("total_terjual")
    )
    return get_first_per_key(
        units, ["store_id", "date"], [desc_nulls_last("total_terjual"), "product_id"]
    )


@dataclass(frozen=True, eq=False)
class Mart:
    """A day-partitioned table of fact aggregates, computed by ``figures`` and joined to one dimension."""

    name: str
    table: str
    schema: StructType
    figures: Callable[[DataFrame], DataFrame]
    dimension: Dimension

    def label(self, metrics: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Left join ``metrics`` to every dimension row with the same ID. Unmatched IDs get a null name.

        If ``dim_df`` is a dimension history, each day only joins to the rows known on or before that day.
        """
        as_of_condition = (
            col("known_from") <= col("date") if "known_from" in dim_df.columns else None
        )
        return conform(
            skew_join(
                metrics, dim_df, [self.dimension.source.key], "left", as_of_condition
            ),
            self.schema,
        )


# Table and measure column names are in Indonesian because the dashboards query them by these names.
_STORE_DAY_SCHEMA = columns(store_id=STRING, store_name=STRING, date=DATE)
STORE_SALES = Mart(
    name="store_sales",
    table="total_penjualan_per_hari_per_toko",
    schema=columns(_STORE_DAY_SCHEMA, total_penjualan=DOUBLE),
    figures=store_figures,
    dimension=DIM_STORES,
)
STORE_COUNT = Mart(
    name="store_count",
    table="jumlah_transaksi_per_toko",
    schema=columns(_STORE_DAY_SCHEMA, jumlah_transaksi=LONG),
    figures=store_figures,
    dimension=DIM_STORES,
)
CUSTOMER_AVG = Mart(
    name="customer_avg",
    table="rata_rata_pembelian_per_customers",
    schema=columns(
        customer_id=STRING, customer_name=STRING, date=DATE, avg_pembelian=DOUBLE
    ),
    figures=customer_figures,
    dimension=DIM_CUSTOMERS,
)
TOP_PRODUCT = Mart(
    name="top_product",
    table="product_paling_laku_per_toko",
    schema=columns(
        store_id=STRING,
        product_name=STRING,
        product_id=STRING,
        total_terjual=LONG,
        date=DATE,
    ),
    figures=store_leaders,
    dimension=DIM_PRODUCTS,
)
STORE_AVG = Mart(
    name="store_avg",
    table="avg_transaction",
    schema=columns(_STORE_DAY_SCHEMA, avg_transaksi=DOUBLE),
    figures=store_figures,
    dimension=DIM_STORES,
)

MARTS = (STORE_SALES, STORE_COUNT, CUSTOMER_AVG, TOP_PRODUCT, STORE_AVG)
