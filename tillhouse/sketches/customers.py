"""Approximate distinct customer counts. Ids are hashed first because the sketches ignore empty strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillhouse.functions.dates import day_of, month_start, week_start
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.plans.sales import filter_not_null
from tillhouse.session import materialize

# 2 ** 13 registers or entries give a standard error of about 1.1%.
_SKETCH_LG_K = 13
_STORES_PER_TILE = 16


def build_daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers (a few kilobytes) and an exact row count per store and day."""
    grouped = filter_not_null(
        transactions, "customer_id", "store_id", "created_at"
    ).groupBy("store_id", day_of().alias("date"))
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_LG_K)
    return grouped.agg(
        count("*").alias("row_count"), customer_sketch.alias("customers")
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week and month, for each store and the whole chain (null ``store_id``)."""
    period_keys = ["period_kind", "period_start"]
    with_periods = sketches.withColumns(
        {"day": col("date"), "week": week_start("date"), "month": month_start("date")}
    )
    unpivoted = with_periods.unpivot(
        ["store_id", "row_count", "customers"], ["day", "week", "month"], *period_keys
    )
    return unpivoted.groupingSets(
        [[*period_keys, "store_id"], period_keys], *period_keys, "store_id"
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )


def estimate_store_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate the size of the customer intersection and union for each pair of stores.

    The self-join uses one theta sketch per store, so its cost is independent of the number of customers.
    """
    grouped = filter_not_null(transactions, "customer_id", "store_id").groupBy(
        "store_id"
    )
    sketches = grouped.agg(
        theta_sketch_agg(xxhash64("customer_id"), _SKETCH_LG_K).alias("customers")
    )
    sketches = materialize(sketches, "store-sketches")
    pairs = tiled_pairs(
        sketches, [], "store_id", tiles=lit(sketches.count() // _STORES_PER_TILE + 1)
    )
    union_size = theta_sketch_estimate(
        theta_union("customers", "other_customers", _SKETCH_LG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("customers", "other_customers")
    )
    return pairs.select(
        col("store_id").alias("store_a"),
        col("other_store_id").alias("store_b"),
        least(intersection_size, union_size).alias("shared_estimate"),
        union_size.alias("either_estimate"),
    )
