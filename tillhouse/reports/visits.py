"""Market basket analysis. A visit is a group of rows with the same customer, store and timestamp."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, size, try_divide

from tillhouse.operators.basket_graph import compute_item_centrality
from tillhouse.operators.baskets import Baskets, frequent_sets
from tillhouse.operators.joins import skew_join
from tillhouse.plans.sales import filter_not_null

_VISIT_KEYS = ("customer_id", "store_id", "created_at")


def build_visit_baskets(transactions: DataFrame) -> Baskets:
    """Build a basket of distinct products for each visit."""
    return Baskets.of(
        filter_not_null(transactions, *_VISIT_KEYS, "product_id"),
        _VISIT_KEYS,
        "product_id",
    )


def find_frequent_pairs(transactions: DataFrame, min_visits: int = 3) -> DataFrame:
    """Find product pairs bought together in at least ``min_visits`` visits, with confidence and lift."""
    baskets = build_visit_baskets(transactions)
    item_counts, pair_counts = frequent_sets(baskets, min_visits, max_size=2)
    pairs = pair_counts.toDF("product_a", "product_b", "pair_visits")
    for side in "ab":
        pairs = skew_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"visits_{side}"),
            [f"product_{side}"],
        )
    confidence = col("pair_visits") / col("visits_a")
    lift = confidence * baskets.sizes.count() / col("visits_b")
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def find_frequent_product_sets(
    transactions: DataFrame,
    min_visits: int = 3,
    support_divisor: int = 20_000,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products with at least ``min_visits`` visits and support >= ``1 / support_divisor``."""
    baskets = build_visit_baskets(transactions)
    visit_count = baskets.sizes.count()
    _, *itemsets_by_size = frequent_sets(
        baskets, max(min_visits, math.ceil(visit_count / support_divisor)), max_size
    )
    itemset_dfs = [
        df.select(array(*df.drop("count").columns).alias("product_ids"), "count")
        for df in itemsets_by_size
    ]
    return reduce(DataFrame.unionByName, itemset_dfs).select(
        "product_ids",
        size("product_ids").alias("set_size"),
        col("count").alias("visit_count"),
        try_divide("count", lit(visit_count)).alias("support"),
    )


def compute_copurchase_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    return compute_item_centrality(
        build_visit_baskets(transactions), iterations, damping
    ).withColumnRenamed("item", "product_id")
