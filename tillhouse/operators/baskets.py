"""Exact frequent itemset mining that never collects a basket into a single row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.layout import find_hot_key_hashes
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.session import materialize

_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Baskets with surrogate IDs: ``sizes`` has (basket, size) and ``members`` has (basket, size, item)."""

    sizes: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], item: str) -> Baskets:
        """Build one basket of distinct items for each value of the non-null ``keys``.

        Regular baskets are deduplicated, counted and assigned even IDs in a single shuffle. Baskets with hot keys
        stay distributed across tasks and get odd IDs.
        """
        items = rows.select(*keys, col(item).alias("item"))
        hot_hashes = find_hot_key_hashes(rows, keys)
        is_hot = xxhash64(*keys).isin(hot_hashes)
        basket_window = Window.partitionBy(*keys)
        regular_items = items.filter(~is_hot).repartition(*keys).distinct()
        members = regular_items.withColumn(
            "number", 2 * monotonically_increasing_id()
        ).select(
            F.min("number").over(basket_window).alias("basket"),
            count("*").over(basket_window).alias("size"),
            "item",
            (col("number") == F.min("number").over(basket_window)).alias("is_first"),
        )
        if hot_hashes:
            members = members.unionByName(
                _build_members_with_skew_join(items.filter(is_hot).distinct(), keys)
            )
        members = materialize(members, "basket-members")
        return cls(
            members.filter("is_first").select("basket", "size"),
            members.drop("is_first"),
        )


def _build_members_with_skew_join(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = items.groupBy(*keys).agg(
        count("*").alias("size"), F.min("item").alias("first")
    )
    sizes = materialize(
        counts.withColumn("basket", 2 * monotonically_increasing_id() + 1),
        "basket-sizes",
    )
    return skew_join(items, sizes, keys).selectExpr(
        "basket", "size", "item", "item <=> first AS is_first"
    )


def frequent_sets(
    baskets: Baskets, min_count: int, max_size: int, tile_size: int = 256
) -> Iterator[DataFrame]:
    """Yield the itemsets of size 1, 2, ... ``max_size`` that occur in at least ``min_count`` baskets.

    Each DataFrame has ``item_1``, ``item_2``, ... in ascending order, and ``count``. Four optimizations apply:

    * An item is paired only if it occurs in at least ``min_count`` multi-item baskets.
    * Candidates are generated per basket by joining two frequent itemsets that differ only in their last item.
    * A frequent itemset must occur outside the ``min_count - 1`` largest baskets, so those need not generate
      candidates. Each item has a bitmask of the excluded baskets that contain it, used to complete the counts.
    * Any other basket with more than ``tile_size`` items is split across several tasks.
    """
    large_baskets = baskets.sizes.filter(col("size") > tile_size).orderBy(
        desc("size"), "basket"
    )
    largest_basket_ids = [
        row.basket for row in large_baskets.take(min(min_count - 1, _MASK_BITS))
    ]
    basket_bit = lit(0).cast("long")
    for position, basket_id in enumerate(largest_basket_ids):
        basket_bit = when(col("basket") == basket_id, 1 << position).otherwise(
            basket_bit
        )

    members = baskets.members.withColumnRenamed("item", "item_1")
    is_multi_item = col("size") > 1
    counts = members.groupBy("item_1").agg(
        count("*").alias("count"),
        count_if(is_multi_item).alias("shared"),
        bit_or(basket_bit).alias("giants"),
    )
    frequent = materialize(counts.filter(col("count") >= min_count), "frequent-items")
    yield frequent.select("item_1", "count")

    item_cols = ["item_1"]
    pairable_items = frequent.filter(col("shared") >= min_count).select(
        "item_1", "giants"
    )
    itemsets = skew_join(
        members.filter(is_multi_item & (basket_bit == 0)), pairable_items, item_cols
    )
    while len(item_cols) < max_size:
        *prefix_cols, last_col = item_cols
        pairs = tiled_pairs(
            itemsets,
            ["basket", *prefix_cols],
            last_col,
            tiles=ceil(col("size") / tile_size),
        )
        item_cols = [*item_cols, f"item_{len(item_cols) + 1}"]
        candidates = pairs.withColumns(
            {
                item_cols[-1]: col(f"other_{last_col}"),
                "giants": col("giants").bitwiseAND(col("other_giants")),
            }
        ).select("basket", "size", "giants", *item_cols)
        counts = candidates.groupBy(*item_cols).agg(
            (count("*") + bit_count(F.max("giants"))).alias("count")
        )
        frequent = materialize(
            counts.filter(col("count") >= min_count), "frequent-sets"
        )
        yield frequent
        if len(item_cols) < max_size:
            extendable = candidates.filter(col("size") > len(item_cols))
            itemsets = materialize(
                skew_join(extendable, frequent, item_cols, "left_semi"), "held-sets"
            )
