"""Item co-occurrence graph, with each edge weighted by the number of baskets that contain both items.

The graph has an edge for every pair in a basket. PageRank builds these edges only for small baskets and uses
memberships for the rest, so its work is linear in the input. Counting neighbours needs more pairs, but not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import skew_join
from tillhouse.operators.layout import get_num_tasks
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.session import IterativeMaterializer, cached, materialize

_TILE_SIZE = 256
# Iterations between lineage truncations reuse the same membership shuffles.
_CHECKPOINT_INTERVAL = 2
_MAX_PAIRWISE_BASKET_SIZE = 8
# Each task emits one partial sum per item in every iteration, so fewer, larger tasks shuffle less data.
_EDGES_PER_TASK = 8_000_000


def compute_item_centrality(
    baskets: Baskets, iterations: int, damping: float
) -> DataFrame:
    """Return ``neighbour_count`` and weighted PageRank ``score`` for each ``item`` that shares a basket with another."""
    multi_item_members = baskets.members.filter(col("size") > 1)
    nodes = multi_item_members.groupBy("item").agg(
        F.sum(col("size") - 1).alias("weight"),
        F.max(struct("size", "basket")).alias("largest"),
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "graph-nodes"
    )
    members = skew_join(multi_item_members, nodes, ["item"]).withColumn(
        "largest", col("largest.basket")
    )
    members = materialize(
        members.select("basket", "size", "node", "largest"), "graph-members"
    )

    scored = nodes.join(_compute_page_rank(nodes, members, iterations, damping), "node")
    with_counts = scored.join(
        _count_neighbours_outside_largest_basket(members), "node", "left"
    )
    neighbour_count = col("largest.size") - 1 + zeroifnull("further")
    return with_counts.select("item", neighbour_count.alias("neighbour_count"), "score")


def _compute_page_rank(
    nodes: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank. Small-basket edges are aggregated and partitioned once; scores are shuffled to them."""
    is_small = col("size") <= _MAX_PAIRWISE_BASKET_SIZE
    small_baskets = members.filter(is_small)
    large_baskets = members.filter(~is_small)
    pairs = small_baskets.select("basket", "node").join(
        small_baskets.selectExpr("basket", "node AS taker"), "basket"
    )
    pairs = pairs.filter("node != taker").groupBy("node", "taker").count()
    num_partitions = get_num_tasks(
        pairs,
        small_baskets.agg(F.sum(col("size") - 1)).first()[0] or 0,
        _EDGES_PER_TASK,
    )
    memberships = (
        None
        if large_baskets.isEmpty()
        else materialize(_add_self_loop_corrections(large_baskets), "graph-memberships")
    )
    uniform_score = 1 / max(nodes.count(), 1)
    weights = nodes.select("node", "weight")
    scores = weights.withColumn("score", lit(uniform_score))
    materializer = IterativeMaterializer("graph-scores")
    with cached(pairs.repartition(num_partitions, "node")) as edges:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        edges.count()
        for iteration in range(1, iterations + 1):
            contributions = scores.selectExpr("node", "score / weight AS payment")
            messages = edges.join(
                contributions.repartition(num_partitions, "node").hint("shuffle_hash"),
                "node",
            )
            messages = messages.selectExpr("taker AS node", "payment * count AS amount")
            if memberships is not None:
                messages = messages.union(
                    _propagate_scores_via_baskets(memberships, contributions)
                )
            score = (1 - damping) * uniform_score + damping * F.sum("amount")
            scores = (
                messages.groupBy("node").agg(score.alias("score")).join(weights, "node")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materializer.store(scores)
    return scores.drop("weight")


def _add_self_loop_corrections(members: DataFrame) -> DataFrame:
    """Add a negatively weighted synthetic basket per item to cancel its own contribution to the basket totals."""
    corrections = (
        members.groupBy("node")
        .count()
        .selectExpr("-1 - node AS basket", "node", "-count AS draw")
    )
    return members.selectExpr("basket", "node", "1L AS draw").union(corrections)


def _propagate_scores_via_baskets(
    memberships: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Sum the contributions in each basket and propagate the total to each of its items."""
    basket_totals = (
        skew_join(memberships, contributions, ["node"])
        .groupBy("basket")
        .agg(F.sum("payment").alias("pool"))
    )
    return skew_join(memberships, basket_totals, ["basket"]).selectExpr(
        "node", "pool * draw AS amount"
    )


def _count_neighbours_outside_largest_basket(members: DataFrame) -> DataFrame:
    """Count each item's neighbours that are not in its largest basket."""
    directed_edges = (
        crossing_pairs(members)
        .distinct()
        .selectExpr(
            "stack(2, node, largest, other_node, other_node, other_largest, node) AS (node, basket, neighbour)"
        )
    )
    basket_members = members.selectExpr("basket", "node AS neighbour")
    outside_neighbours = skew_join(
        directed_edges, basket_members, ["basket", "neighbour"], "left_anti"
    )
    return outside_neighbours.groupBy("node").agg(count("*").alias("further"))


def crossing_pairs(members: DataFrame) -> DataFrame:
    """Return each pair of co-occurring nodes whose ``largest`` baskets differ, once per shared basket.

    Nodes with the same largest basket are already known to be neighbours. A basket's nodes are therefore grouped by
    ``largest`` and paired only across groups, so very large baskets that are disjoint, equal or nested yield no pairs.
    """
    groups = members.select("basket", "size", "largest").distinct()
    group_pairs = tiled_pairs(
        groups, ["basket"], "largest", tiles=ceil(col("size") / _TILE_SIZE)
    )
    nodes = members.select("basket", "largest", "node")
    node_group_pairs = skew_join(nodes, group_pairs, ["basket", "largest"])
    pairs = skew_join(
        node_group_pairs,
        nodes.toDF("basket", "other_largest", "other_node"),
        ["basket", "other_largest"],
    )
    return pairs.select("node", "largest", "other_node", "other_largest")
