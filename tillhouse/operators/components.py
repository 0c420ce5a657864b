"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each iteration roughly halves the length of a path and never adds edges. A node's neighbours are only
aggregated to their minimum, so high-degree nodes and large components do not produce oversized tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillhouse.operators.joins import skew_join
from tillhouse.session import IterativeMaterializer


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``lowest`` node in its component.

    The lowest node of a component has no row of its own.
    """
    node_cols = edges.columns
    materializer = IterativeMaterializer("edges")
    oriented_edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materializer.store(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materializer.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "lowest")


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    joined = skew_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    return (
        by_node.agg((bool_or(col("end") == "high") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
