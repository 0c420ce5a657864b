"""Product recommendations using cluster-based collaborative filtering.

Customers are embedded using the leading singular vectors of the purchase matrix and clustered by preference.
Each cluster has one ranking of all products, and a customer gets the top entries they have not purchased. Every
step is a join or an aggregation over purchases; no customer is ever scored against the whole catalogue.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sqrt,
    zeroifnull,
)

from tillhouse.functions.dates import day_start
from tillhouse.models.clusters import assign_clusters
from tillhouse.operators.joins import skew_join
from tillhouse.operators.layout import get_num_tasks
from tillhouse.operators.picking import get_top_n_per_key
from tillhouse.operators.running import sum_before, add_running_aggregates
from tillhouse.plans.sales import filter_not_null
from tillhouse.session import cached, materialize

_FACTOR_COLUMNS = [f"axis_{i}" for i in range(16)]
_POWER_ITERATIONS = 3
# Added to every purchase count, so that customers and products with few purchases don't distort the latent factors.
_DEGREE_PRIOR = 8
# Weight of chain-wide popularity in each cluster's ranking.
_CHAIN_WEIGHT = 0.3
# Each task emits one row of partial factor sums per customer or product, so fewer, larger tasks shuffle less data.
_PURCHASES_PER_TASK = 6_000_000


def recommend_products(
    transactions: DataFrame, cutoff: date, top_n: int = 10, num_clusters: int = 12
) -> DataFrame:
    """Recommend the ``top_n`` unpurchased products for each customer, using only transactions before ``cutoff``."""
    history = filter_not_null(transactions, "customer_id", "product_id").filter(
        col("created_at") < day_start(cutoff)
    )
    pairs = materialize(
        history.select("customer_id", "product_id").distinct(), "bought"
    )
    # Use a numeric surrogate key until the final join, since customer ids would dominate the size of every shuffle.
    accounts = pairs.groupBy("customer_id").agg(count("*").alias("owns"))
    accounts = materialize(
        accounts.withColumn("customer", monotonically_increasing_id()), "accounts"
    )
    purchases = materialize(_add_degrees(pairs, accounts), "purchases")
    customer_clusters = _assign_preference_clusters(
        _compute_customer_factors(purchases), num_clusters
    )
    clustered_purchases = skew_join(purchases, customer_clusters, ["customer"])
    rankings = _rank_products_by_cluster(
        clustered_purchases, dict(customer_clusters.groupBy("taste").count().collect())
    )
    top_products = _get_top_unpurchased_products(
        accounts.join(customer_clusters, "customer"), purchases, rankings, top_n
    )
    return top_products.join(accounts, "customer").select(
        "customer_id", "place", "product_id", "score"
    )


def _add_degrees(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the customer's product count (``owns``) and the product's customer count (``buyers``) to each purchase."""
    product_degrees = materialize(
        pairs.groupBy("product_id").agg(count("*").alias("buyers")), "buyers"
    )
    keyed_pairs = skew_join(pairs, accounts, ["customer_id"]).drop("customer_id")
    return skew_join(keyed_pairs, product_degrees, ["product_id"])


def _add_purchase_weights(purchases: DataFrame) -> DataFrame:
    """Down-weight each purchase by its customer's activity and its product's popularity."""
    weight = 1 / (
        sqrt(col("owns") + _DEGREE_PRIOR) * sqrt(col("buyers") + _DEGREE_PRIOR)
    )
    return purchases.select("customer", "product_id", weight.alias("weight"))


def _compute_customer_factors(purchases: DataFrame) -> DataFrame:
    """Compute latent factors by subspace iteration, initialized from product id hashes for reproducibility.

    Purchases are partitioned once by customer and once by product, after which only the factors are shuffled.
    Purchases are distinct, so even the walk-in account has at most one row per product.
    """
    initial_factors = {
        factor: F.hash("product_id", lit(factor)) / 2.0**31
        for factor in _FACTOR_COLUMNS
    }
    num_partitions = get_num_tasks(purchases, purchases.count(), _PURCHASES_PER_TASK)
    with (
        cached(
            _add_purchase_weights(purchases.repartition(num_partitions, "customer"))
        ) as by_customer,
        cached(
            _add_purchase_weights(purchases.repartition(num_partitions, "product_id"))
        ) as by_product,
    ):
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        by_customer.union(by_product).count()
        customer_factors = _sum_weighted_factors(
            by_customer.withColumns(initial_factors), "customer"
        )
        for iteration in range(_POWER_ITERATIONS):
            if iteration:
                customer_factors = customer_factors.repartition(
                    num_partitions, "customer"
                )
            product_factors = _sum_weighted_factors(
                by_customer.join(customer_factors.hint("shuffle_hash"), "customer"),
                "product_id",
            )
            product_factors = _orthonormalize(
                materialize(product_factors, "product-axes")
            )
            customer_factors = _sum_weighted_factors(
                by_product.join(product_factors.hint("shuffle_hash"), "product_id"),
                "customer",
            )
        return materialize(
            customer_factors.sortWithinPartitions("customer"), "customer-axes"
        )


def _sum_weighted_factors(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *(expr(f"sum(weight * {factor}) AS {factor}") for factor in _FACTOR_COLUMNS)
    )


def _orthonormalize(product_factors: DataFrame) -> DataFrame:
    """Orthonormalize the factor columns using their 16 x 16 Gram matrix; linearly dependent factors become zero."""
    by_factor = product_factors.select(
        "*", posexplode(array(*_FACTOR_COLUMNS)).alias("position", "value")
    ).groupBy("position")
    gram = np.zeros((len(_FACTOR_COLUMNS), len(_FACTOR_COLUMNS)))
    for position, *sums in by_factor.agg(
        *(expr(f"sum({factor} * value)") for factor in _FACTOR_COLUMNS)
    ).collect():
        gram[position] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening_matrix = eigenvectors / np.sqrt(
        np.where(eigenvalues > eigenvalues.max() * 1e-12, eigenvalues, np.inf)
    )
    factor_exprs = [
        " + ".join(
            f"{factor} * {coeff:e}D"
            for factor, coeff in zip(_FACTOR_COLUMNS, coeffs, strict=True)
        )
        for coeffs in whitening_matrix.T
    ]
    # Non-nullable columns avoid null checks on all 256 terms, keeping the generated method small enough to JIT-compile.
    non_nullable = product_factors.withColumns(
        {factor: zeroifnull(factor) for factor in _FACTOR_COLUMNS}
    )
    return non_nullable.selectExpr("product_id", *factor_exprs).toDF(
        "product_id", *_FACTOR_COLUMNS
    )


def _assign_preference_clusters(
    customer_factors: DataFrame, num_clusters: int
) -> DataFrame:
    """Cluster customers by their L2-normalized factors, so that purchase volume does not affect the assignment."""
    norm = greatest(
        sqrt(expr(" + ".join(f"{factor} * {factor}" for factor in _FACTOR_COLUMNS))),
        lit(1e-12),
    )
    unit_vector = array(*(col(factor) / col("length") for factor in _FACTOR_COLUMNS))
    clustered = assign_clusters(
        customer_factors.withColumn("length", norm),
        unit_vector,
        num_clusters,
        "taste",
        tolerance=0.02,
    )
    return materialize(clustered.select("customer", "taste"), "tastes")


def _rank_products_by_cluster(
    clustered_purchases: DataFrame, cluster_sizes: dict[int, int]
) -> DataFrame:
    """Rank all products per cluster. ``position`` is 1-based; ``score`` approximates the cluster's purchase rate."""
    buyer_counts = [
        count_if(col("taste") == cluster_id) for cluster_id in cluster_sizes
    ]
    chain_share = count("*") / max(sum(cluster_sizes.values()), 1)
    scores = [
        (1 - _CHAIN_WEIGHT) * buyer_count / size + _CHAIN_WEIGHT * chain_share
        for buyer_count, size in zip(buyer_counts, cluster_sizes.values(), strict=True)
    ]
    scores_by_cluster = map_from_arrays(lit(list(cluster_sizes)), array(*scores)).cast(
        "map<int, double>"
    )
    scored = clustered_purchases.groupBy("product_id").agg(
        scores_by_cluster.alias("scores")
    )
    exploded = scored.select("product_id", explode("scores").alias("taste", "score"))
    ranked = add_running_aggregates(
        exploded, ["taste"], [-col("score"), "product_id"], ahead=sum_before(lit(1))
    )
    return materialize(
        ranked.selectExpr("taste", "ahead + 1 AS position", "product_id", "score"),
        "rankings",
    )


def _get_top_unpurchased_products(
    customers: DataFrame, purchases: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's top unpurchased products. With m purchases, only the first m + ``top_n`` ranks matter."""
    depths = customers.select("customer", "taste", (col("owns") + top_n).alias("depth"))
    candidates = skew_join(_explode_positions(depths), rankings, ["taste", "position"])
    unpurchased = candidates.join(purchases, ["customer", "product_id"], "left_anti")
    return get_top_n_per_key(unpurchased, ["customer"], ["position"], top_n)


def _explode_positions(depths: DataFrame, block_size: int = 1000) -> DataFrame:
    """Explode positions 1 to ``depth`` in blocks, so that the skewed walk-in account is spread across tasks."""
    blocks = depths.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(block_size)))
    )
    block_end = least(col("first") + block_size - 1, col("depth"))
    return blocks.repartition("customer", "first").withColumn(
        "position", explode(sequence("first", block_end))
    )
