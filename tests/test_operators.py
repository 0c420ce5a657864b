"""Test the skew-resistant operators against brute-force Python, with Spark planning as it would for large inputs."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import as_if_large, assert_rows_equal, get_executed_plan, make_df
from tillhouse.operators import basket_graph, baskets
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.basket_graph import crossing_pairs, compute_item_centrality
from tillhouse.operators.baskets import Baskets, frequent_sets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.operators.running import (
    max_before,
    median_from_ranks,
    min_after,
    sum_after,
    sum_before,
    compute_value_ranks,
    add_running_aggregates,
)


@pytest.fixture(autouse=True)
def large(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def rng():
    return random.Random(5)


def random_skewed_key(rng):
    return rng.choice(
        ["hot", "hot", "hot", None, "a", "b", f"rare {rng.randrange(40)}"]
    )


def make_baskets(spark, basket_items):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    return Baskets.of(
        make_df(spark, "visit int, item int", rows * 2), ["visit"], "item"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "hash(id) AS value"
    )
    lookup_df = spark.range(2000).selectExpr("id % 1000 AS key").groupBy("key").count()
    result_df = (
        skew_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("value"))
    )
    assert "skew=true" in get_executed_plan(result_df)


def test_running_aggregates_span_partitions(spark, rng):
    rows = [
        (random_skewed_key(rng), position, rng.choice([None, -4, 0, 3, 9]))
        for position in range(600)
    ]
    result_df = add_running_aggregates(
        make_df(
            spark, "key string, position int, value int", rng.sample(rows, len(rows))
        ),
        ["key"],
        ["position"],
        before=sum_before(col("value")),
        after=sum_after(col("value")),
        previous=max_before(col("position")),
        following=min_after(col("position")),
    )

    def build_expected_row(key, position, value):
        preceding, following = (
            [row for row in frame if row[0] == key]
            for frame in (rows[:position], rows[position + 1 :])
        )
        sums = [sum(row[2] or 0 for row in frame) for frame in (preceding, following)]
        return (
            key,
            position,
            value,
            *sums,
            preceding[-1][1] if preceding else None,
            following[0][1] if following else None,
        )

    assert_rows_equal(result_df, [build_expected_row(*row) for row in rows])
    assert (
        result_df.filter("key = 'hot'")
        .select(spark_partition_id(), "before")
        .groupBy(1)
        .count()
        .count()
        > 1
    )


def test_medians_are_exact_with_many_ties(spark, rng):
    rows = [
        (random_skewed_key(rng), rng.choice([None, 5, 5, 5, rng.randrange(-50, 50)]))
        for _ in range(800)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)

    ranks_df = compute_value_ranks(
        make_df(spark, "key string, value int", rows), ["key"], "value"
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows_equal(ranks_df.groupBy("key").agg(median_from_ranks("value")), expected)


def test_as_of_join_matches_version_valid_at_event_time(spark, rng):
    versions = {
        (random_skewed_key(rng) or "c", rng.choice([None, *range(60)])): label
        for label in range(120)
    }
    rows = [
        (random_skewed_key(rng), rng.choice([None, *range(-5, 70)])) for _ in range(400)
    ]
    expected = []
    for key, event_time in rows:
        candidate_starts = [
            s
            for k, s in versions
            if k == key and event_time is not None and (s is None or s <= event_time)
        ]
        if candidate_starts:
            valid_from = max(
                candidate_starts, key=lambda start: -99 if start is None else start
            )
            expected.append((key, event_time, valid_from, versions[key, valid_from]))

    result_df = as_of_join(
        make_df(spark, "key string, moment int", rows),
        make_df(
            spark,
            "key string, since int, label int",
            [(*version_key, label) for version_key, label in versions.items()],
        ),
        key="key",
        moment="moment",
        since="since",
    )
    assert_rows_equal(result_df, expected)


def test_connected_components_of_long_chain_star_and_isolated_edges(spark, rng):
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(300, 400)),
        (601, 600),
        (700, 700),
    ]
    expected = (
        [(node, 0) for node in range(1, 200)]
        + [(node, 300) for node in (*range(301, 400), 500)]
        + [(601, 600)]
    )
    assert_rows_equal(
        find_connected_components(make_df(spark, "one int, other int", edges * 2)),
        expected,
    )


def test_frequent_itemset_counts_are_exact_for_large_baskets(spark, rng):
    basket_items = [rng.sample(range(14), rng.randint(1, 5)) for _ in range(60)]
    basket_items += [rng.sample(range(30), size) for size in (30, 25, 12, 9)]
    itemset_dfs = frequent_sets(
        make_baskets(spark, basket_items), min_count=3, max_size=4, tile_size=6
    )

    for size, result_df in zip(range(1, 5), itemset_dfs, strict=True):
        counts = Counter(
            itemset
            for items in basket_items
            for itemset in combinations(sorted(items), size)
        )
        assert_rows_equal(
            result_df,
            [(*itemset, count) for itemset, count in counts.items() if count >= 3],
        )


def test_centrality_matches_pagerank_on_cooccurrence_graph(spark, rng):
    basket_items = [rng.sample(range(150), rng.randint(1, 4)) for _ in range(80)] + [
        range(20, 120),
        range(100, 140),
        [999],
    ]
    weights = Counter(pair for items in basket_items for pair in permutations(items, 2))
    degrees = Counter(item for item, _ in weights)
    out_weights = Counter(item for item, _ in weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(3):
        previous_scores, scores = scores, dict.fromkeys(
            out_weights, 0.15 / len(out_weights)
        )
        for (src, dst), weight in weights.items():
            scores[dst] += 0.85 * previous_scores[src] * weight / out_weights[src]

    result_df = compute_item_centrality(
        make_baskets(spark, basket_items), iterations=3, damping=0.85
    )
    assert_rows_equal(
        result_df, [(item, degrees[item], score) for item, score in scores.items()]
    )


def track_row_counts(operator, row_counts):
    """Wrap ``operator`` so that each call appends its output row count to ``row_counts``."""

    def wrapper(*args, **kwargs):
        df = operator(*args, **kwargs)
        row_counts.append(df.count())
        return df

    return wrapper


def test_large_baskets_generate_no_pairs_when_items_never_cooccur_elsewhere(
    spark, monkeypatch
):
    basket_items = [range(300 * n, 300 * n + 300) for n in range(4)] + [
        [item] for item in range(1200)
    ] * 2
    pair_counts = []
    monkeypatch.setattr(
        baskets, "tiled_pairs", track_row_counts(tiled_pairs, pair_counts)
    )
    assert [
        df.count()
        for df in frequent_sets(
            make_baskets(spark, basket_items), min_count=3, max_size=2
        )
    ] == [1200, 0]
    assert pair_counts == [0]


def test_neighbour_count_avoids_pair_explosion_in_large_baskets(spark, monkeypatch):
    basket_items = [range(400), range(400), range(300), range(500, 900), [0, 500]]
    pair_counts = []
    monkeypatch.setattr(
        basket_graph, "crossing_pairs", track_row_counts(crossing_pairs, pair_counts)
    )
    result_df = compute_item_centrality(
        make_baskets(spark, basket_items), iterations=1, damping=0.85
    )
    assert_rows_equal(
        result_df.groupBy("neighbour_count").count(), [(399, 798), (400, 2)]
    )
    assert pair_counts == [1]
