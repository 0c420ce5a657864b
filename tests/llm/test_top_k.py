"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, make_df
from tests.llm.made_up import with_conflicting_columns
from tillhouse.llm.top_k import SortedLists, quantize_embeddings, find_top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    best_scores = {}
    for query_id, query in queries:
        for vec_id, vector in candidates:
            score = sum(x * y for x, y in zip(query, vector, strict=False))
            if vec_id != query_id:
                best_scores.setdefault(query_id, {})[vec_id] = max(
                    score, best_scores.get(query_id, {}).get(vec_id, score)
                )
    for query_id, scores in best_scores.items():
        for rank, vec_id in enumerate(
            sorted(
                scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
            )[:k],
            start=1,
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize(
    "largest",
    [1, 200, 10**5, 5 * 10**8],
    ids=["ties", "small", "large", "beyond doubles"],
)
def test_blockwise_search_matches_brute_force_on_edge_case_vectors(spark, largest):
    rng = random.Random(largest)
    rows = [
        (
            n,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([8, 8, 8, 3, 0]))
            ],
        )
        for n in range(-100, 300)
    ]
    rows += [*rows[:20], (0, rows[5][1]), *((1000 + n, rows[7][1]) for n in range(150))]
    queries = rows[::9]
    result_df = find_top_k(
        make_df(spark, VECTORS_SCHEMA, queries),
        with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows)),
        5,
        block_rows=40,
    )
    assert_rows_equal(result_df, list(brute_force_top_k(queries, rows, 5)))


@pytest.mark.parametrize("large", [1e7, 2.0**54, -(2.0**55)])
def test_large_magnitude_vectors_rank_exactly_despite_score_overflow(spark, large):
    rows = [
        (0, [0.5, 0.25]),
        (1, [large, 0.0]),
        (2, [large, 1.0]),
        (3, [-large / 2, 2.0]),
        (4, [-0.25, 0.5]),
    ]
    rows += [(5, [large] * 8), (6, [large] * 8), (7, [1 / 256]), (8, [-1 / 256])]
    vectors = quantize_embeddings(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )
    quantized_rows = [
        (vec_id, [int(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    for k in (2, 8):
        exact_ranking = brute_force_top_k(quantized_rows, quantized_rows, k)
        expected = [
            (*fields, score if -(2**63) <= score < 2**63 else None)
            for *fields, score in exact_ranking
        ]
        assert_rows_equal(find_top_k(vectors, vectors, k, block_rows=5), expected)


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = make_df(spark, VECTORS_SCHEMA, [(0, [1, 2]), (1, [-1, -1]), (2, [3, 0])])
    assert_rows_equal(
        find_top_k(vectors.filter("vec_id = 0"), vectors, k=5),
        [(0, 1, 2, 3), (0, 2, 1, -3)],
    )


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-20, 21, (1000, 16)).astype(np.float64)
    vectors[[3, 500]] = 100
    sorted_lists = SortedLists(vectors)
    assert sorted_lists.contenders(np.ones((1, 16)), k=2)[1].tolist() == [3, 500]
    assert sorted_lists.entries_read < len(vectors)


def test_quantization_floors_values_and_drops_invalid_vectors(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf")],
        [float("-inf")],
        [1e30],
    ]
    rows = [
        (-1, [0.5, -0.001, 0.999]),
        (-2, []),
        (None, [1.0]),
        *enumerate(invalid_embeddings),
    ]
    result_df = quantize_embeddings(
        with_conflicting_columns(
            make_df(spark, "vec_id long, embedding array<float>", rows)
        )
    )
    assert_rows_equal(result_df, [(-1, [128, -1, 255]), (-2, [])])
