"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.minhash import TensoredBands, compute_shingle_sets, table_keys
from tillhouse.llm.near_dedup import NearDuplicateDetector


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_tensored_bands_reuse_hashes_across_lsh_tables(spark):
    bands = TensoredBands.reaching(0.85, 1e-6)
    keys = (
        spark.range(1)
        .select(table_keys(lit(list(range(bands.collections)))))
        .first()[0]
    )
    assert (bands.collections * bands.hashes_each, len(set(keys))) == (57, 171)


def test_candidate_pair_miss_rate_matches_prediction():
    bands = TensoredBands(8)
    texts = [
        make_numbered_words(start, start + 60, f"p{pair}-")
        for pair in range(2000)
        for start in (0, 20)
    ]
    keys = bands.half_keys(compute_shingle_sets(pa.array(texts), 1))
    assert np.mean((keys[::2] == keys[1::2]).sum(axis=1) < 2) == pytest.approx(
        bands.miss_rate(0.5), abs=0.03
    )


def test_components_handle_edge_cases_transitive_chains_and_exact_threshold(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 20_000)
    chain = [make_numbered_words(5 * step, 5 * step + 100) for step in range(25)]
    # Two 100-shingle documents, then subsets of 85 shingles (at the threshold) and 84 (just below).
    boundary_texts = [make_numbered_words(0, 104, prefix) for prefix in "ab"]
    boundary_texts += [make_numbered_words(0, 89, "a"), make_numbered_words(0, 88, "b")]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(rng, long_text, 100).upper(),
        apply_random_edits(rng, long_text, 90),
        *chain,
        *boundary_texts,
    ]
    rows = list(zip(rng.sample(range(-50, 100), len(texts)), texts, strict=True))
    rows += [
        *rows[-10:],
        (None, long_text),
        (None, long_text),
        (200, boundary_texts[1]),
        (200, boundary_texts[3]),
    ]

    actual_df = NearDuplicateDetector(percent=85).components(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(actual_df, brute_force.components(rows, 85))


@pytest.mark.parametrize(
    "tile_shingles", [3000, 500_000], ids=["many tiles", "one task"]
)
def test_large_clusters_near_threshold_match_brute_force(spark, tile_shingles):
    rng = random.Random(2)
    original = generate_text(rng, 150)
    template = generate_text(rng, 80)
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(300)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:100]]
    texts += [
        f"{template} {generate_text(rng, rng.randint(5, 30))}" for _ in range(200)
    ]
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts, strict=True))

    actual_df = NearDuplicateDetector(
        percent=80, tile_shingles=tile_shingles
    ).components(make_documents_df(spark, rows))
    assert_rows_equal(actual_df, brute_force.components(rows, 80))


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = make_numbered_words(0, 100)
    unrelated_text = make_numbered_words(0, 100, "x")
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (5, unrelated_text),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = NearDuplicateDetector().keep_one(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "kept") for doc_id in (2, 5, 6, 7, None)],
    )
