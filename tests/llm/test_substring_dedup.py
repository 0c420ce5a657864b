"""Tests for suffix array construction and substring deduplication against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.arrays import flatten_text_column
from tillhouse.llm.substring_dedup import (
    deduplicate_substrings,
    remove_duplicate_substrings,
)
from tillhouse.llm.suffix_array import build_suffix_array

TEXTS = st.builds(
    lambda pattern, repeats: bytes(pattern) * repeats,
    st.lists(st.sampled_from(b"\0ab\xff")),
    st.integers(1, 4),
)


def assert_matches_brute_force(result_df, rows, window):
    actual = [
        (row.doc_id, bytes(row.kept), [tuple(span) for span in row.removed])
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.remove_duplicate_spans(rows, window), key=repr
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(TEXTS, st.booleans()), min_size=1, max_size=8))
def test_suffix_array_is_sorted_within_each_shard(entries):
    texts = [text for text, _ in entries]
    shards = np.cumsum([0, *(starts_shard for _, starts_shard in entries[1:])])
    data, bounds = flatten_text_column(pa.array(texts))
    suffixes = [
        (shards[n], text[offset:], bounds[n] + offset)
        for n, text in enumerate(texts)
        for offset in range(len(text))
    ]
    assert build_suffix_array(data, bounds, shards).tolist() == [
        position for *_, position in sorted(suffixes)
    ]


@pytest.mark.parametrize("window", [17, 50])
def test_dedup_matches_brute_force_on_edge_cases_duplicates_and_long_texts(
    spark, window
):
    rng = random.Random(window)
    long_text = generate_text(rng, 12_000)
    original = generate_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(rng, long_text, 40),
        *(apply_random_edits(rng, original, n % 7) for n in range(90)),
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts, strict=True))
    rows += [
        *rows[-30:],
        (None, original),
        (None, original),
        (rows[40][0], generate_text(rng, 30) + original),
    ]
    result_df = deduplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)),
        window,
        block_bytes=40_000,
    )
    assert_matches_brute_force(result_df, rows, window)


def test_match_requires_full_window_within_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=200))
    rows = [
        (1, text[:30]),
        (2, text[30:100]),
        (3, f"{text[:79]}!"),
        (4, f"!{text[50:100]}!"),
        (5, text[100:] * 2),
    ]
    expected = [(1, []), (2, []), (3, []), (4, [(1, 51)]), (5, [])]
    assert (
        sorted(
            collect_tuples(
                deduplicate_substrings(make_documents_df(spark, rows)).select(
                    "doc_id", "removed"
                )
            )
        )
        == expected
    )


def test_line_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    rng, captured_dfs = random.Random(2), []
    line = generate_text(rng, 12)
    original_fn = substring_dedup._repeated_spans
    rows = [
        (doc_id, f"{generate_text(rng, 20)}\n{line}\n{generate_text(rng, 20)}")
        for doc_id in range(3000)
    ]
    monkeypatch.setattr(
        substring_dedup,
        "_repeated_spans",
        lambda *args: captured_dfs.append(args[0]) or original_fn(*args),
    )

    assert_matches_brute_force(
        deduplicate_substrings(make_documents_df(spark, rows), block_bytes=200_000),
        rows,
        50,
    )
    assert (
        max(
            count
            for _, count in captured_dfs[0]
            .select("shard", "text")
            .distinct()
            .groupBy(1)
            .count()
            .collect()
        )
        < 300
    )


def test_dedup_preserves_schema_and_utf8_character_boundaries(spark):
    shared = "s" * 30 + "t" * 30
    # The two-byte characters on each side of the shared text have one byte in common, so the match splits them.
    documents = with_conflicting_columns(
        make_documents_df(spark, [(1, f"é{shared}é"), (2, f"aũ{shared}èz"), (3, None)])
    )
    deduped_df = remove_duplicate_substrings(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert_rows_equal(
        deduped_df.select("text", "kept"),
        [(f"é{shared}é", "kept"), ("az", "kept"), ("", "kept")],
    )
