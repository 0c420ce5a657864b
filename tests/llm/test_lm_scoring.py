"""Test cross-entropy difference scores against pure Python n-gram models rebuilt for each document."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from tests.helpers import assert_rows_equal, make_df
from tests.llm.brute_force import split_words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.arrays import decode_varints, encode_varints
from tillhouse.llm.corpus import read_table
from tillhouse.llm.lm_scoring import CrossEntropyDifference

END_TOKEN = "end"


def brute_force_scores(rows, target_ids, order, smoothing):
    padded_docs = [
        (*[END_TOKEN] * order, *split_words(text), END_TOKEN) for _, text in rows
    ]
    vocabulary = {token for tokens in padded_docs for token in tokens}
    ngram_ends = [range(order + 1, len(tokens) + 1) for tokens in padded_docs]
    ngram_counts = [
        Counter(
            padded_docs[n][end - k : end]
            for end in ngram_ends[n]
            for k in range(order + 1)
        )
        for n in range(len(rows))
    ]
    corpus_counts = sum(ngram_counts, Counter())
    target_counts = sum(
        (
            doc_counts
            for doc_counts, (doc_id, _) in zip(ngram_counts, rows, strict=True)
            if doc_id in target_ids
        ),
        Counter(),
    )

    def compute_cross_entropy(row_index, counts, target_size):
        tokens = padded_docs[row_index]
        scale = target_size / max(counts[()], 1)
        bits = 0
        for end in ngram_ends[row_index]:
            probability = (scale * counts[tokens[end - 1 : end]] + 1) / (
                target_size + len(vocabulary)
            )
            for length in range(2, order + 1):
                context = (
                    (END_TOKEN,) if end == order + 1 else tokens[end - length : end - 1]
                )
                scaled_count = scale * counts[tokens[end - length : end]]
                probability = (scaled_count + smoothing * probability) / (
                    scale * counts[context] + smoothing
                )
            bits -= math.log2(probability)
        return bits / len(ngram_ends[row_index])

    for row_index, (doc_id, _) in enumerate(rows):
        leave_one_out_counts = (
            target_counts - ngram_counts[row_index]
            if doc_id in target_ids
            else target_counts
        )
        losses = [
            compute_cross_entropy(row_index, counts, leave_one_out_counts[()])
            for counts in (
                leave_one_out_counts,
                corpus_counts - ngram_counts[row_index],
            )
        ]
        yield doc_id, len(ngram_ends[row_index]), *losses, losses[0] - losses[1]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_brute_force_across_blocks(spark, order):
    rng = random.Random(order)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 3000),
                *(generate_text(rng, rng.randint(1, 80)) for _ in range(25)),
            ]
        )
    )
    rows += [*rows[-4:], (None, rows[-1][1]), (None, None)]
    target_ids = [*range(0, 60, 3), 3]
    scorer = CrossEntropyDifference(order, smoothing=2.0, block_tokens=300)
    target_df = make_df(
        spark, "doc_id long", [(doc_id,) for doc_id in [None, *target_ids]]
    )
    actual_df = scorer.score(
        with_conflicting_columns(make_documents_df(spark, rows)), target_df
    )
    assert_rows_equal(actual_df, list(brute_force_scores(rows, target_ids, order, 2.0)))


def test_rare_words_affect_scores_in_large_vocabulary(spark):
    frequent_words = " ".join(f"w{i}" for i in range(70_000))
    rows = list(
        enumerate(["wanted", "wanted", "other", "other", *[frequent_words] * 4])
    )
    target_df = make_df(spark, "doc_id long", [(0,), (4,)])
    scores = dict(
        CrossEntropyDifference()
        .score(make_documents_df(spark, rows), target_df)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] < 0 < scores[3]


def test_varint_encoding_round_trips_counts_of_any_size():
    counts = np.array([0, 127, 128, 2**14 - 1, 2**14, 2**40 + 5, 2**63 - 1, 1])
    offsets = np.array([0, 0, 3, 8, 8])
    assert [
        part.tolist() for part in decode_varints(encode_varints(counts, offsets))
    ] == [counts.tolist(), offsets.tolist()]


def test_scores_are_zero_for_empty_target(spark):
    docs_df = make_documents_df(spark, [(1, "one two"), (2, None)])
    assert_rows_equal(
        CrossEntropyDifference().score(docs_df, docs_df.limit(0)).select("score"),
        [(0.0,), (0.0,)],
    )


def test_held_out_documents_in_target_language_score_lowest(spark, corpus_dirs):
    docs_df = read_table(spark, corpus_dirs["typical"], "documents")
    scores_df = CrossEntropyDifference().score(
        docs_df, docs_df.filter("lang = 'de' AND doc_id % 2 = 0")
    )
    held_out_df = (
        scores_df.filter("doc_id % 2 = 1")
        .join(docs_df, "doc_id")
        .orderBy("score")
        .limit(50)
    )
    assert held_out_df.agg(count_if(col("lang") == "de")).first()[0] >= 45
