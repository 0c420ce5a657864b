"""Test tokenization, the genetic bin-packing algorithm and sequence layout."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.bin_evolution import Island
from tillhouse.llm.packing import SequencePacker
from tillhouse.llm.tokens import BroadcastTokenizer


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    fragments = [*" \t\n\u00a0\u0301\x1c'sΣİEe1.,", "<|endoftext|>", "ll"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    texts += [
        " ".join("".join(map(chr, rng.choices(range(0x520), k=3))) for _ in range(5000))
    ]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    broadcast_tokenizer = BroadcastTokenizer(spark, path)
    for _ in range(2):
        token_ids, offsets = broadcast_tokenizer.encode(
            pa.array(["skipped", *texts])[1:]
        )
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]
        assert broadcast_tokenizer.count(pa.array(texts)).tolist() == [
            len(encoding) for encoding in expected
        ]


def test_crossover_copies_well_filled_bins_and_removes_overlapping_bins():
    island = Island(np.array([6, 4, 5, 3, 2, 1]), capacity=10, seed=(0,))
    child = island.inject(
        donor=np.array([0, 0, 1, 1, 1, 2]), receiver=np.array([0, 1, 1, 0, 2, 3])
    )
    assert child[5] == 3
    assert set(island.fills(child)[4:]) == {10}
    assert island.fills(island.best_fit(child)).sum() == 21


def test_evolution_beats_best_fit_decreasing_on_adversarial_input():
    # One long and two short items fill a bin exactly, but best-fit decreasing pairs the long items.
    island = Island(np.array([44, 28, 28] * 30), capacity=100, seed=(1,))
    initial_population = island.founders(4)
    best = island.evolve(initial_population, generations=300, survivors=4)[0]
    assert island.fills(best).max() <= 100
    assert island.cost(best)[0] < island.cost(initial_population[0])[0]


def test_edge_case_packing_is_dense_and_order_independent(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, generate_text(rng, 9000)]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(500)]
    rows = [*enumerate(texts), *[(7, texts[7])] * 40, (None, "no id"), (None, None)]
    packer = SequencePacker(capacity=128, shard_pieces=150)
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    placements = packer.pack(docs_df, vocabulary).collect()

    num_sequences = brute_force.assert_valid_packing(
        placements, brute_force.pieces(rows, tokenizer, 128), 128
    )
    assert num_sequences <= 1.02 * sum(row.length for row in placements) / 128
    assert_rows_equal(
        packer.pack(make_documents_df(spark, rows[::-1]).repartition(5), vocabulary),
        placements,
    )


def test_sequences_contain_document_token_ids(spark, vocabulary, tokenizer):
    rows = [
        (doc_id, generate_text(random.Random(doc_id), 4 * doc_id))
        for doc_id in (0, 1, 2, 3, 3, 20)
    ]
    packer = SequencePacker(capacity=64)
    docs_df = make_documents_df(spark, rows)
    placements_df = packer.pack(docs_df, vocabulary)
    sequences = {
        row.sequence_id: row
        for row in packer.sequences(docs_df, placements_df, vocabulary).collect()
    }
    for row in placements_df.collect():
        token_ids = [*tokenizer.encode(dict(rows)[row.doc_id]).ids, 0]
        assert (
            sequences[row.sequence_id].ids[row.offset :][: row.length]
            == token_ids[row.start :][: row.length]
        )
        assert row.offset in sequences[row.sequence_id].offsets


def test_full_length_chunks_get_their_own_sequences(spark, vocabulary):
    placements_df = SequencePacker(capacity=4).pack(
        make_documents_df(spark, [(1, "a a a a a a a")]), vocabulary
    )
    assert_rows_equal(
        placements_df.select("piece", "sequence_id", "offset"), [(0, 0, 0), (1, 1, 0)]
    )
