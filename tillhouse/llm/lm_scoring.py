"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models are trained: a target model on the target documents and a background model on the whole corpus. They
share their vocabulary, order and smoothing, and background counts are scaled to the target size, so they differ only
in training text. A document that the target model predicts better than the background model resembles the target.

Neither the vocabulary nor the models are ever pruned, collected or broadcast. Each block of documents shuffles its
distinct n-grams and their counts to hash buckets, which return the corpus-wide counts; see ``tasks``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    decode_varints,
    offsets_to_row_indices,
    mix64,
    split_batches_by_bytes,
    flatten_text_column,
    encode_varints,
    hash_words,
)
from tillhouse.llm.tasks import (
    build_message_headers,
    get_bucket_ids,
    hash_partition_id,
    get_num_partitions,
    ship_library,
    materialize_and_clean_shuffle,
)

_END_TOKEN_HASH = ~np.uint64(0)
# Number of low-order hash bytes that identify an n-gram within its bucket. The high-order bytes select the bucket.
_KEY_BYTES = 6
_BATCH_BYTES = 4 << 20
_MODELS = ("target", "corpus")
_COUNTS_SCHEMA = "receiver int, sender int, target binary, corpus binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double"
)


class _NgramBlock(NamedTuple):
    """N-grams for a block of documents. ``grams[n - 1]`` holds each token's n-gram index into the sorted ``hashes``."""

    doc_ids: pa.ChunkedArray
    in_target: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class CrossEntropyDifference:
    """Scores documents with n-gram models of the given ``order``.

    Each order is smoothed towards the next lower one with ``smoothing`` pseudocounts. The vocabulary is every word in
    the corpus, after ASCII lowercasing and splitting on ASCII whitespace. N-grams are identified by hash; even with
    10^13 n-grams, fewer than one in a million collides. Each task holds about ``block_tokens`` tokens at a time.
    """

    order: int = 2
    smoothing: float = 1000.0
    block_tokens: int = 750_000

    def __post_init__(self) -> None:
        if min(self.order, self.smoothing, self.block_tokens) <= 0:
            raise ValueError("order, smoothing and block_tokens must be positive")

    def score(self, documents: DataFrame, target: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens``, both losses in bits per token, and their difference ``score`` for each row.

        ``target`` lists the ``doc_id`` of the target documents. Lower scores indicate greater similarity to the target.
        Scoring is leave-one-out: a row's own counts are excluded from both models, so target rows have no advantage.

        An end token is appended to every text, so a null or empty text has one token. Duplicate rows are all counted.
        A row with a null ID is never in the target. With no target text, both models are uniform and all scores are 0.
        Other columns are ignored, and empty input produces empty output.
        """
        ship_library(documents.sparkSession)
        text_col = coalesce(col("text").cast("string"), lit("")).alias("text")
        texts = documents.select(col("doc_id").cast("long"), text_col)
        vocab_size, n_tokens = _count_corpus_tokens(texts)
        n_blocks = get_num_partitions(n_tokens, self.block_tokens)

        # Route target IDs to their documents' blocks as rows with null text to avoid joining the text data.
        target_ids = target.select(col("doc_id").cast("long")).dropna().distinct()
        combined = texts.unionByName(target_ids, allowMissingColumns=True)
        combined = combined.withColumn(
            "block", hash_partition_id(n_blocks, coalesce("doc_id", xxhash64("text")))
        )
        requests = combined.groupBy("block").applyInArrow(
            lambda block: self._count(block, n_blocks), f"{_COUNTS_SCHEMA}, key binary"
        )
        totals = requests.groupBy("receiver").applyInArrow(
            _aggregate_ngram_counts, _COUNTS_SCHEMA
        )
        cogrouped = (
            combined.toDF(*combined.columns)
            .groupBy("block")
            .cogroup(totals.groupBy("receiver"))
        )
        losses = cogrouped.applyInArrow(
            lambda block, responses: self._losses(block, responses, vocab_size),
            _SCORES_SCHEMA,
        )
        return losses.withColumn("score", col("target_loss") - col("background_loss"))

    def _read(self, rows: pa.Table) -> _NgramBlock:
        """Extract a block's n-grams. Hash 0 sorts first and represents the empty n-gram, counted once per token."""
        texts = rows.filter(rows["text"].is_valid())
        target_ids = rows.filter(rows["text"].is_null())
        in_target = pc.is_in(
            texts["doc_id"], target_ids["doc_id"].combine_chunks()
        ).to_numpy()
        tokens, offsets = _hash_tokens(texts["text"].combine_chunks())
        ngram_hashes = [np.zeros_like(tokens)]
        padding = np.zeros(1, np.uint64)
        for _ in range(self.order):
            # Left-pad each text's context with end tokens.
            contexts = np.roll(ngram_hashes[-1], 1)
            contexts[offsets[:-1]] = padding
            ngram_hashes.append(_extend_ngram_hashes(contexts, tokens))
            padding = _extend_ngram_hashes(padding, _END_TOKEN_HASH)
        hashes, inverse = np.unique(
            np.concatenate([np.zeros(1, np.uint64), *ngram_hashes[1:]]),
            return_inverse=True,
        )
        return _NgramBlock(
            texts["doc_id"],
            in_target,
            offsets,
            inverse[1:].reshape(self.order, len(tokens)),
            hashes,
        )

    def _count(self, rows: pa.Table, n_buckets: int) -> pa.Table:
        """Count a block's n-grams and return one message per destination bucket, with keys and per-model counts."""
        block = self._read(rows)
        messages, offsets = build_message_headers(
            rows["block"][0].as_py(), get_bucket_ids(block.hashes, n_buckets)
        )
        in_target = np.repeat(block.in_target, np.diff(block.bounds))
        for model, ngrams in zip(
            _MODELS, (block.grams[:, in_target], block.grams), strict=True
        ):
            counts = np.bincount(ngrams.ravel(), minlength=len(block.hashes))
            counts[0] = ngrams.shape[1]
            messages[model] = encode_varints(counts, offsets)
        keys = block.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        return pa.table(
            messages | {"key": to_binary_array(keys.ravel(), _KEY_BYTES * offsets)}
        )

    def _losses(self, rows: pa.Table, responses: pa.Table, vocab_size: int) -> pa.Table:
        block, responses = self._read(rows), responses.sort_by("sender")
        target_counts, corpus_counts = (
            decode_varints(responses[model])[0] for model in _MODELS
        )
        lengths = np.diff(block.bounds)
        doc_idx = offsets_to_row_indices(block.bounds)
        doc_counts = [
            _count_occurrences_in_document(ngrams, doc_idx) for ngrams in block.grams
        ]
        target_size = target_counts[0] - lengths * block.in_target

        def compute_loss(counts: np.ndarray, in_model: np.ndarray) -> np.ndarray:
            n_tokens = counts[0] - lengths * in_model
            scale, in_model = (target_size / np.maximum(n_tokens, 1))[
                doc_idx
            ], in_model[doc_idx]
            scaled_counts = [
                scale * (counts[ngrams] - doc_count * in_model)
                for ngrams, doc_count in zip(block.grams, doc_counts, strict=True)
            ]
            probs = (scaled_counts[0] + 1) / (target_size[doc_idx] + vocab_size)
            for lower_order, higher_order in pairwise(scaled_counts):
                context_counts = np.roll(lower_order, 1)
                context_counts[block.bounds[:-1]] = scaled_counts[0][
                    block.bounds[1:] - 1
                ]
                probs = (higher_order + self.smoothing * probs) / (
                    context_counts + self.smoothing
                )
            return -np.add.reduceat(np.log2(probs), block.bounds[:-1]) / lengths

        losses = compute_loss(target_counts, block.in_target), compute_loss(
            corpus_counts, np.ones(len(lengths), bool)
        )
        return pa.table(
            [block.doc_ids, lengths, *losses],
            ["doc_id", "n_tokens", "target_loss", "background_loss"],
        )


def _count_corpus_tokens(texts: DataFrame) -> tuple[int, int]:
    """Return the vocabulary size and the total token count."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            tokens, counts = np.unique(
                _hash_tokens(batch["text"])[0].view(np.int64), return_counts=True
            )
            yield pa.record_batch({"token": tokens, "uses": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_partition_tokens, "token long, uses long"
    )
    vocabulary = partial_counts.groupBy("token").agg(F.sum("uses").alias("uses"))
    return tuple(
        materialize_and_clean_shuffle(
            vocabulary.selectExpr("count(*) AS kinds", "zeroifnull(sum(uses)) AS uses"),
            "size",
        ).first()
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, with the end token appended to each text."""
    word_hashes, offsets = hash_words(texts)
    return np.insert(word_hashes, offsets[1:], _END_TOKEN_HASH), offsets + np.arange(
        len(offsets)
    )


def _extend_ngram_hashes(
    contexts: np.ndarray, tokens: np.ndarray | np.uint64
) -> np.ndarray:
    """Return the hashes of the n-grams formed by appending one token to each context."""
    return mix64(contexts * HASH_MULTIPLIER + tokens)


def _aggregate_ngram_counts(asked: pa.Table) -> pa.Table:
    """Sum n-gram counts across all blocks and return the totals for each request, preserving its key order."""
    keys = np.pad(
        flatten_text_column(asked["key"])[0].reshape(-1, _KEY_BYTES),
        [(0, 0), (0, 8 - _KEY_BYTES)],
    )
    inverse = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)[1]
    responses = {"receiver": asked["sender"], "sender": asked["receiver"]}
    for model in _MODELS:
        counts, offsets = decode_varints(asked[model])
        responses[model] = encode_varints(
            np.bincount(inverse, counts).astype(np.int64)[inverse], offsets
        )
    return pa.table(responses)


def _count_occurrences_in_document(
    ngrams: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    _, inverse, counts = np.unique(
        doc_idx << 32 | ngrams, return_inverse=True, return_counts=True
    )
    return counts[inverse]
