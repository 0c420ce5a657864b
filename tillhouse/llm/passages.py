"""Partition potentially duplicated text into small shards so that identical byte windows are co-located.

Every window has an *anchor*, a substring selected from the window's content alone, so identical windows have
identical anchors. A window whose anchor occurs in no other document is unique and is dropped. All other windows are
routed to a shard keyed by the text segment where their anchor first occurs. Adjacent windows of duplicated text
therefore usually map to the same shard and are shuffled together as one *passage*.

Hashes are used only for routing. A collision shuffles some extra text but never changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    covering_offsets,
    sliding_uint64,
    flatten_list_column,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
    flatten_text_column,
)
from tillhouse.llm.tasks import get_bucket_ids, build_message_schema, build_messages

HOT_ANCHOR = -1

_UNSHARED = -2
_HOT_ANCHOR_THRESHOLD = 64
_SEGMENT_BYTES = 256
_MAX_PASSAGE_LENGTH = 1 << 14
_CACHED_WINDOWS = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

_ANCHORS_SCHEMA = build_message_schema(
    key="int", stretch="smallint", uses="tinyint", shared="boolean"
)
_SHARDS_SCHEMA = build_message_schema(place="int", shard="long")
_PASSAGES_SCHEMA = "shard long, doc_id long, text binary, home int, offset long"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, each with its source ``row`` and range of window starts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class PassageRouter:
    """Routes ``window``-byte windows to shards, comparing their anchors in ``buckets`` hash buckets.

    With ``sparse``, anchors are about half a window long and each covers about ``window / 3`` consecutive windows.
    Windows around a high-frequency anchor may all differ, which would make the shard size unbounded, so they are
    assigned to ``HOT_ANCHOR`` instead. Without ``sparse``, each window is its own anchor. This is more expensive,
    but each shard then contains only windows that occur in its own segment.
    """

    window: int
    buckets: int
    sparse: bool

    def passages(self, texts: DataFrame) -> DataFrame:
        """Split ``block, doc_id, text, home, offset`` rows into ``shard, doc_id, text, home, offset`` passages.

        ``home`` and ``offset`` locate a text in the corpus. A null offset defaults to the text's byte offset within
        its block, with rows ordered by ``sort_block_rows``.
        """
        requests = texts.groupBy("block").applyInArrow(
            lambda block: self._list_anchors(block), _ANCHORS_SCHEMA
        )
        replies = requests.groupBy("receiver").applyInArrow(
            lambda bucket: self._assign_shards(bucket), _SHARDS_SCHEMA
        )
        # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup derive from texts.
        blocks = (
            texts.toDF(*texts.columns)
            .groupBy("block")
            .cogroup(replies.groupBy("receiver"))
        )
        return blocks.applyInArrow(
            lambda block, shards: self._cut_passages(block, shards), _PASSAGES_SCHEMA
        )

    def _list_anchors(self, block: pa.Table) -> pa.Table:
        block = sort_block_rows(block)
        anchor_runs = self._pieces(*flatten_text_column(block["text"]))
        order = anchor_runs.anchor.argsort()
        offsets = find_run_offsets(anchor_runs.anchor[order])
        first = np.minimum.reduceat(order, offsets[:-1])
        last = np.maximum.reduceat(order, offsets[:-1])
        doc_ids = block["doc_id"].to_numpy()
        return build_messages(
            block["block"][0].as_py(),
            get_bucket_ids(anchor_runs.anchor[first], self.buckets),
            key=anchor_runs.anchor[first].astype(np.int32),
            stretch=(anchor_runs.start[first] // _SEGMENT_BYTES).astype(np.int16),
            uses=np.minimum(np.diff(offsets), _HOT_ANCHOR_THRESHOLD + 1).astype(
                np.int8
            ),
            shared=doc_ids[anchor_runs.row[first]] != doc_ids[anchor_runs.row[last]],
        )

    def _assign_shards(self, requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("sender")
        keys, offsets = flatten_list_column(requests["key"])
        segments, counts, is_shared = (
            flatten_list_column(requests[name])[0]
            for name in ("stretch", "uses", "shared")
        )
        request_rows = offsets_to_row_indices(offsets)
        blocks = requests["sender"].to_numpy()

        order = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        key_counts = np.diff(find_run_offsets(keys[order]))
        order = order[np.repeat(key_counts > 1, key_counts) | is_shared[order]]
        run_offsets = find_run_offsets(keys[order])
        first = order[run_offsets[:-1]]
        shards = blocks[request_rows[first]].astype(np.int64) << 16 | segments[
            first
        ].view(np.uint16)
        if self.sparse:
            shards[
                np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
                > _HOT_ANCHOR_THRESHOLD
            ] = HOT_ANCHOR

        inverse_order = order.argsort()
        matched = order[inverse_order]
        shards = np.repeat(shards, np.diff(run_offsets))[inverse_order]
        positions = (matched - offsets[request_rows[matched]]).astype(np.int32)
        return build_messages(
            requests["receiver"][0].as_py(),
            blocks[request_rows[matched]],
            place=positions,
            shard=shards,
        )

    def _cut_passages(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        block = sort_block_rows(block)
        data, offsets = flatten_text_column(block["text"])
        anchor_runs = self._pieces(data, offsets)
        anchors, anchor_indices = np.unique(anchor_runs.anchor, return_inverse=True)
        positions, reply_offsets = flatten_list_column(replies["place"])
        bucket_starts = np.searchsorted(
            get_bucket_ids(anchors, self.buckets), replies["sender"].to_numpy()
        )
        shards = np.full(len(anchors), _UNSHARED)
        shards[bucket_starts[offsets_to_row_indices(reply_offsets)] + positions] = (
            flatten_list_column(replies["shard"])[0]
        )
        shards = shards[anchor_indices]

        run_offsets = find_run_offsets(
            shards,
            anchor_runs.row,
            (anchor_runs.start - offsets[anchor_runs.row]) // _MAX_PASSAGE_LENGTH,
        )
        is_shared = shards[run_offsets[:-1]] != _UNSHARED
        first = run_offsets[:-1][is_shared]
        last = run_offsets[1:][is_shared] - 1
        rows = anchor_runs.row[first]
        starts = anchor_runs.start[first]
        lengths = anchor_runs.end[last] - starts + self.window - 1
        source_offsets = block["offset"].fill_null(pa.array(offsets[:-1])).to_numpy()
        return pa.table(
            {
                "shard": shards[first],
                "doc_id": block["doc_id"].take(rows),
                "text": to_binary_array(
                    data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
                "home": block["home"].take(rows),
                "offset": source_offsets[rows] + starts - offsets[rows],
            }
        )

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        uint64_view = sliding_uint64(data)
        anchor_starts, length = (
            _mod_minimizers(uint64_view, self.window)
            if self.sparse
            else (np.arange(len(data)), self.window)
        )
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = anchor_starts[1:] != anchor_starts[:-1]
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = is_boundary.nonzero()[0]
        rows = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
        valid_runs = (boundaries[:-1] < start_limits[rows]).nonzero()[0]

        positions = anchor_starts[boundaries[valid_runs]].astype(np.int64)
        hashes = np.zeros(len(valid_runs), np.uint64)
        for offset in covering_offsets(length):
            hashes = mix64(hashes ^ uint64_view[positions + offset])
        return _AnchorRuns(
            rows[valid_runs], boundaries[valid_runs], boundaries[valid_runs + 1], hashes
        )


def sort_block_rows(block: pa.Table) -> pa.Table:
    """Sort a block's rows so that its byte layout is deterministic regardless of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _mod_minimizers(uint64_view: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Return the anchor start for the window at each position, and the anchor length.

    Each window has ``2 * n_candidates`` seeds of five or six bytes. The anchor's offset in the window is that of
    the seed with the smallest hash, modulo ``n_candidates`` (Groot Koerkamp and Pibiri, WABI 2024).
    """
    n_candidates = (window - 4) // 2
    seed_bytes = window + 1 - 2 * n_candidates
    anchor_starts = np.zeros(len(uint64_view), np.int32)
    positions = np.arange(_CACHED_WINDOWS + window, dtype=np.int32)
    for start in range(0, len(uint64_view) - window + 1, _CACHED_WINDOWS):
        min_hashes = (
            uint64_view[start : start + _CACHED_WINDOWS + 2 * n_candidates - 1]
            & LOW_BYTE_MASKS[seed_bytes]
        )
        min_hashes *= HASH_MULTIPLIER
        min_hashes &= ~_LOW_32_BITS_MASK
        min_hashes |= positions[: len(min_hashes)].view(np.uint32)
        span = 1
        while span < 2 * n_candidates:
            step = min(span, 2 * n_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        min_positions = min_hashes.astype(np.int32)
        min_positions -= (
            min_positions - positions[: len(min_positions)] >= n_candidates
        ) * np.int32(n_candidates)
        anchor_starts[start : start + len(min_positions)] = min_positions + start
    return anchor_starts, seed_bytes + n_candidates
