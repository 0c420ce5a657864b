"""Exact substring deduplication across documents using suffix arrays.

A suffix array of the full corpus would not fit on one machine, so ``passages`` partitions the text into small shards
that co-locate identical windows. These are adjacent in the shard's suffix array, and all occurrences outside the
earliest document are removed. Identical passages are deduplicated before the array is built, so text shared by
millions of documents contributes only one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    covering_offsets,
    sliding_uint64,
    to_list_array,
    offsets_to_row_indices,
    find_run_offsets,
    flatten_text_column,
)
from tillhouse.llm.passages import HOT_ANCHOR, PassageRouter, sort_block_rows
from tillhouse.llm.suffix_array import build_suffix_array
from tillhouse.llm.tasks import (
    hash_partition_id,
    get_num_partitions,
    ship_library,
    repartition_and_group,
    materialize_and_clean_shuffle,
)
from tillhouse.operators.joins import skew_join

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_BLOCKS_PER_BUCKET = 4
_BYTES_PER_SPARSE_ANCHOR = 16
_PARTITIONS_PER_BLOCK = 3


def deduplicate_substrings(
    documents: DataFrame,
    window: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove from ``text`` every substring of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``kept`` (the remaining UTF-8 bytes), ``removed`` (the maximal removed
    spans, as byte ranges ``[start, end)``) and ``document`` (a struct of all columns except ``text``). Windows are
    matched against the original input and never cross document boundaries. ``whole_characters`` expands spans to
    character boundaries. A task processes about ``block_bytes`` of text at a time, or a single text if that is longer.

    Null text is treated as empty. Duplicates within one text or between rows with the same id are kept. Rows with a
    null id are excluded from matching and left intact. Empty input produces empty output.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    ship_library(documents.sparkSession)
    metadata = struct(
        *(documents[f"`{name}`"] for name in documents.columns if name != "text")
    )
    rows = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("binary"),
        metadata.alias("document"),
    )
    num_blocks = get_num_partitions(_count_text_bytes(rows), block_bytes)
    rows = rows.withColumn("block", hash_partition_id(num_blocks, "doc_id", "text"))

    passages = _find_candidate_passages(
        rows.drop("document").dropna(subset="doc_id"), window, num_blocks, block_bytes
    )
    duplicate_spans_df = _repeated_spans(
        passages,
        window,
        get_num_partitions(
            _PARTITIONS_PER_BLOCK * _count_text_bytes(passages), block_bytes
        ),
    )
    schema = StructType.fromDDL(f"doc_id long, kept binary, removed {_SPANS_TYPE}").add(
        rows.schema["document"]
    )
    cogrouped = rows.groupBy("block").cogroup(duplicate_spans_df.groupBy("home"))
    return cogrouped.applyInArrow(
        lambda block, spans: _cut(block, spans, whole_characters), schema
    )


def remove_duplicate_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """Replace each ``text`` with the output of ``deduplicate_substrings``, respecting character boundaries."""
    deduped_df = deduplicate_substrings(documents, window, whole_characters=True)
    text = col("kept").cast("string")
    return deduped_df.select(
        *(
            (text if name == "text" else deduped_df.document[name]).alias(name)
            for name in documents.columns
        )
    )


def _count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def _find_candidate_passages(
    rows: DataFrame, window: int, num_blocks: int, block_bytes: int
) -> DataFrame:
    """Shard all text by sparse anchors, then reshard the text around hot anchors by individual window."""
    texts_df = rows.withColumns(
        {"home": col("block"), "offset": lit(None).cast("long")}
    )
    sparse_router = PassageRouter(
        window, get_num_partitions(num_blocks, _BLOCKS_PER_BUCKET), sparse=True
    )
    passages = materialize_and_clean_shuffle(
        sparse_router.passages(texts_df), "passages"
    )

    hot_df = passages.filter(col("shard") == HOT_ANCHOR)
    num_blocks = get_num_partitions(
        _BYTES_PER_SPARSE_ANCHOR * _count_text_bytes(hot_df), block_bytes
    )
    dense_router = PassageRouter(
        window, get_num_partitions(num_blocks, _BLOCKS_PER_BUCKET), sparse=False
    )
    resharded_df = materialize_and_clean_shuffle(
        dense_router.passages(
            hot_df.withColumn("block", hash_partition_id(num_blocks, "home", "offset"))
        ),
        "passages",
    )
    return passages.filter(col("shard") != HOT_ANCHOR).unionByName(
        resharded_df.withColumn("shard", bitwise_not("shard"))
    )


def _repeated_spans(passages: DataFrame, window: int, lots: int) -> DataFrame:
    """Return the spans to remove, as ``start`` and ``end`` byte offsets within block ``home``. Spans may overlap."""
    digest = unhex(sha2("text", 256))
    distinct_df = passages.groupBy("shard", "text").agg(
        F.min("doc_id").alias("first_id")
    )
    grouped = repartition_and_group(
        distinct_df.withColumn("lot", hash_partition_id(lots, "shard")).withColumn(
            "digest", digest
        ),
        "lot",
    )
    matches_df = grouped.applyInArrow(
        lambda partition: _find_duplicate_spans(partition, window),
        f"digest binary, first_id long, spans {_SPANS_TYPE}",
    )

    full_span = struct(
        lit(0).cast("long").alias("start"),
        octet_length("text").cast("long").alias("end"),
    )
    occurrences_df = passages.select(
        "doc_id", "home", "offset", digest.alias("digest"), full_span.alias("whole")
    )
    spans = when(col("doc_id") > col("first_id"), array("whole")).otherwise(
        col("spans")
    )
    duplicate_spans_df = skew_join(occurrences_df, matches_df, ["digest"]).select(
        "home", "offset", inline(spans)
    )
    return duplicate_spans_df.select(
        "home", *((col("offset") + col(name)).alias(name) for name in ("start", "end"))
    )


def _find_duplicate_spans(partition: pa.Table, window: int) -> pa.Table:
    """For each passage, find the spans covered by windows that also occur in a passage with a smaller ``first_id``."""
    partition = partition.sort_by("shard")
    data, text_offsets = flatten_text_column(partition["text"])
    suffixes = build_suffix_array(
        data,
        text_offsets,
        offsets_to_row_indices(find_run_offsets(partition["shard"].to_numpy())),
    )
    row_indices = offsets_to_row_indices(text_offsets)[suffixes]
    has_full_window = suffixes + window <= text_offsets[1:][row_indices]
    suffixes = suffixes[has_full_window]
    doc_ids = partition["first_id"].to_numpy()[row_indices[has_full_window]]

    uint64_windows = sliding_uint64(data).copy()
    is_run_start = np.zeros(len(suffixes) + 1, bool)
    for offset in covering_offsets(window):
        is_run_start[find_run_offsets(uint64_windows[offset:][suffixes])] = True
    run_offsets = is_run_start.nonzero()[0]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, run_offsets[:-1]), np.diff(run_offsets)
    )
    starts = np.sort(suffixes[doc_ids > min_doc_ids])
    spans = _group_spans_by_text(
        *_merge_spans(starts, starts + window, text_offsets), text_offsets
    )
    return pa.table(
        {
            "digest": partition["digest"],
            "first_id": partition["first_id"],
            "spans": spans,
        }
    )


def _cut(block: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    block = sort_block_rows(block)
    spans = spans.sort_by("start")
    data, text_offsets = flatten_text_column(block["text"])
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[text_offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    starts, ends = _merge_spans(starts, ends, text_offsets)

    segment_offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    is_kept = np.repeat(
        np.arange(len(segment_offsets) - 1) % 2 == 0, np.diff(segment_offsets)
    )
    kept = to_binary_array(
        data[is_kept],
        text_offsets
        - lengths_to_offsets(ends - starts)[np.searchsorted(starts, text_offsets)],
    )
    removed = _group_spans_by_text(starts, ends, text_offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "kept": kept,
            "removed": removed,
            "document": block["document"],
        }
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Spans must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    group_ids = np.zeros(len(starts), np.int64)
    np.cumsum(starts[1:] > running_max_end[:-1], out=group_ids[1:])
    run_offsets = find_run_offsets(
        group_ids, offsets_to_row_indices(np.searchsorted(starts, text_offsets))
    )
    return starts[run_offsets[:-1]], running_max_end[run_offsets[1:] - 1]


def _group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[offsets_to_row_indices(span_offsets)]
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        span_offsets,
    )
