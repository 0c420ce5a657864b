"""Exact top-k inner product search using the No Random Access algorithm (NRA; Fagin, Lotem and Naor, PODS 2001).

Each candidate block keeps one list per dimension, sorted by descending magnitude, and scans all lists sequentially.
Scanned entries give each candidate a partial score. An unscanned entry is no larger in magnitude than the next entry
of its list, which gives lower and upper score bounds. A query stops scanning once no candidate outside its top k has
an upper bound that reaches the k-th best lower bound, and full scores are computed only for the top k. Sorting by
magnitude makes the scan order the same for all queries, so the bounds for a batch take two matrix multiplications.

Every query block is searched against every candidate block, and the per-block results are merged for each query.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import (
    flatten_list_column,
    concat_ranges,
    offsets_to_row_indices,
)
from tillhouse.llm.tasks import (
    hash_partition_id,
    get_num_partitions,
    ship_library,
    repartition_and_group,
    materialize_and_clean_shuffle,
)

_SCAN_FRACTIONS = (0.75, 0.875, 0.94, 0.97, 1.0)
_QUERY_BATCH_SIZE = 32
_LONG_BOUND = 1 << 63
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "carry": pa.decimal128(38),
        "rest": pa.int64(),
    }
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    A row is dropped if its id or embedding is null, or if any component cannot be quantized to a 64-bit integer
    because it is null, not finite, or outside -2^63 <= ``scale * x`` < 2^63.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    in_range = forall(
        scaled, lambda x: (x >= -float(_LONG_BOUND)) & (x < float(_LONG_BOUND))
    )
    valid_df = embeddings.where(col("vec_id").isNotNull() & in_range)
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def find_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs have the schema returned by ``quantize_embeddings``. Self-matches are excluded, and ties go to the
    smaller id. Shorter vectors are zero-padded and rows are deduplicated. If an id has several vectors, its highest
    score is used. Ranks are exact for scores of any size; a ``score`` that overflows 64 bits is returned as null.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(queries.sparkSession)
    inputs = [
        materialize_and_clean_shuffle(
            df.select("vec_id", "vector").distinct(), "vectors"
        )
        for df in (queries, candidates)
    ]
    num_query_blocks, num_candidate_blocks = (
        get_num_partitions(df.count(), block_rows) for df in inputs
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        replicated = df.select(
            "*",
            hash_partition_id(num_blocks, "vec_id").alias(block_col),
            other_block_ids.alias(other_block_col),
        )
        return repartition_and_group(replicated, "query_block", "candidate_block")

    query_groups = group_by_block_pair(
        inputs[0],
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = group_by_block_pair(
        inputs[1],
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    block_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k
        ),
        from_arrow_schema(_TOP_K_SCHEMA),
    )
    max_scores = block_top_k.groupBy("query_id", "vec_id").agg(
        F.max(struct("carry", "rest")).alias("exact")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("exact"), "vec_id")
    )
    score = when(col("exact.carry") == 0, col("exact.rest"))
    return max_scores.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    ).where(col("rank") <= k)


class _ScanDepth(NamedTuple):
    """Scan state: ``read`` holds scanned components, zero elsewhere; ``unread`` bounds the magnitude of the rest."""

    read: np.ndarray
    unread: np.ndarray


class SortedLists:
    """Per-dimension sorted lists for one candidate block, scanned lazily to the depth that queries require."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._owners = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._owners, axis=0)
        self._depths: list[_ScanDepth] = []
        self.entries_read = 0

    def contenders(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate row indices of each query's top ``k`` matches; ties go to the lower index."""
        active_queries = np.arange(len(queries))
        active_candidates = np.arange(len(self._values))
        pairs = []
        k = min(k, len(active_candidates))
        for step in range(len(_SCAN_FRACTIONS)):
            read, unread = self._depth(step)
            partial_scores = queries[active_queries] @ read[active_candidates].T
            max_error = np.abs(queries[active_queries]) @ unread[active_candidates].T
            threshold = np.partition(partial_scores - max_error, -k, axis=1)[:, [-k]]
            qualifies = partial_scores + max_error >= threshold
            if step == len(_SCAN_FRACTIONS) - 1:
                is_tied = partial_scores == threshold
                qualifies &= ~is_tied | (
                    is_tied.cumsum(axis=1)
                    <= k - (partial_scores > threshold).sum(axis=1, keepdims=True)
                )
            is_complete = qualifies.sum(axis=1) == k
            rows, columns = qualifies[is_complete].nonzero()
            pairs.append(
                (active_queries[is_complete][rows], active_candidates[columns])
            )
            active_queries = active_queries[~is_complete]
            active_candidates = active_candidates[qualifies[~is_complete].any(axis=0)]
            if not len(active_queries):
                break
        return tuple(np.concatenate(indices) for indices in zip(*pairs, strict=True))

    def _depth(self, step: int) -> _ScanDepth:
        if step == len(self._depths):
            start = self.entries_read
            end = int(_SCAN_FRACTIONS[step] * len(self._values))
            read = self._depths[-1].read.copy() if step else np.zeros_like(self._values)
            np.put_along_axis(
                read, self._owners[start:end], self._values[start:end], axis=0
            )
            # Once a list reaches its zeros, its bound is zero, so scanned and unscanned zeros are equivalent.
            frontier = np.abs(self._values[end : end + 1]).sum(axis=0)
            self._depths.append(_ScanDepth(read, (read == 0) * frontier))
            self.entries_read = end
        return self._depths[step]


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    candidate_block = candidate_block.sort_by("vec_id")
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    results = [np.empty((4, 0), np.int64)]
    if len(query_ids) and len(candidate_ids):
        queries, candidates = np.split(
            _to_exact_matrix(
                [*query_block["vector"].chunks, *candidate_block["vector"].chunks]
            ),
            [len(query_ids)],
        )
        sorted_lists = SortedLists(candidates)
        num_duplicate_ids = len(candidate_ids) - len(np.unique(candidate_ids))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            # Fetch one extra candidate, since the results may include a self-match.
            rows, columns = sorted_lists.contenders(
                queries[start : start + _QUERY_BATCH_SIZE], k + 1 + num_duplicate_ids
            )
            scores = (queries[start + rows] * candidates[columns]).sum(axis=1)
            results.append(
                np.stack(
                    [
                        query_ids[start + rows],
                        candidate_ids[columns],
                        *_split_scores(scores),
                    ]
                )
            )
    pairs = np.concatenate(results, axis=1)
    query_id, vec_id, carry, remainder = pairs[:, pairs[0] != pairs[1]]
    return pa.table([query_id, vec_id, carry.tolist(), remainder], schema=_TOP_K_SCHEMA)


def _split_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each score into ``carry * 2^64 + rest``, where ``rest`` fits in 64 bits. The pairs preserve sort order."""
    if scores.dtype != object:
        return np.zeros(len(scores), np.int64), scores.astype(np.int64)
    carry = (scores + _LONG_BOUND) >> 64
    return carry, scores - (carry << 64)


def _to_exact_matrix(vectors: list[pa.Array]) -> np.ndarray:
    """Stack the vectors as matrix rows, using the fastest dtype that keeps all their inner products exact."""
    components, offsets = flatten_list_column(
        pa.chunked_array([chunk.cast(pa.list_(pa.int64())) for chunk in vectors])
    )
    lengths = np.diff(offsets)
    score_bound = max(
        int(components.max(initial=0)), -int(components.min(initial=0))
    ) ** 2 * int(lengths.max())
    dtype = (
        np.float32
        if score_bound < 1 << 24
        else np.float64 if score_bound < 1 << 53 else object
    )
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, lengths)] = components
    return matrix
