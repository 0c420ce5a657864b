"""Cluster near-duplicate documents: generate candidates with tensored MinHash LSH, then verify on full shingle sets.

Candidate pairs within a bucket are never materialized.

1. Documents with identical shingle sets are deduplicated to one candidate.
2. Table keys are built only from half keys that occur more than once, which eliminates most documents.
3. Each bucket is assigned to the *cell* (candidate group) of its most representative member. This merges the many
   buckets of a duplicate cluster into one or a few cells, so each text is shuffled once per cell instead of once
   per pair or table.
4. Cell members are compared using their symmetric *differences* from a centre set. The distance between two members
   is the sum of their distances to the centre minus twice their shared differences, counted with an inverted index.
5. A small cell runs as one task. In a large cell, most members match the centre directly. Any other match requires
   a shared difference, so only members that have one are compared further, as short lists of shared differences
   partitioned into *tiles* of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    split_batches_by_bytes,
)
from tillhouse.llm.minhash import TensoredBands, compute_shingle_sets, table_keys
from tillhouse.llm.tasks import (
    hash_partition_id,
    ship_library,
    repartition_and_group,
    materialize_and_clean_shuffle,
    add_membership_flag,
)
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import skew_join

Counts = TypeVar("Counts", np.ndarray, Column)

_EDGES_SCHEMA = "doc_id long, leader long"
_BATCH_BYTES = 1 << 20
# Minimum shingle count attributed to each member when estimating task size.
_MIN_WEIGHT = 64


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with ASCII-only case folding. There are no false positives. The false
    negative rate is at most ``miss_rate`` at the threshold and lower for more similar pairs. Each task holds about
    ``tile_shingles`` shingles.

    A text shorter than ``words`` words yields one shingle. Null or blank texts have no shingles and never match.
    Rows sharing an id are treated as one document with the matches of all its texts. Rows with a null id never match.
    """

    percent: int = 80
    words: int = 5
    miss_rate: float = 1e-6
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1 or self.miss_rate <= 0:
            raise ValueError(
                "percent must lie in 1..100, and words and miss_rate must be positive"
            )

    @property
    def bands(self) -> TensoredBands:
        return TensoredBands.reaching(self.percent / 100, self.miss_rate)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

        ``component_id`` is the smallest id in the document's connected component.
        """
        ship_library(documents.sparkSession)
        texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        schema = "doc_id long, n_shingles long, digest binary, half_keys array<long>"
        sketches = materialize_and_clean_shuffle(
            texts.mapInArrow(self._sketch, schema), "sketches"
        )
        by_digest = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
            "digest", "n_shingles", "half_keys"
        )
        distinct_sets = materialize_and_clean_shuffle(
            by_digest.agg(F.min("doc_id").alias("doc_id")), "sets"
        )
        exact_matches = skew_join(
            sketches, distinct_sets.selectExpr("digest", "doc_id AS lowest"), ["digest"]
        )
        edges = self._confirmed_links(
            materialize_and_clean_shuffle(
                _assign_candidate_buckets(distinct_sets), "cells"
            ),
            texts,
        )
        components = find_connected_components(
            edges.union(exact_matches.select("doc_id", "lowest"))
        )

        component = coalesce("lowest", "doc_id")
        return skew_join(
            sketches, components.toDF("doc_id", "lowest"), ["doc_id"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            equal_null("doc_id", component).alias("kept"),
        )

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Deduplicate ``documents``, keeping the distinct rows of each component's smallest id with all columns."""
        id_counts = self.components(documents).groupBy("doc_id", "kept").count()
        duplicates = materialize_and_clean_shuffle(
            id_counts.filter("NOT kept OR count > 1"), "doubtful"
        )
        flagged = add_membership_flag(
            documents.select("doc_id", struct("*").alias("document")),
            duplicates,
            "doc_id",
        )
        deduped = (
            flagged.filter("maybe_listed")
            .join(duplicates.filter("NOT kept"), "doc_id", "left_anti")
            .distinct()
        )
        return flagged.filter("NOT maybe_listed").union(deduped).select("document.*")

    def _confirmed_links(self, cells: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough verified edges within cells to give the same connected components as all matching pairs."""
        texts = (
            add_membership_flag(texts, cells, "doc_id")
            .filter("maybe_listed")
            .select("doc_id", "text")
        )
        texts = materialize_and_clean_shuffle(texts.distinct(), "candidates")
        weights = cells.groupBy("cell").agg(
            F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight")
        )
        members = skew_join(cells, weights, ["cell"])
        is_small = col("weight") <= self.tile_shingles
        small_cells = repartition_and_group(
            members.filter(is_small).select("cell", "doc_id").join(texts, "doc_id"),
            "cell",
        )
        edges = small_cells.applyInArrow(
            lambda cell: self._link_cell(cell), _EDGES_SCHEMA
        )
        large_cells = members.filter(~is_small).select("cell", "doc_id")
        return (
            edges
            if large_cells.isEmpty()
            else edges.union(self._link_large_cells(large_cells, texts))
        )

    def _link_large_cells(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        shingles = texts.join(members, "doc_id", "left_semi").mapInArrow(
            self._shingle, "doc_id long, own array<long>"
        )
        members = materialize_and_clean_shuffle(
            members.join(shingles, "doc_id"), "members"
        )
        centres = (
            members.filter("doc_id = cell")
            .groupBy("cell")
            .agg(F.min("own").alias("centre"))
        )
        diffs = concat(array_except("own", "centre"), array_except("centre", "own"))
        compared = skew_join(members, centres, ["cell"]).withColumn(
            "differences", diffs
        )
        size = F.size("own").cast("long")
        distance = F.size("differences").cast("long")
        is_outlier = self._excess(distance, size + F.size("centre")) > 0
        derived_cols = {
            "version": xxhash64("own"),
            "size": size,
            "distance": distance,
            "is_outside": is_outlier,
        }
        member_cols = ["cell", "doc_id", *derived_cols]
        compared = materialize_and_clean_shuffle(
            compared.withColumns(derived_cols).select(*member_cols, "differences"),
            "differences",
        )

        exploded = compared.select(*member_cols, explode("differences").alias("one"))
        join_keys = ["cell", "one"]
        shared = (
            exploded.groupBy(*join_keys)
            .agg(expr("count(*) > 1 AND any(is_outside) AS matters"))
            .filter("matters")
        )
        grouped = (
            skew_join(exploded, shared, join_keys)
            .groupBy(*member_cols)
            .agg(collect_list("one").alias("differences"))
        )
        # A member's number of unshared differences is a lower bound on its distance to any other member.
        can_match = self.percent * (col("distance") - F.size("differences")) <= (
            100 - self.percent
        ) * col("size")
        tiles = repartition_and_group(
            self._tile_pairs(
                materialize_and_clean_shuffle(grouped.filter(can_match), "differences")
            ),
            "cell",
            "tile",
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: self._link_tile(tile), _EDGES_SCHEMA
        )
        return tile_edges.union(
            compared.filter("NOT is_outside").select("doc_id", "cell")
        )

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Replicate ``members`` so that each one not matching the centre shares a ``tile`` with every other member."""
        is_outlier = col("is_outside")
        n_outer = col("outer")
        n_inner = col("inner")
        weight = least(
            greatest(F.size("differences"), lit(_MIN_WEIGHT)), lit(self.tile_shingles)
        )
        partition_counts = members.groupBy("cell").agg(
            *(
                ceil(F.sum(when(condition, weight).otherwise(0)) / self.tile_shingles)
                .cast("int")
                .alias(name)
                for name, condition in (("outer", is_outlier), ("inner", ~is_outlier))
            )
        )
        partition_id = when(is_outlier, hash_partition_id(n_outer, "doc_id")).otherwise(
            n_outer + hash_partition_id(n_inner, "doc_id")
        )
        partner_ids = sequence(
            lit(0), when(is_outlier, n_outer + n_inner).otherwise(n_outer) - 1
        )
        paired = skew_join(
            members, partition_counts.filter(n_outer > 0), ["cell"]
        ).withColumn("partner", explode(partner_ids))
        tile_id = least(partition_id, "partner").cast("long") * (
            n_outer + n_inner
        ) + greatest(partition_id, "partner")
        is_probe = (partition_id <= col("partner")).alias("probes")
        return paired.select(
            "cell",
            tile_id.alias("tile"),
            is_probe,
            "doc_id",
            "size",
            "distance",
            "differences",
        )

    def _excess(self, distance: Counts, size: Counts) -> Counts:
        """Return a margin that is positive when two sets fall below the similarity threshold.

        ``distance`` is the size of their symmetric difference and ``size`` is the sum of their sizes.
        """
        return (100 + self.percent) * distance - (100 - self.percent) * size

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], self.words)
            keys = self.bands.half_keys(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "half_keys": to_list_array(
                        keys.ravel(), keys.shape[1] * np.arange(len(shingle_sets) + 1)
                    ),
                }
            )

    def _shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], self.words)
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets(np.array([len(hashes) for hashes in shingle_sets])),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "own": shingles})

    def _link_cell(self, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        shingle_sets = compute_shingle_sets(cell["text"], self.words)
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centre = shingles[2 * doc_freqs > len(shingle_sets)]
        diffs = [
            np.setxor1d(hashes, centre, assume_unique=True) for hashes in shingle_sets
        ]
        distances, sizes = (
            np.array([len(hashes) for hashes in rows]) for rows in (diffs, shingle_sets)
        )
        excess = self._excess(distances, sizes)
        probes = np.arange(1, len(shingle_sets))
        return self._spanning_links(
            cell["doc_id"],
            excess,
            np.concatenate(diffs),
            lengths_to_offsets(distances),
            probes,
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        excess = self._excess(tile["distance"].to_numpy(), tile["size"].to_numpy())
        is_probe = tile["probes"].to_numpy()
        return self._spanning_links(
            tile["doc_id"],
            excess,
            *flatten_list_column(tile["differences"]),
            is_probe.nonzero()[0],
        )

    def _spanning_links(
        self,
        ids: pa.ChunkedArray,
        excess: np.ndarray,
        diffs: np.ndarray,
        offsets: np.ndarray,
        probes: np.ndarray,
    ) -> pa.Table:
        """Find all matches for the row indices in ``probes`` and link each member to the first in its component."""
        order = diffs.argsort()
        postings = offsets_to_row_indices(offsets)[order]
        runs = find_run_offsets(diffs[order])
        term_ids = np.empty_like(order)
        term_ids[order] = offsets_to_row_indices(runs)
        roots = np.arange(len(ids))
        for member in probes:
            terms = term_ids[offsets[member] : offsets[member + 1]]
            overlap = np.bincount(
                postings[concat_ranges(runs[terms], runs[terms + 1] - runs[terms])],
                minlength=len(ids),
            )
            is_match = excess + excess[member] <= 2 * (100 + self.percent) * overlap
            is_match[member] = True
            matched_roots = roots[is_match]
            if (matched_roots != roots[member]).any():
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table(
            {"doc_id": ids.take(non_roots), "leader": ids.take(roots[non_roots])}
        )


def _assign_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``cell, doc_id, n_shingles`` rows such that any two sets with a common table key share a cell."""
    half_keys = sketches.select(
        "doc_id", "n_shingles", explode("half_keys").alias("half")
    )
    shared_half_keys = skew_join(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), ["half"]
    )
    candidates = shared_half_keys.groupBy("doc_id", "n_shingles").agg(
        sort_array(collect_set("half")).alias("halves"),
        F.sum("count").alias("agreements"),
    )
    keys = candidates.select(
        "doc_id",
        "n_shingles",
        "agreements",
        explode(table_keys(col("halves"))).alias("key"),
    )
    centre_id = F.max(struct("agreements", "doc_id"))["doc_id"]
    buckets = (
        keys.groupBy("key")
        .agg(centre_id.alias("cell"), count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        skew_join(keys, buckets, ["key"])
        .select("cell", "doc_id", "n_shingles")
        .distinct()
    )
