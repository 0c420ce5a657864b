"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into shards of bounded size and packed independently. Each shard is a representative
sample of the length distribution, so sharding wastes only about half a sequence per shard. Each shard is optimized
with an island-model grouping genetic algorithm, using one Spark group per island. Between epochs, a shuffle migrates
each island's best packing to the next island in a ring. The search shuffles only lengths and bin assignments, never
text or ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    split_batches_by_bytes,
)
from tillhouse.llm.bin_evolution import Island
from tillhouse.llm.tasks import (
    hash_partition_id,
    get_num_partitions,
    ship_library,
    repartition_and_group,
    materialize_and_clean_shuffle,
)
from tillhouse.llm.tokens import BATCH_BYTES, BroadcastTokenizer

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKINGS_SCHEMA = "shard int, island int, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens, appending ``end_id`` to each document.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are packed once per occurrence, and null ids
    are preserved. The result is deterministic for given rows and ``seed``, regardless of row order or partitioning.
    """

    capacity: int = 2048
    end_id: int = 0
    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    generations: int = 25
    population: int = 4
    seed: int = 0

    def pack(self, documents: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
        """Split documents into ``pieces`` and assign each a ``sequence_id`` and an ``offset`` within that sequence."""
        return self.place(self.pieces(documents, tokenizer))

    def pieces(
        self,
        documents: DataFrame,
        tokenizer: BroadcastTokenizer,
        with_ids: bool = False,
    ) -> DataFrame:
        """Tokenize and split documents into ``doc_id, piece, start, length, ids_crc32`` rows.

        Every piece except a document's last has exactly ``capacity`` tokens.
        """

        def split_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                self._cut(batch, tokenizer, with_ids)
                for batch in split_batches_by_bytes(batches, BATCH_BYTES)
            )

        texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        return texts.mapInArrow(
            split_documents,
            f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
        )

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to the rows of ``pieces``."""
        ship_library(pieces.sparkSession)
        copies = pieces.groupBy(*_PIECE_COLUMNS).agg(
            explode(sequence(lit(1), count("*"))).alias("copy")
        )
        pieces = materialize_and_clean_shuffle(copies, "pieces")
        is_short = col("length") < self.capacity
        n_short, n_total = pieces.agg(count_if(is_short), count("*")).first()
        n_shards = get_num_partitions(max(n_short, n_total // 16), self.shard_pieces)
        pieces = pieces.select(
            *_PIECE_COLUMNS,
            hash_partition_id(n_shards, *_PIECE_COLUMNS, "copy").alias("shard"),
        )

        lengths = sort_array(collect_list(when(is_short, col("length").cast("int"))))
        packings = pieces.groupBy("shard").agg(lengths.alias("lengths"))
        packings = packings.withColumn(
            "island", explode(sequence(lit(0), lit(self.islands - 1)))
        )
        for epoch in range(self.epochs):
            packings = self._epoch(packings, epoch)
        cogrouped = (
            pieces.toDF(*pieces.columns)
            .groupBy("shard")
            .cogroup(packings.groupBy("shard"))
        )
        schema = f"{_PIECES_SCHEMA}, sequence_id long, offset long"
        return cogrouped.applyInArrow(
            lambda shard, candidates: self._lay_out(shard, candidates), schema
        )

    def sequences(
        self,
        documents: DataFrame,
        assignments: DataFrame,
        tokenizer: BroadcastTokenizer,
    ) -> DataFrame:
        """Build one training row per ``sequence_id`` in ``assignments``, with token ``ids`` and piece ``offsets``."""
        join_key = struct(*_PIECE_COLUMNS).alias("key")
        tokens = (
            self.pieces(documents, tokenizer, with_ids=True)
            .select(join_key, "ids")
            .dropDuplicates(["key"])
        )
        by_sequence = (
            assignments.select(join_key, "sequence_id", "offset")
            .join(tokens, "key")
            .groupBy("sequence_id")
        )
        sorted_pieces = by_sequence.agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("parts")
        )
        return sorted_pieces.selectExpr(
            "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
        )

    def _cut(
        self, batch: pa.RecordBatch, tokenizer: BroadcastTokenizer, with_ids: bool
    ) -> pa.RecordBatch:
        ids, offsets = tokenizer.encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], self.end_id).astype("<u4", copy=False),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // self.capacity)
        rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            doc_lengths[rows] - piece_indices * self.capacity, self.capacity
        )
        offsets = lengths_to_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * self.capacity,
            "length": lengths,
            "ids_crc32": [zlib.crc32(piece) for piece in np.split(ids, offsets[1:-1])],
        }
        return pa.record_batch(
            columns | {"ids": to_list_array(ids.view("<i4"), offsets)}
            if with_ids
            else columns
        )

    def _epoch(self, packings: DataFrame, epoch: int) -> DataFrame:
        islands = repartition_and_group(packings, "shard", "island")
        return islands.applyInArrow(
            lambda population: self._breed(population, epoch), _PACKINGS_SCHEMA
        )

    def _breed(self, population: pa.Table, epoch: int) -> pa.Table:
        """Evolve one island for one epoch, keeping its survivors and copying the best packing to the next island."""
        shard = population["shard"][0].as_py()
        island_id = population["island"][0].as_py()
        lengths = population["lengths"][0].values.to_numpy()
        island = Island(lengths, self.capacity, (self.seed, shard, island_id, epoch))
        parents = (
            _extract_packings(population) if epoch else island.founders(self.population)
        )
        survivors = island.evolve(parents, self.generations, self.population)
        target_islands = [island_id] * len(survivors) + [(island_id + 1) % self.islands]
        return pa.table(
            {
                "shard": np.full(len(target_islands), shard, np.int32),
                "island": np.array(target_islands, np.int32),
                "lengths": [lengths] * len(target_islands),
                "bins": [
                    packing.astype(np.int32) for packing in (*survivors, survivors[0])
                ],
            }
        )

    def _lay_out(self, pieces: pa.Table, packings: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")]
        )
        lengths = pieces["length"].to_numpy()
        evaluator = Island(
            lengths[lengths < self.capacity], self.capacity, (self.seed,)
        )
        best = min(
            _extract_packings(packings),
            key=lambda packing: (evaluator.cost(packing), packing.tobytes()),
        )
        bins = np.concatenate(
            [best, best.max(initial=-1) + 1 + np.arange(len(lengths) - len(best))]
        )

        order = np.lexsort((-lengths, bins))
        starts = lengths_to_offsets(lengths[order])[:-1]
        bin_offsets = find_run_offsets(bins[order])
        offsets = starts - np.repeat(starts[bin_offsets[:-1]], np.diff(bin_offsets))
        sequence_ids = (pieces["shard"][0].as_py() << 32) + bins[order]
        ordered = pieces.select(_PIECE_COLUMNS).take(order)
        return ordered.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))


def _extract_packings(table: pa.Table) -> list[np.ndarray]:
    bins, offsets = flatten_list_column(table["bins"])
    return np.split(bins.astype(np.int64), offsets[1:-1])
