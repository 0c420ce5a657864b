"""Helpers for partitioning work into bounded-size groups and exchanging arrays between them through Spark's shuffle.

A corpus has about as many n-grams as words, and shuffling one row per n-gram would cost more than the computation.
Instead, each *block* of documents deduplicates its keys and sends each *bucket* of the key space a single row of
arrays, a *message*. The bucket replies to each block with one message. Even a hot key therefore reaches its bucket
only once per block.
"""

from __future__ import annotations

import io
import math
import zipfile
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import to_list_array, find_run_offsets
from tillhouse.session import materialize, create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BITMAP_WORDS = 1 << 20
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors. If it runs from an archive, ``--py-files`` has already shipped it."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(path, path.relative_to(_PACKAGE_DIR.parent))
    folder = create_scratch_folder(spark, "library")
    folder.write_file(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").uri)
    _shipped_contexts.add(spark.sparkContext)


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and immediately delete its shuffle files, which may hold the entire corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed for ``total_size``, or 1 if it is zero or null (a sum over no rows)."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def hash_partition_id(num_partitions: int | Column, *keys: Column | str) -> Column:
    """Hash ``keys`` to an id in ``[0, num_partitions)``. Deterministic, so task retries partition rows identically."""
    return pmod(xxhash64(*keys), lit(num_partitions)).cast("int")


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def get_bucket_ids(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its upper 32 bits, so sorted hashes are also sorted by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def build_message_headers(
    sender: int, receivers: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return ``receiver`` and ``sender`` columns with one row per run of equal ``receivers``, plus the run offsets."""
    offsets = find_run_offsets(receivers)
    return {
        "receiver": receivers[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender, np.int32),
    }, offsets


def build_messages(
    sender: int, receivers: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Build one row per run of equal ``receivers``, with ``receiver``, ``sender`` and a list column per field."""
    headers, offsets = build_message_headers(sender, receivers)
    return pa.table(
        headers
        | {name: to_list_array(values, offsets) for name, values in fields.items()}
    )


def build_message_schema(**fields: str) -> str:
    return ", ".join(
        [
            "receiver int",
            "sender int",
            *(f"{name} array<{element_type}>" for name, element_type in fields.items()),
        ]
    )


def add_membership_flag(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add ``maybe_listed``, which is true for every row whose ``key`` is in ``lookup_df``, plus a few false positives.

    This Bloom-style prefilter lets the remaining rows skip the shuffle of an exact join. The lookup keys are hashed
    into a broadcast bitmap capped at ``_BITMAP_WORDS`` words; a fuller bitmap only raises the false positive rate.
    """
    key_hash = xxhash64(col(key).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("word"), "left")
    return joined_df.select(
        *df.columns,
        (zeroifnull("bits").bitwiseAND(bit_mask) != 0).alias("maybe_listed"),
    )
