"""Word shingles and tensored MinHash banding (Andoni and Indyk, 2006).

Standard LSH banding computes separate minhashes for every hash table. Here each text gets a few *half keys*, each
derived from its own small collection of minhashes, and every pair of half keys forms the key of one table. ``m``
collections therefore yield ``m * (m - 1) / 2`` tables, and two texts collide in some table if and only if at least
two of their half keys match.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, transform, xxhash64

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    ArrowColumn,
    find_run_offsets,
    mix64,
    hash_words,
)

_CACHED_SHINGLES = 2048


@dataclass(frozen=True)
class TensoredBands:
    collections: int
    hashes_each: int = 3

    @classmethod
    def reaching(cls, similarity: float, miss_rate: float) -> TensoredBands:
        """Return the smallest banding whose false negative rate at this Jaccard similarity is at most ``miss_rate``."""
        return next(
            bands
            for bands in map(cls, count(2))
            if bands.miss_rate(similarity) <= miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate: the probability that fewer than two half keys match."""
        p_match = similarity**self.hashes_each
        return (1 - p_match) ** (self.collections - 1) * (
            1 - p_match + self.collections * p_match
        )

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of half keys per shingle set."""
        multipliers = mix64(
            np.arange(1, self.collections * self.hashes_each + 1, dtype=np.uint64)
        ) | np.uint64(1)
        minhashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _CACHED_SHINGLES):
                permuted = np.multiply.outer(
                    multipliers, shingles[start : start + _CACHED_SHINGLES]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        keys = np.zeros((len(shingle_sets), self.collections), np.uint64)
        for hash_index in range(self.hashes_each):
            keys = mix64(keys ^ minhashes[:, hash_index :: self.hashes_each])
        return keys.view(np.int64)


def table_keys(half_keys: Column) -> Column:
    """Build one LSH table key for each pair in a sorted array of half keys."""

    def pair_with_preceding(key: Column, index: Column) -> Column:
        return transform(
            F.slice(half_keys, 1, index),
            lambda preceding_key: xxhash64(preceding_key, key),
        )

    return flatten(transform(half_keys, pair_with_preceding))


def compute_shingle_sets(texts: ArrowColumn, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    A non-blank text with fewer than ``size`` words yields a single shingle.
    """
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], size - 1), 0)
    shingles = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
    for word_index in range(size):
        shingles ^= word_hashes[word_index : word_index + len(shingles)]
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    starts = offsets[:-1] + (size - 1) * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [hashes[find_run_offsets(hashes)[:-1]] for hashes in sorted_shingles]
