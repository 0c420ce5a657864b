"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays are stored as flat ``values`` plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_VARINT_LIMITS = 1 << 7 * np.arange(1, 9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column. Nulls are treated as empty lists."""
    return pc.list_flatten(column).to_numpy(False), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def flatten_text_column(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_text_column``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as varints (seven bits per byte), so small values take one byte."""
    lengths = np.searchsorted(_VARINT_LIMITS, values, side="right") + 1
    data = (np.repeat(values, lengths) >> 7 * concat_ranges(0, lengths)).astype(
        np.uint8
    ) | 0x80
    byte_offsets = lengths_to_offsets(lengths)
    data[byte_offsets[1:] - 1] &= 0x7F
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of varints into values and offsets. Inverse of ``encode_varints``."""
    data, offsets = flatten_text_column(column)
    byte_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    payloads = (data & 0x7F).astype(np.int64) << 7 * concat_ranges(
        0, np.diff(byte_offsets)
    )
    return np.diff(lengths_to_offsets(payloads)[byte_offsets]), np.searchsorted(
        byte_offsets, offsets
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def covering_offsets(length: int) -> list[int]:
    """Return the offsets of 8-byte reads that cover exactly ``length`` bytes. Requires ``length >= 8``."""
    return [*range(0, length - 8, 8), length - 8]


def hash_words(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets. Text is ASCII-lowercased and split on ASCII whitespace."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    data, offsets = flatten_text_column(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.diff(is_whitespace, prepend=True).nonzero()[0]
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    windows = sliding_uint64(data)
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_idx = (lengths > 8).nonzero()[0]
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[word_idx] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(chunks) + chunk_offsets.view(np.uint64)))
    return hashes, np.searchsorted(starts, offsets)
