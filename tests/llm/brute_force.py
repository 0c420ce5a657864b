"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, combinations

from pyspark.sql import Row
from tokenizers import Tokenizer

DocumentRow = tuple[int | None, str | None]


def split_words(text: str | None) -> list[bytes]:
    """Split text into lowercase words. Using bytes limits lowercasing to A-Z and splitting to ASCII whitespace."""
    return (text or "").encode().lower().split()


def remove_duplicate_spans(
    rows: Sequence[DocumentRow], window_size: int
) -> list[tuple[int | None, bytes, list[tuple[int, int]]]]:
    """Return the document ID, retained bytes and removed spans for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_id_by_substring.setdefault(data[start : start + window_size], doc_id)
    results = []
    for doc_id, data in encoded_rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_substring[data[start : start + window_size]] < doc_id
            ):
                duplicate_mask[start : start + window_size] = b"\x01" * window_size
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                retained_bytes,
                [match.span() for match in re.finditer(b"\x01+", duplicate_mask)],
            )
        )
    return results


def components(
    rows: Sequence[DocumentRow], threshold_percent: int
) -> list[tuple[int | None, int, int | None, bool]]:
    """Return the document ID, shingle count, connected component ID and keep flag for each row."""
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(text)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[start : start + 5])
                    for start in range(max(len(words) - 4, bool(words)))
                },
            )
        )
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        intersection_size = len(left_set & right_set)
        if 100 * intersection_size >= threshold_percent * (
            len(left_set) + len(right_set) - intersection_size
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def pieces(rows: Iterable[DocumentRow], tokenizer: Tokenizer, capacity: int) -> Counter:
    chunk_counts = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunk_counts[
                doc_id,
                chunk_index,
                start,
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            ] += 1
    return chunk_counts


def assert_valid_packing(
    placements: Sequence[Row], expected: Counter, capacity: int
) -> int:
    """Assert that each chunk is packed exactly once with no gaps, overlaps or overflow. Return the sequence count."""
    assert Counter(row[:5] for row in placements) == expected
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *starts, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == starts and end <= capacity
    return len(sequences)
