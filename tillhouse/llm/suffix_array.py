"""Non-recursive suffix array construction by Lyndon grouping (GSACA; Baier, CPM 2016).

The *Lyndon prefix* of a suffix extends to the next smaller suffix. Phase one groups suffixes by Lyndon prefix. It
starts by grouping on the first byte and processes the groups in descending order. The current group's prefix is
complete, so it is appended to the prefix of each member's previous smaller suffix, and those suffixes move to a new
group just above their old one. Phase two processes the same groups in ascending order and sorts each by the ranks
of the suffixes that follow the prefix, which are already known (Bertram, Ellert and Fischer, ESA 2021).

Groups depend on each other, so building a single suffix array cannot be vectorized. The work is instead vectorized
across independent *shards*: each step processes the next group of every shard.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import concat_ranges, find_run_offsets


class _RefinementStep(NamedTuple):
    """The members of one group per shard. Each is ``repeats`` copies of its prefix followed by the suffix ``rest``."""

    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


class _SuffixGroups:
    """Stores each group of suffixes in contiguous array slots. A group's id is the index of its first slot."""

    def __init__(self, keys: np.ndarray) -> None:
        self.suffix_at = np.argsort(keys, kind="stable").astype(np.int32)
        self.slot_of, self.group_of, self.end_of = (
            np.empty(len(keys), np.int32) for _ in range(3)
        )
        offsets = find_run_offsets(keys[self.suffix_at])
        self.slot_of[self.suffix_at] = np.arange(len(keys))
        self.group_of[self.suffix_at] = np.repeat(offsets[:-1], np.diff(offsets))
        self.end_of[offsets[:-1]] = offsets[1:]

    def promote(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        """Move ``suffixes`` to the end of their groups and split them into one new group per count, in ascending order."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | counts
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        old_groups = keys >> 32
        offsets = find_run_offsets(old_groups)
        source_groups = old_groups[offsets[:-1]]
        moved_counts = offsets[1:] - offsets[:-1]
        self.end_of[source_groups] -= moved_counts
        target_slots = concat_ranges(self.end_of[source_groups], moved_counts)

        offsets = find_run_offsets(keys)
        new_groups = target_slots[offsets[:-1]]
        sizes = offsets[1:] - offsets[:-1]
        source_slots = self.slot_of[suffixes]
        target_suffixes = self.suffix_at[target_slots]
        free_slots = source_slots[source_slots < self.end_of[old_groups]]
        self.group_of[suffixes] = -1
        displaced = target_suffixes[self.group_of[target_suffixes] >= 0]
        self.suffix_at[free_slots], self.slot_of[displaced] = displaced, free_slots
        self.suffix_at[target_slots], self.slot_of[suffixes] = suffixes, target_slots
        self.group_of[suffixes] = new_groups.repeat(sizes)
        self.end_of[new_groups] = new_groups + sizes


def build_suffix_array(
    data: np.ndarray, text_offsets: np.ndarray, shard_ids: np.ndarray
) -> np.ndarray:
    """Return the positions in ``data``, sorted by shard and then by the suffix starting at each position.

    ``shard_ids`` gives the shard of each text and must ascend from 0 without gaps. A suffix stops at the end of its
    text, and ties between equal suffixes are broken by text order.
    """
    if not len(data):
        return np.empty(0, np.int64)
    # Delimit each text with sentinels, which sort below every byte and among themselves by position.
    symbols = np.insert(data.astype(np.int32) + 1, text_offsets, 0)
    is_byte = symbols > 0
    symbols[1:] += np.repeat(
        257 * shard_ids.astype(np.int32), np.diff(text_offsets) + 1
    )
    groups = _SuffixGroups(symbols)

    shard_offsets = find_run_offsets(shard_ids)
    shard_ends = (text_offsets[shard_offsets] + shard_offsets + 1)[1:]
    steps = _group_by_lyndon_prefix(
        groups, is_byte, shard_ends - np.diff(text_offsets[shard_offsets]), shard_ends
    )
    _induce_suffix_order(groups, steps)
    return (np.cumsum(is_byte) - 1)[groups.suffix_at[is_byte[groups.suffix_at]]]


def _group_by_lyndon_prefix(
    groups: _SuffixGroups,
    is_byte: np.ndarray,
    shard_starts: np.ndarray,
    ends: np.ndarray,
) -> list[_RefinementStep]:
    """Refine the groups in each shard's slot range ``[shard_starts, ends)``, in descending order."""
    # Unprocessed suffixes form a doubly linked list. Members of the highest group are the largest remaining suffixes,
    # so their neighbours outside the group are their previous and next smaller suffixes.
    prev_suffix = np.arange(-1, len(is_byte) - 1, dtype=np.int32)
    next_suffix = prev_suffix + 2
    steps = []
    while (is_active := ends > shard_starts).any():
        shard_starts = shard_starts[is_active]
        ends = ends[is_active]
        group_starts = groups.group_of[groups.suffix_at[ends - 1]]
        members = np.sort(
            groups.suffix_at[concat_ranges(group_starts, ends - group_starts)]
        )
        predecessors = prev_suffix[members]
        is_run_start = np.ones(len(members) + 1, bool)
        is_run_start[1:-1] = predecessors[1:] != members[:-1]
        run_offsets = is_run_start.nonzero()[0]
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        prev_smaller = predecessors[run_offsets[:-1]]
        next_smaller = next_suffix[members[run_offsets[1:] - 1]]
        next_suffix[prev_smaller], prev_suffix[next_smaller] = (
            next_smaller,
            prev_smaller,
        )

        repeats = run_offsets[1:].repeat(run_lengths) - np.arange(len(members))
        steps.append(
            _RefinementStep(
                members, repeats.astype(np.int32), next_smaller.repeat(run_lengths)
            )
        )
        is_extendable = is_byte[prev_smaller]
        groups.promote(prev_smaller[is_extendable], run_lengths[is_extendable])
        ends = group_starts
    return steps


def _induce_suffix_order(groups: _SuffixGroups, steps: list[_RefinementStep]) -> None:
    """Assign each group's members to their final slots, processing groups in ascending order."""
    for members, repeats, next_smaller in reversed(steps):
        group_starts = groups.group_of[members]
        offsets = find_run_offsets(group_starts)
        slots = concat_ranges(group_starts[offsets[:-1]], offsets[1:] - offsets[:-1])
        # A member's repeat count never exceeds its group size, so the sort keys of different groups cannot overlap.
        keys = (group_starts + repeats).astype(np.int64) << 32 | groups.slot_of[
            next_smaller
        ]
        sorted_members = members[keys.argsort(kind="stable")]
        groups.suffix_at[slots], groups.slot_of[sorted_members] = sorted_members, slots
