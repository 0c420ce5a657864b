"""Format conversations as training windows that fit a token budget.

A window contains the system turn, limited history and as many new turns as fit, with boundaries found from prefix sums
of token counts. The loss mask covers only new assistant turns, so each response is trained on exactly once.

Very long conversations are split into *sections* that are formatted by separate tasks. Splitting needs only turn
numbers, so the text is shuffled once; only rows with duplicate turn numbers must first be ordered by their text. Each
section also receives the conversation's first turn and the immediately preceding turns as context.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import chat_template as template
from tillhouse.llm.arrays import split_batches_by_bytes
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.tokens import BATCH_BYTES, BroadcastTokenizer
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import sum_after, sum_before, add_running_aggregates
from tillhouse.session import materialize

_WINDOWS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "repeated_turns": pa.int32(),
        "n_tokens": pa.int64(),
        "is_last": pa.bool_(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_DIGESTS_OR_WINDOWS_SCHEMA = pa.schema(
    {"digest": pa.struct(_DIGESTS_SCHEMA), "window": pa.struct(_WINDOWS_SCHEMA)}
)
_ROWS_PER_BATCH = 500


class _Turn(NamedTuple):
    """A turn with escaped role and text. ``goes_on`` is true for all but the last turn of a split conversation."""

    conv_id: int | None
    section: int
    borrowed: bool
    goes_on: bool
    role: str
    text: str
    tokens: int


@dataclass(frozen=True)
class ChatWindowBuilder:
    """Builds windows of up to ``budget`` tokens, with overlap limited by ``history_turns`` and ``history_tokens``.

    A conversation's first turn is included in every window if its role is ``system``. Turns are never truncated or
    dropped: one that does not fit with the system turn gets its own window, whose ``n_tokens`` exceeds the budget.

    A null role or text is treated as empty. Rows are ordered by ``turn``, nulls last, then by role and text;
    duplicates are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """

    budget: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must lie in 0..section_turns - 1")

    def format(
        self, conversations: DataFrame, tokenizer: BroadcastTokenizer
    ) -> DataFrame:
        """Return each window's ``text``, ``n_tokens`` and ``loss_spans``, sequenced by ``conv_id, section, window``.

        Spans are character offsets ``[start, end)``. The first ``repeated_turns`` turns are context from earlier
        windows. ``is_last`` marks the final window of a conversation.
        """
        text_cols = (
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        )
        turns = conversations.select(col("conv_id").cast("long"), "turn", *text_cols)
        context_end = (
            f"before + IF(before = 0, after, least(after, {self.history_turns}))"
        )
        first_section = f"before div {self.section_turns}"
        last_section = f"({context_end}) div {self.section_turns}"
        exploded = self._numbered(turns).selectExpr(
            "*", f"explode(sequence({first_section}, {last_section})) AS section"
        )
        exploded = exploded.selectExpr(
            *turns.columns,
            "section",
            f"section > {first_section} AS borrowed",
            "after > 0 AS goes_on",
        )
        order = [
            "conv_id",
            "section",
            desc("borrowed"),
            asc_nulls_last("turn"),
            "role",
            "text",
            desc("goes_on"),
        ]

        def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            sections = groupby(
                _tokenize_turns(batches, tokenizer),
                lambda turn: (turn.conv_id, turn.section),
            )
            return (
                window
                for _, section in sections
                for window in self._windows(list(section))
            )

        return _map_batches_to_rows(
            exploded.repartition("conv_id", "section").sortWithinPartitions(*order),
            format_partition,
            _WINDOWS_SCHEMA,
        )

    def _numbered(self, turns: DataFrame) -> DataFrame:
        """Add the row counts ``before`` and ``after`` each row in its conversation; both are 0 if no split is needed."""
        turn_keys = turns.select(
            struct("conv_id").alias("conversation"), "conv_id", "turn"
        )
        long_convs = (
            turn_keys.groupBy("conversation")
            .count()
            .where(col("count") > self.section_turns)
            .drop("count")
        )
        counts = (
            skew_join(turn_keys, long_convs, ["conversation"])
            .groupBy("conv_id", "turn")
            .count()
        )
        n_rows = col("count")
        order = [isnull("turn"), "turn"]
        counts = add_running_aggregates(
            counts,
            ["conv_id"],
            order,
            before=sum_before(n_rows),
            after=sum_after(n_rows),
        )
        join_key = struct("conv_id", "turn").alias("key")
        positions = materialize(counts, "places").select(
            join_key, "count", "before", "after"
        )
        keyed = turns.select("*", join_key)
        ties = positions.where(n_rows > 1)
        non_tied = (
            skew_join(keyed, positions, ["key"], "left")
            .fillna(0, ["count", "before", "after"])
            .where(n_rows <= 1)
        )
        non_tied = non_tied.select(*turns.columns, "before", "after")
        return (
            non_tied
            if ties.isEmpty()
            else non_tied.unionByName(self._untied(skew_join(keyed, ties, ["key"])))
        )

    def _untied(self, tied: DataFrame) -> DataFrame:
        """Compute per-row ``before`` and ``after`` counts, breaking ties by role, text and duplicate index."""
        key_cols = ["conv_id", "turn"]
        text_cols = ["role", "text"]
        n_rows = col("count")
        counts = tied.groupBy(*key_cols, *text_cols, "before", "after").count()
        counts = add_running_aggregates(
            counts,
            key_cols,
            text_cols,
            earlier=sum_before(n_rows),
            later=sum_after(n_rows),
        )
        # Expand duplicates in chunks so that no single task has to generate every copy of a row.
        chunks = counts.selectExpr(
            "*", f"explode(sequence(0L, count - 1, {self.section_turns}L)) AS start"
        )
        n_partitions = int(tied.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, *key_cols, "earlier", "start")
        exploded = chunks.selectExpr(
            "*",
            f"explode(sequence(start, least(start + {self.section_turns}, count) - 1)) AS n",
        )
        return exploded.selectExpr(
            *key_cols,
            *text_cols,
            "before + earlier + n AS before",
            "after + later + count - 1 - n AS after",
        )

    def _windows(self, turns: list[_Turn]) -> Iterator[tuple]:
        token_offsets = [0, *accumulate(turn.tokens for turn in turns)]
        has_system = turns[0].role == "system"
        start = sum(turn.borrowed for turn in turns)
        window_idx = 0
        while start < len(turns):
            system = turns[:1] if has_system and start else []
            remaining_budget = self.budget - sum(turn.tokens for turn in system)
            history_budget = min(
                self.history_tokens, remaining_budget - turns[start].tokens
            )
            min_history_start = max(len(system), start - self.history_turns)
            history_start = bisect_left(
                token_offsets,
                token_offsets[start] - history_budget,
                min_history_start,
                start,
            )
            min_end = min(len(turns), 2 if has_system and not start else start + 1)
            end = max(
                min_end,
                bisect_right(
                    token_offsets, token_offsets[history_start] + remaining_budget
                )
                - 1,
            )
            content = _render_window(
                system + turns[history_start:start], turns[start:end]
            )
            yield turns[0].conv_id, turns[0].section, window_idx, *content, end == len(
                turns
            ) and not turns[-1].goes_on
            start, window_idx = end, window_idx + 1


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation to verify that nothing was lost, duplicated or injected.

    ``turns_sha256`` covers the newline-terminated role and text of each of the ``n_turns`` new turns. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text under the loss mask.

    Single-section conversations that arrive complete and in order are hashed map-side. Only the remaining windows are
    shuffled, and each conversation is streamed through one task because partial digests cannot be merged.
    """

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, BATCH_BYTES)
            for row in batch.to_pylist()
        )
        for (conv_id, section), group in groupby(
            rows, lambda row: (row["conv_id"], row["section"])
        ):
            group = list(group)
            if (
                section == 0
                and group[-1]["is_last"]
                and [row["window"] for row in group] == list(range(len(group)))
            ):
                yield (conv_id, *_digest_conversation(group)), None
            else:
                yield from ((None, row) for row in group)

    def digest_reduce_side(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
            first = next(group)
            conv_windows = (row["window"] for row in chain([first], group))
            yield (
                tuple(first["digest"].values())
                if first["digest"]
                else (conv_id, *_digest_conversation(conv_windows))
            )

    ship_library(windows.sparkSession)
    map_output = _map_batches_to_rows(
        windows.select(*_WINDOWS_SCHEMA.names),
        digest_map_side,
        _DIGESTS_OR_WINDOWS_SCHEMA,
    )
    shuffled = map_output.withColumn(
        "conv_id", coalesce("digest.conv_id", "window.conv_id")
    ).repartition("conv_id")
    return _map_batches_to_rows(
        shuffled.sortWithinPartitions("conv_id", "window.section", "window.window"),
        digest_reduce_side,
        _DIGESTS_SCHEMA,
    )


def _tokenize_turns(
    batches: Iterator[pa.RecordBatch], tokenizer: BroadcastTokenizer
) -> Iterator[_Turn]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        roles = [template.escape_role(role) for role in batch["role"].to_pylist()]
        texts = [template.escape(text) for text in batch["text"].to_pylist()]
        n_tokens = (
            tokenizer.count(pa.array(roles))
            + tokenizer.count(pa.array(texts))
            + template.TURN_OVERHEAD_TOKENS
        )
        metadata = (
            batch[name].to_pylist()
            for name in ("conv_id", "section", "borrowed", "goes_on")
        )
        yield from map(_Turn, *metadata, roles, texts, n_tokens.tolist())


def _render_window(
    context_turns: list[_Turn], new_turns: list[_Turn]
) -> tuple[str, list[tuple[int, int]], int, int]:
    text, loss_spans = "", []
    for i, turn in enumerate(context_turns + new_turns):
        text += template.format_turn_header(turn.role)
        if turn.role == "assistant" and i >= len(context_turns):
            loss_spans.append((len(text), len(text) + len(turn.text)))
        text += turn.text + template.TURN_END
    return (
        text,
        loss_spans,
        len(context_turns),
        sum(turn.tokens for turn in context_turns + new_turns),
    )


def _digest_conversation(
    windows: Iterable[dict],
) -> tuple[int, str, int, str, int, int]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        new_turns = template.parse_turns(window["text"])[window["repeated_turns"] :]
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        span_texts = (
            window["text"][span["start"] : span["end"]] for span in window["loss_spans"]
        )
        loss_text = "".join(map(template.unescape, span_texts))
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(new_turns)
        loss_chars = loss_chars + len(loss_text)
        n_windows = n_windows + 1
        formatted_chars = formatted_chars + len(window["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _map_batches_to_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow`` with a ``func`` that consumes batches and yields individual rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
