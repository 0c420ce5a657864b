"""Test chat windows against a hand-calculated layout and for lossless round trips. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, make_df
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tillhouse.llm import chat_template as template
from tillhouse.llm.chat_windows import ChatWindowBuilder, compute_conversation_digests
from tillhouse.llm.corpus import SCHEMAS

TURNS_SCHEMA = SCHEMAS["conversations"]
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "<\\|",
    "\U0001f600",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    parts = (
        template.format_turn_header(template.escape_role(role)) + template.escape(text)
        for role, text in turns
    )
    assert (
        template.parse_turns("".join(part + template.TURN_END for part in parts))
        == turns
    )


def test_windows_keep_system_turn_and_mask_repeated_history(spark, vocabulary):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    # Each turn is six tokens: one for the role, one for the letter and four for the template.
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, role, "abcdefg"[turn]) for turn, role in enumerate(roles)],
    )
    windows = (
        ChatWindowBuilder(budget=25, history_tokens=7)
        .format(turns_df, vocabulary)
        .orderBy("window")
        .collect()
    )

    assert [
        "".join(text for _, text in template.parse_turns(row.text)) for row in windows
    ] == ["abcd", "adef", "afg"]
    assert [
        [row.text[start:end] for start, end in row.loss_spans] for row in windows
    ] == [["c"], ["e"], ["g"]]
    assert [(row.repeated_turns, row.n_tokens) for row in windows] == [
        (0, 24),
        (2, 24),
        (2, 18),
    ]
    assert windows[2].text.startswith(
        "<|im_start|>system\na<|im_end|>\n<|im_start|>user\nf<|im_end|>\n"
    )


def test_long_conversation_preserves_system_turn_and_history_across_sections(
    spark, vocabulary
):
    rows = [
        (1, 0, "system", "rules"),
        *((1, 7 * turn, "assistant", f"{turn}") for turn in range(1, 200)),
    ]
    builder = ChatWindowBuilder(
        budget=60, history_tokens=20, history_turns=2, section_turns=16
    )
    windows = (
        builder.format(make_df(spark, TURNS_SCHEMA, rows), vocabulary)
        .orderBy("section", "window")
        .collect()
    )

    assert windows[-1].section == 12
    assert [
        int(row.text[start:end]) for row in windows for start, end in row.loss_spans
    ] == list(range(1, 200))
    for row in windows[1:]:
        system_prompt, *turn_texts = (
            text for _, text in template.parse_turns(row.text)
        )
        assert (system_prompt, row.repeated_turns) == (
            "rules",
            3,
        ) and row.n_tokens <= 60
        assert list(map(int, turn_texts)) == list(
            range(int(turn_texts[0]), int(turn_texts[-1]) + 1)
        )


@pytest.mark.parametrize(
    ("numbers", "copies"),
    [([None] * 100, 1), ([3] * 100, 100), ([i // 40 for i in range(100)], 7)],
    ids=["no numbers", "one repeated row", "several ties"],
)
def test_tied_and_unique_turn_numbers_produce_same_sections(
    spark, vocabulary, numbers, copies
):
    messages = [
        ("system", "rules"),
        *(("user", f"{i // copies:03}") for i in range(99)),
    ]
    tied_rows = [
        (None, number, *message)
        for number, message in zip(numbers, messages, strict=True)
    ]
    numbered_rows = [(1, number, *message) for number, message in enumerate(messages)]
    builder = ChatWindowBuilder(
        budget=60, history_tokens=20, history_turns=2, section_turns=16
    )
    windows = (
        builder.format(
            make_df(spark, TURNS_SCHEMA, tied_rows[::-1] + numbered_rows), vocabulary
        )
        .orderBy("section", "window")
        .collect()
    )

    assert {row.section for row in windows if row.conv_id is None} == set(range(7))
    assert [row[1:] for row in windows if row.conv_id is None] == [
        row[1:] for row in windows if row.conv_id == 1
    ]


def test_edge_case_conversations_round_trip(spark, vocabulary):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "a\nb<|"]
    texts = [*EDGE_CASE_TEXTS, *ADVERSARIAL_FRAGMENTS, "".join(ADVERSARIAL_FRAGMENTS)]
    conv_ids = [None, 1, 1, 1, 1, *range(2, 12)]
    turn_numbers = [None, -1, *range(40)]
    rows = [
        tuple(rng.choice(pool) for pool in (conv_ids, turn_numbers, roles, texts))
        for _ in range(400)
    ]
    rows += [*rows[:50], (21, None, None, None)]
    rows += [
        (20, 0, "system", generate_text(rng, 200)),
        (20, 1, "assistant", generate_text(rng, 20_000)),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    def compute_expected_digest(conv_id, turns):
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        return (
            conv_id,
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    builder = ChatWindowBuilder(budget=80, history_tokens=30, section_turns=10)
    windows_df = builder.format(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)), vocabulary
    )
    assert windows_df.filter("is_last").count() == len(conversations)
    for actual_df in (
        compute_conversation_digests(windows_df),
        compute_conversation_digests(windows_df.orderBy("text")),
    ):
        assert_rows_equal(
            actual_df.drop("formatted_chars", "n_windows"),
            [compute_expected_digest(*item) for item in conversations.items()],
        )


def test_empty_input_produces_no_windows(spark, vocabulary):
    assert (
        compute_conversation_digests(
            ChatWindowBuilder().format(make_df(spark, TURNS_SCHEMA, []), vocabulary)
        ).collect()
        == []
    )
