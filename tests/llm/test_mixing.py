"""Test token budget allocation against hand-calculated values, and prefix-based document selection."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.helpers import as_if_large, assert_rows_equal, make_df, collect_tuples
from tests.llm.made_up import with_conflicting_columns
from tillhouse.llm.mixing import MixtureLevel, Mixture

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, domain string, lang string, source string, n_tokens long"
)
LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2, ("books", "en"): 1}),
    MixtureLevel("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 100,
    ("web", "de", "a"): 300,
    ("books", "en", "c"): 2000,
    ("books", None, None): 2000,
    ("spam", "en", "d"): 500,
}


@pytest.mark.parametrize(
    ("budget", "max_epochs", "expected"),
    [
        pytest.param(400, 1, [100, 100, 100, 50, 50, 0], id="no shortage"),
        pytest.param(
            800, 1, [300, 100, 200, 100, 100, 0], id="the sibling source fills in"
        ),
        pytest.param(
            1600, 1, [800, 100, 300, 200, 200, 0], id="then the sibling language"
        ),
        pytest.param(
            2400, 1, [1000, 100, 300, 500, 500, 0], id="and last the other domain"
        ),
        pytest.param(
            1600,
            2,
            [600, 200, 400, 200, 200, 0],
            id="a second epoch doubles the supply",
        ),
        pytest.param(
            10**15, 1, [1000, 100, 300, 2000, 2000, 0], id="more than there is"
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, budget, max_epochs, expected
):
    counts_df = make_df(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [
            (doc_id, *leaf, tokens)
            for doc_id, (leaf, tokens) in enumerate(AVAILABLE_TOKENS.items())
        ],
    )
    budgets = Mixture(LEVELS, max_epochs).budgets(counts_df, budget).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected, strict=True)
    )


def test_each_leaf_selects_shortest_prefix_meeting_budget_across_epochs(spark):
    rng = random.Random(1)
    leaves = rng.choices(list(AVAILABLE_TOKENS), [60, 2, 5, 20, 10, 3], k=1500)
    rows = [
        (doc_id, *leaf, rng.choice([None, 0, 5, 40, 300]))
        for doc_id, leaf in enumerate(leaves)
    ]
    counts_df = with_conflicting_columns(make_df(spark, TOKEN_COUNTS_SCHEMA, rows))
    mixture = Mixture(LEVELS, max_epochs=3)
    with as_if_large(spark):
        plan_df = mixture.plan(counts_df, 70_001)
    candidates = (
        mixture.select(counts_df, mixture.plan(counts_df, 10**9))
        .orderBy("epoch", "place")
        .collect()
    )

    budgets = {tuple(row.path): row.budget for row in plan_df.collect()}
    used_tokens = defaultdict(int)
    expected = []
    for candidate in candidates:
        if (
            used_tokens[tuple(candidate.path)] < budgets[tuple(candidate.path)]
            and candidate.document.n_tokens
        ):
            expected.append((candidate.document.doc_id, candidate.epoch))
            used_tokens[tuple(candidate.path)] += candidate.document.n_tokens
    assert sum(budgets.values()) == 70_001
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    selected_df = mixture.select(counts_df, plan_df).filter("document.n_tokens > 0")
    assert_rows_equal(selected_df.select("document.doc_id", "epoch"), expected)


def test_selection_depends_on_seed_and_keeps_duplicate_ids_together(spark):
    counts_df = make_df(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [(doc_id, "web", "en", "a", 10) for doc_id in [None, *range(99)]] * 2,
    )

    def select_doc_ids(seed):
        mixture = Mixture(LEVELS, seed=seed)
        return collect_tuples(
            mixture.select(counts_df, mixture.plan(counts_df, 1000)).select(
                "document.doc_id"
            )
        )

    first_ids = select_doc_ids(1)
    second_ids = select_doc_ids(2)
    assert (len(first_ids), len(set(first_ids))) == (100, 50)
    assert set(first_ids) != set(second_ids)
