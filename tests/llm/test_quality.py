"""Tests for rule-based quality filters and the quality classifier. Low-quality texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.helpers import assert_rows_equal, get_executed_plan, make_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tillhouse.llm.quality_rules import (
    BASE,
    STANDARD,
    STRICT,
    compute_ablations,
    ledger,
    mask,
    filter_by_policy,
)
from tillhouse.llm.queries import quality_scores
from tillhouse.llm.rule_ensemble import fit_rule_ensemble

CLEAN_TEXT = generate_text(random.Random(1), 300)
EXPECTED_FAILURES = {
    CLEAN_TEXT: [],
    None: ["few_words"],
    "": ["few_words"],
    f"{CLEAN_TEXT} {CLEAN_TEXT}".replace("\n", " "): ["repeated_runs"],
    CLEAN_TEXT.replace(" ", "$ "): ["many_symbols"],
    CLEAN_TEXT.upper(): ["shouting"],
    CLEAN_TEXT.replace(".", ""): ["no_sentences"],
    " ".join(map(str, range(1000, 1300))): [
        "few_letters",
        "many_digits",
        "no_sentences",
    ],
}


@pytest.fixture
def documents(spark):
    return with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(EXPECTED_FAILURES), (None, CLEAN_TEXT), (0, CLEAN_TEXT)]
        )
    )


def test_text_metrics_match_hand_computed_counts(spark):
    text = "a b c d e f g h i\n \n \nÉ 12 #|\u00a0x.\na b c d e f g h i\na b c d e f g h i\r"
    counts = {
        "n_words": 30,
        "word_chars": 35,
        "n_letters": 29,
        "n_upper": 1,
        "n_digits": 2,
        "n_sentence_ends": 1,
    }
    counts |= {"n_symbols": 2, "n_lines": 4, "n_dup_lines": 1, "n_repeat_words": 27}
    assert (
        ledger(make_documents_df(spark, [(1, text)]))
        .drop("doc_id", "failures")
        .first()
        .asDict()
        == counts
    )


def test_each_failed_rule_sets_its_bit_in_the_mask(documents):
    expected = [*enumerate(map(mask, EXPECTED_FAILURES.values())), (None, 0), (0, 0)]
    assert_rows_equal(ledger(documents).select("doc_id", "failures"), expected)


@pytest.mark.parametrize(
    ("policy", "tolerated"), [(STRICT, []), (STANDARD, [6]), (BASE, [4, 5, 6, 7])]
)
def test_policies_tolerate_different_rule_failures(documents, policy, tolerated):
    filtered_df = filter_by_policy(documents, policy)
    assert filtered_df.dtypes == documents.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "failures"),
        [(doc_id, "failures") for doc_id in (None, 0, 0, *tolerated)],
    )


def test_ablations_report_removals_unique_to_each_rule(documents):
    report = {
        (row.version, row.rule): row[2:]
        for row in compute_ablations(ledger(documents)).collect()
    }
    assert report[2, "shouting"] == (4, 1, 1, 300, 0)
    assert report[2, "many_digits"] == (
        4,
        1,
        0,
        0,
        mask(["few_letters", "no_sentences"]),
    )
    assert report[3, "no_sentences"] == (3, 2, 1, 300, 0)
    assert report[1, "choppy"] == (7, 0, 0, 0, None)


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, corpus_dirs
):
    plan = get_executed_plan(
        filter_by_policy(read_table(spark, corpus_dirs["odd"], "documents"))
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_rule_ensemble_learns_noisy_conjunction_with_few_rules(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("x", "y", "noise")}
    true_labels = (features["x"] > 0.4) & (features["y"] <= 0.7)
    model = fit_rule_ensemble(
        features, (true_labels ^ (rng.random(4000) < 0.03)).astype(float)
    )

    grid = [(x / 10 + 0.05, y / 10 + 0.05, 0.5) for x in range(10) for y in range(10)]
    predicted = model.probability({name: col(name) for name in features}) > 0.5
    scored_df = make_df(spark, "x double, y double, noise double", grid).select(
        "x", "y", predicted
    )
    assert_rows_equal(scored_df, [(x, y, x > 0.4 and y <= 0.7) for x, y, _ in grid])
    assert len(model.weights) < 30


def test_classifier_is_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.05


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, None), (None, 1), (99, 1)], 0.5),
        ([(0, 1), (0, 1), (1, 1)], 0.75),
    ],
    ids=["none", "unusable", "one class"],
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    documents = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, CLEAN_TEXT), (0, None)]
        )
    )
    model = fit_quality_classifier(
        documents, make_df(spark, "doc_id long, quality int", labels)
    )
    assert_rows_equal(
        score_quality(documents, model).select("score"),
        [(score,)] * (len(EDGE_CASE_TEXTS) + 2),
    )
