"""Heuristic quality rules, with failures recorded as a bitmask per document.

Scanning the text is the expensive step, so all rules are evaluated in one pass. The resulting table, the ledger,
holds each document's text statistics and one bit per failed rule. A policy is then a pair of bitmasks, so comparing
policy versions or measuring what a single rule removes only requires aggregating over the distinct failure masks.
Everything uses built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from tillhouse.llm.text_statistics import compute_text_stats


@dataclass(frozen=True)
class Rule:
    """A SQL ``failure`` predicate over the text statistics. Do not change ``bit``: persisted ledgers depend on it."""

    bit: int
    name: str
    failure: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_runs", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 20 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "shouting", "100 * n_upper > 50 * n_letters"),
    Rule(6, "few_letters", "100 * n_letters < 70 * word_chars"),
    Rule(7, "many_digits", "100 * n_digits > 50 * word_chars"),
    Rule(8, "no_sentences", "200 * n_sentence_ends < n_words"),
    Rule(9, "choppy", "100 * n_sentence_ends > 60 * n_words"),
    Rule(10, "short_lines", "n_words < 3 * n_lines"),
)


def mask(names: Iterable[str]) -> int:
    bit_by_name = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        warning_count = bit_count(failures.bitwiseAND(mask(self.warnings)))
        return (failures.bitwiseAND(mask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE = Policy(1, fatal=("few_words", "repeated_runs"))
STANDARD = Policy(
    2,
    fatal=(*BASE.fatal, "many_symbols", "repeated_lines", "shouting"),
    warnings=(
        "odd_word_length",
        "few_letters",
        "many_digits",
        "no_sentences",
        "choppy",
        "short_lines",
    ),
)
STRICT = Policy(3, fatal=(*STANDARD.fatal, *STANDARD.warnings))
POLICIES = (BASE, STANDARD, STRICT)


def ledger(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` counts and the ``failures`` bitmask for each input row.

    Persist the result for reuse. Statistics cover the full text; null or empty text has zero counts and fails
    ``few_words``. Rows are evaluated independently, so null and duplicate ids pass through. Other columns are
    ignored, and empty input produces empty output.
    """
    return _evaluate_rules(documents, col("doc_id"))


def filter_by_policy(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged."""
    evaluated_df = _evaluate_rules(documents, struct("*").alias("document"))
    return evaluated_df.filter(policy.keeps(col("failures"))).select("document.*")


def compute_ablations(
    ledger_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute ablation metrics for each policy ``version`` and ``rule``, using only the ledger.

    ``kept`` counts the documents that pass the policy and ``failed`` those that fail the rule. ``regained`` and
    ``regained_words`` count the additional documents and words kept if the rule is disabled. ``implied`` is the
    bitmask of the other rules that fail whenever this one does, or null if this rule never fails.
    """
    aggregations = [count("*").alias("documents"), F.sum("n_words").alias("words")]
    rule_structs = [
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("long").alias("bit")
        )
        for rule in RULES
    ]
    mask_counts_df = (
        ledger_df.groupBy("failures")
        .agg(*aggregations)
        .select("*", inline(array(*rule_structs)))
    )

    failures, bit = col("failures"), col("bit")
    policy_results = [
        struct(
            lit(policy.version).alias("version"),
            policy.keeps(failures).alias("is_kept"),
            policy.keeps(failures.bitwiseAND(bitwise_not(bit))).alias(
                "is_kept_without"
            ),
        )
        for policy in policies
    ]
    fails_rule = failures.bitwiseAND(bit) != 0
    is_regained = col("is_kept_without") & ~col("is_kept")

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    return (
        mask_counts_df.select("*", inline(array(*policy_results)))
        .groupBy("version", "rule")
        .agg(
            sum_if("documents", col("is_kept")).alias("kept"),
            sum_if("documents", fails_rule).alias("failed"),
            sum_if("documents", is_regained).alias("regained"),
            sum_if("words", is_regained).alias("regained_words"),
            bit_and(when(fails_rule, failures.bitwiseXOR(bit))).alias("implied"),
        )
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    stats_df = documents.select(
        passthrough_col, compute_text_stats(col("text")).alias("counts")
    )
    failures = sum(
        shiftleft(expr(rule.failure).cast("long"), rule.bit) for rule in RULES
    )
    return stats_df.select(stats_df.columns[0], "counts.*").withColumn(
        "failures", failures
    )
