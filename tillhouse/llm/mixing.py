"""Sample a corpus to match target weights over a hierarchy, such as domain, language and source.

Capacities are aggregated bottom-up and the token budget is allocated top-down. Each node splits its budget among
its children by weight, redistributing any child's shortfall to that child's siblings. If every child is exhausted,
the remaining shortfall is redistributed to the node's own siblings. Each leaf then iterates over its documents, in
a new seeded order for each epoch, until it reaches its budget.

The tree is never collected to the driver, and large leaves are aggregated across many tasks. The plan has one row
per leaf, so applying it does not require ranking the documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import sum_before, add_running_aggregates
from tillhouse.session import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree. ``value`` identifies a document's node, and ``weights`` are relative among siblings.

    Weights are keyed by a single value or by a full path as a tuple, with paths taking precedence. Unlisted values,
    including null, use ``default``. Nodes with zero weight are never sampled.
    """

    value: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.default, *self.weights.values())):
            raise ValueError("weights must not be negative")

    def weight(self, path: Column) -> Column:
        weight = lit(float(self.default))
        for node in sorted(self.weights, key=lambda node: isinstance(node, tuple)):
            matches = (
                path == lit(list(node))
                if isinstance(node, tuple)
                else element_at(path, -1) == node
            )
            weight = when(matches, float(self.weights[node])).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """A hierarchical data mixture, with ``levels`` ordered from the root's children down to the leaves.

    No document is sampled more than ``max_epochs`` times. Null is a valid node value, and a null token count is
    treated as zero. Each leaf includes the document that reaches its budget, so it overshoots by less than one
    document. Rows with equal or null ids share a sort key in every epoch and are included or excluded together.
    A budget above total capacity selects everything, and empty input produces empty output.
    """

    levels: Sequence[MixtureLevel]
    max_epochs: int = 1
    seed: int = 0

    def budgets(self, token_counts: DataFrame, budget: int) -> DataFrame:
        """Allocate ``budget`` across the leaves, returning ``path, tokens, budget`` for each.

        ``token_counts`` must contain the level columns and ``n_tokens``.
        """
        leaves = token_counts.groupBy(self._path().alias("path")).agg(
            F.sum(_token_count()).alias("tokens")
        )
        is_included = lit(True)
        for depth, level in enumerate(self.levels, start=1):
            is_included &= level.weight(F.slice("path", 1, depth)) > 0
        capacity = when(is_included, col("tokens") * self.max_epochs).otherwise(0)
        leaves = materialize(leaves.withColumn("capacity", capacity), "leaves")

        budgets = leaves.select(
            F.slice("path", 1, 0).alias("path"), lit(budget).alias("budget")
        ).distinct()
        for depth, level in enumerate(self.levels, start=1):
            nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
                F.sum("capacity").alias("capacity")
            )
            nodes = nodes.withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": level.weight(col("path")),
                }
            )
            budgets = _allocate_token_budget(
                nodes.filter("capacity > 0").join(
                    budgets.toDF("parent", "shared"), "parent"
                )
            )
        return leaves.join(budgets, "path", "left").select(
            "path", "tokens", zeroifnull("budget").alias("budget")
        )

    def plan(self, token_counts: DataFrame, budget: int) -> DataFrame:
        """Extend ``budgets`` with ``whole_epochs`` and ``last_place``, the sort key cutoff for the partial epoch."""
        leaves = self.budgets(token_counts, budget).filter("budget > 0")
        leaves = materialize(
            leaves.withColumn("whole_epochs", expr("budget div tokens")), "leaves"
        )
        remainders = leaves.selectExpr(
            "path", "whole_epochs", "budget % tokens AS remainder"
        ).filter("remainder > 0")
        rows = token_counts.select(
            "doc_id", self._path().alias("path"), _token_count().alias("n_tokens")
        )
        rows = skew_join(rows, remainders, ["path"]).withColumn(
            "place", self._place("whole_epochs")
        )
        key_totals = rows.groupBy("path", "remainder", "place").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        running_totals = add_running_aggregates(
            key_totals, ["path"], ["place"], before=sum_before(col("n_tokens"))
        )
        cutoffs = (
            running_totals.filter("before < remainder")
            .groupBy("path")
            .agg(F.max("place").alias("last_place"))
        )
        return materialize(leaves.join(cutoffs, "path", "left"), "plan")

    def select(self, documents: DataFrame, plan: DataFrame) -> DataFrame:
        """Apply ``plan``, returning one row per sampled document and epoch.

        Each row has the ``document`` struct, its leaf ``path``, the ``epoch`` and the sort key ``place``.
        """
        rows = documents.select(
            struct("*").alias("document"), "doc_id", self._path().alias("path")
        )
        in_prefix = when(self._place("whole_epochs") <= col("last_place"), 1).otherwise(
            0
        )
        sample = (
            skew_join(rows, plan, ["path"])
            .withColumn("uses", col("whole_epochs") + in_prefix)
            .filter("uses > 0")
        )
        exploded = sample.withColumn(
            "epoch", explode(sequence(lit(0), col("uses") - 1))
        )
        return exploded.select(
            "document", "path", "epoch", self._place("epoch").alias("place")
        )

    def _path(self) -> Column:
        values = (
            col(level.value) if isinstance(level.value, str) else level.value
            for level in self.levels
        )
        return array(*(value.cast("string") for value in values))

    def _place(self, epoch_col: str) -> Column:
        return xxhash64(lit(self.seed), epoch_col, col("doc_id").cast("long"))


def _token_count() -> Column:
    return greatest(col("n_tokens").cast("long"), lit(0))


def _allocate_token_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (``shared``) by ``weight`` into whole tokens, capped at each node's ``capacity``.

    This is weighted water-filling: each node gets ``min(capacity, rate * weight)``, and nodes saturate in order of
    capacity per unit weight. Assuming the wrong number of saturated nodes underestimates the rate, so the true rate
    is the maximum of the candidates.
    """
    by_parent = Window.partitionBy("parent")
    by_ratio_asc = by_parent.orderBy(col("capacity") / col("weight"), "path")
    preceding_window = by_ratio_asc.rowsBetween(Window.unboundedPreceding, -1)
    running_window = by_ratio_asc.rowsBetween(Window.unboundedPreceding, 0)
    by_ratio_desc = by_parent.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_budget = col("shared") - zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(by_ratio_desc)
    )
    exact_share = least("capacity", F.max("rate").over(by_parent) * col("weight")).cast(
        "decimal(26,6)"
    )
    # Round the running total instead of each share so that the allocations still sum to the same total.
    totals = rates.withColumn("exact", exact_share).withColumn(
        "total", F.sum("exact").over(running_window)
    )
    rounded_share = F.round("total") - F.round(col("total") - col("exact"))
    return totals.select("path", rounded_share.cast("long").alias("budget"))
