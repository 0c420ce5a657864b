"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted on a bounded sample and compiled to Spark columns.

Shallow boosted trees generate candidate rules, one per root-to-node path. An L1-regularized (lasso) logistic
regression then fits the rule weights, shrinking most of them to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

Values = TypeVar("Values", np.ndarray, Column)

_MAX_CUT_POINTS = 127
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3
_NEWTON_STEPS = 25
_COORDINATE_DESCENT_SWEEPS = 40


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


def evaluate_rule(rule: Conjunction, features: Mapping[str, Values]) -> Values:
    """Evaluate a rule on NumPy arrays or Spark columns, so that training and scoring share the same logic."""
    return reduce(
        and_,
        (
            features[name] > threshold if above else features[name] <= threshold
            for name, above, threshold in rule
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Conjunction, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            evaluate_rule(rule, features).cast("double") * weight
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.15,
) -> RuleEnsemble:
    """Fit a rule ensemble to binary (0/1) ``labels``.

    The L1 penalty on the summed loss is ``penalty * sqrt(len(labels))``, since noise grows at that rate. Unless both
    classes are present, the result is an intercept-only model that predicts the smoothed positive rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        list(
            dict.fromkeys(
                _generate_tree_paths(features, labels, prior, num_trees, max_depth)
            )
        )
        if len(set(labels)) > 1
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design_matrix = np.column_stack(
        [np.ones(len(labels), bool), *(evaluate_rule(rule, features) for rule in rules)]
    )
    # Penalize longer rules more, so the shortest is preferred among rules that are equivalent on the sample.
    penalties = (
        penalty
        * np.sqrt(len(labels))
        * np.array([0, *(0.9 + 0.1 * len(rule) for rule in rules)])
    )
    intercept, *weights = _fit_lasso_logistic(design_matrix, labels, penalties).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _generate_tree_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Conjunction]:
    """Fit boosted trees, each on a random 50% subsample of the rows, and yield the path to every non-root node."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    cut_points = {name: _find_cut_points(values) for name, values in features.items()}
    bins = {
        name: np.searchsorted(cut_points[name], values)
        for name, values in features.items()
    }
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        sample_mask = rng.random(len(labels)) < 0.5
        gradient_stats = (
            np.stack([labels - probs, probs * (1 - probs), np.ones(len(labels))])
            * sample_mask
        )
        nodes: list[tuple[Conjunction, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, row_indices = nodes.pop()
            node_stats = gradient_stats[:, row_indices]
            split = (
                _find_best_split(
                    {name: bins[name][row_indices] for name in bins}, node_stats
                )
                if len(path) < max_depth
                else None
            )
            if not split:
                log_odds[row_indices] += (
                    _LEARNING_RATE * node_stats[0].sum() / (node_stats[1].sum() + 1)
                )
                continue
            name, cut_index = split
            for above in (False, True):
                child_path = tuple(
                    sorted(
                        (
                            *path,
                            Condition(name, above, float(cut_points[name][cut_index])),
                        )
                    )
                )
                nodes.append(
                    (
                        child_path,
                        row_indices[(bins[name][row_indices] > cut_index) == above],
                    )
                )
                yield child_path


def _find_cut_points(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, taken at evenly spaced ranks and at the widest gaps."""
    distinct = np.unique(values)
    gap_indices = np.arange(len(distinct) - 1)
    selected = np.union1d(
        gap_indices[:: len(gap_indices) // _MAX_CUT_POINTS + 1],
        np.argsort(-np.diff(distinct), kind="stable")[: _MAX_CUT_POINTS // 8],
    )
    return (distinct[selected] + distinct[selected + 1]) / 2


def _find_best_split(
    bins: Mapping[str, np.ndarray], gradient_stats: np.ndarray
) -> tuple[str, int] | None:
    """Return the feature and cut index with the highest gain, given each row's negative gradient, Hessian and count."""
    best_split = None
    best_gain = 0.0
    total = gradient_stats.sum(axis=1, keepdims=True)
    for name, bin_indices in bins.items():
        left = np.cumsum(
            [np.bincount(bin_indices, stat) for stat in gradient_stats], axis=1
        )
        right = total - left
        gains = (
            left[0] ** 2 / (left[1] + 1)
            + right[0] ** 2 / (right[1] + 1)
            - total[0] ** 2 / (total[1] + 1)
        )
        gains[np.minimum(left[2], right[2]) < _MIN_LEAF_ROWS] = 0
        if gains.max() > best_gain:
            best_split = (name, int(np.median(np.flatnonzero(gains == gains.max()))))
            best_gain = gains.max()
    return best_split


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights with damped Newton steps, each solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""
    design_matrix, weights = design_matrix.astype(np.float32), np.zeros(
        design_matrix.shape[1]
    )
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights.astype(np.float32))
        neg_gradient = ((labels - probs).astype(np.float32) @ design_matrix).astype(
            np.float64
        )
        active = np.flatnonzero((weights != 0) | (np.abs(neg_gradient) >= penalties))
        weighted_design = (
            design_matrix[:, active]
            * np.sqrt(np.maximum(probs * (1 - probs), 0.01))[:, None]
        )
        hessian = (weighted_design.T @ weighted_design).astype(np.float64)
        weights[active] = _run_coordinate_descent(
            weights[active], neg_gradient[active], hessian, penalties[active]
        )
    return weights


def _run_coordinate_descent(
    weights: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for i, row in enumerate(hessian):
            linear_term = neg_gradient[i] + row[i] * weights[i]
            new_weight = (
                max(abs(linear_term) - penalties[i], 0)
                * (1 if linear_term > 0 else -1)
                / row[i]
            )
            if new_weight != weights[i]:
                neg_gradient -= row * (new_weight - weights[i])
                weights[i] = new_weight
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
