"""A sparse rule ensemble (RuleFit): decision paths of shallow boosted trees, weighted by lasso logistic regression.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008. Training is deterministic.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TREES = 30
TREE_DEPTH = 3
LEARNING_RATE = 0.3
SMALLEST_LEAF = 5
CUTS_PER_FEATURE = 127
NEWTON_STEPS, SWEEPS, TOLERANCE = 15, 50, 1e-3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features):
        """Evaluate the condition on either a struct column or a mapping of NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a single Spark expression over a struct of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def fit_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, penalty: float
) -> RuleEnsemble:
    """Fit a rule ensemble to binary labels.

    If there is only one class, the model always predicts it. If there are no labels, it always predicts 1.
    """
    if labels.all() or not labels.any():
        return RuleEnsemble(math.inf if labels.all() else -math.inf, {})
    rules = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in _extract_tree_paths(features, labels)
    }
    matrix = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules.values()),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules.values(), weights) if weight},
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_tree_paths(
    features: dict[str, np.ndarray], labels: np.ndarray
) -> Sequence[Rule]:
    """Fit gradient-boosted trees and return the path to every node, longest first.

    Each tree uses a random half of the features.
    """
    quantiles = np.arange(1, CUTS_PER_FEATURE + 1) / (CUTS_PER_FEATURE + 1)
    thresholds = {
        name: _find_split_thresholds(values, quantiles)
        for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    margins = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    rng, paths = np.random.default_rng(0), set()

    def find_best_split(rows: np.ndarray, name: str) -> tuple[float, str, int]:
        cum_count, cum_grad, cum_hess = (
            np.bincount(bins[name][rows], weights, len(thresholds[name]) + 1).cumsum()
            for weights in (None, residuals[rows], hessians[rows])
        )
        gains = cum_grad**2 / (cum_hess + 1) + (cum_grad[-1] - cum_grad) ** 2 / (
            cum_hess[-1] - cum_hess + 1
        )
        gains = np.where(
            np.minimum(cum_count, len(rows) - cum_count) >= SMALLEST_LEAF,
            gains - gains[-1],
            0,
        )
        return gains.max(), name, gains.argmax()

    def grow_tree(
        rows: np.ndarray, path: Rule, feature_names: list[str]
    ) -> Iterator[Rule]:
        gain, name, split_bin = (
            max(find_best_split(rows, name) for name in feature_names)
            if len(path) < TREE_DEPTH
            else (0, "", 0)
        )
        if gain <= 0:
            margins[rows] += (
                LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
            )
            return
        for above in (False, True):
            child_path = tuple(
                sorted(
                    (*path, Condition(name, above, float(thresholds[name][split_bin])))
                )
            )
            yield child_path
            yield from grow_tree(
                rows[(bins[name][rows] > split_bin) == above], child_path, feature_names
            )

    for _ in range(TREES):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        paths.update(grow_tree(np.arange(len(labels)), (), feature_names))
    return sorted(paths, key=lambda path: (-len(path), path))


def _find_split_thresholds(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at `quantiles` and in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, quantiles, method="lower")
    )
    inlier_idx = np.flatnonzero(
        (distinct[:-1] >= np.quantile(values, 0.005))
        & (distinct[1:] <= np.quantile(values, 0.995))
    )
    gap_idx = inlier_idx[
        np.argsort(distinct[inlier_idx] - distinct[inlier_idx + 1], kind="stable")[:8]
    ]
    lower_idx = np.union1d(quantile_idx[quantile_idx < len(distinct) - 1], gap_idx)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _fit_lasso_logistic(
    matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the L1-penalised mean log loss with Newton steps, each solved by coordinate descent.

    The first column (the intercept) is not penalised.
    """
    design = matrix.astype(np.float32)
    weights = np.zeros(matrix.shape[1])
    penalties = np.where(np.arange(len(weights)) > 0, penalty, 0)
    for _ in range(NEWTON_STEPS):
        prev_weights = weights.copy()
        probs = _sigmoid(design @ weights.astype(np.float32))
        neg_gradient = ((labels - probs).astype(np.float32) @ design).astype(
            float
        ) / len(labels)
        active_set = np.flatnonzero(
            (weights != 0) | (np.abs(neg_gradient) >= penalties)
        )
        scaled = (
            design[:, active_set]
            * np.sqrt(np.maximum(probs * (1 - probs), 1e-3))[:, None]
        )
        hessian = (scaled.T @ scaled).astype(float) / len(labels)
        neg_gradient = neg_gradient[active_set]
        for _ in range(SWEEPS):
            for i, column in enumerate(active_set):
                partial_corr = neg_gradient[i] + hessian[i, i] * weights[column]
                new_weight = (
                    math.copysign(
                        max(abs(partial_corr) - penalties[column], 0), partial_corr
                    )
                    / hessian[i, i]
                )
                if new_weight != weights[column]:
                    neg_gradient -= hessian[i] * (new_weight - weights[column])
                    weights[column] = new_weight
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights
