"""A sparse rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions. A
lasso logistic regression selects a sparse subset. The result is a native Spark expression, so scoring runs in the JVM.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

TREES = 40
DEPTH = 3
BINS = 128
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.3
NEWTON_STEPS = 25
SWEEPS = 30
TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above`, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on NumPy arrays or Spark columns keyed by feature name."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct column of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray], labels: np.ndarray, penalty: float
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. A larger L1 `penalty` selects fewer rules.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    rules = (
        _generate_candidate_rules(features, labels, prior)
        if 0 < labels.sum() < len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, prior: float
) -> list[Rule]:
    """Extract rules from boosted tree paths. Deduplicate rules that cover the same rows, keeping the shortest."""
    rng = np.random.default_rng(0)
    splits = {name: _bin_thresholds(values) for name, values in features.items()}
    bins = {
        name: np.searchsorted(splits[name], values) for name, values in features.items()
    }
    log_odds, paths = np.full(len(labels), prior), []
    for _ in range(TREES):
        predicted = _sigmoid(log_odds)
        # Subsample half of the rows and half of the features per tree to diversify the rules.
        rows = np.flatnonzero(rng.random(len(labels)) < 0.5)
        sampled_bins = {
            name: bins[name]
            for name in rng.permutation(list(bins))[: (len(bins) + 1) // 2].tolist()
        }
        for path, leaf_value in _grow_tree(
            (),
            rows,
            sampled_bins,
            splits,
            labels - predicted,
            predicted * (1 - predicted),
        ):
            if path:
                paths.append(tuple(sorted(path)))
                log_odds += LEARNING_RATE * leaf_value * _evaluate_rule(path, features)
    by_coverage = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in sorted(paths, key=len, reverse=True)
    }
    return sorted(by_coverage.values(), key=len)


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, BINS + 1), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _grow_tree(
    path: Rule,
    rows: np.ndarray,
    bins: dict,
    splits: dict,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> Iterator[tuple[Rule, float]]:
    """Grow a Newton boosting tree from `path`, yielding (path, value) for each node. Internal nodes have value 0."""
    terms = residual[rows], hessian[rows], np.ones(len(rows))
    total = np.array([term.sum() for term in terms])
    best_gain = total[0] ** 2 / (total[1] + 1)
    best_split = None
    for name in bins if len(path) < DEPTH else ():
        left = np.array(
            [
                np.bincount(bins[name][rows], term, len(splits[name]) + 1).cumsum()
                for term in terms
            ]
        )
        right = total[:, None] - left
        gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
        gain[np.minimum(left[2], right[2]) < MIN_LEAF_ROWS] = 0
        if gain.max() > best_gain:
            best_gain = gain.max()
            best_split = (name, gain.argmax())
    yield path, 0.0 if best_split else total[0] / (total[1] + 1)
    if best_split:
        name, bin_idx = best_split
        for above in (False, True):
            child_path = (*path, Condition(name, above, float(splits[name][bin_idx])))
            yield from _grow_tree(
                child_path,
                rows[(bins[name][rows] > bin_idx) == above],
                bins,
                splits,
                residual,
                hessian,
            )


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit by proximal Newton steps solved with coordinate descent. The intercept (first column) is not penalised."""
    _, unique_idx, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = design[unique_idx].astype(float)
    row_freq = np.bincount(inverse) / len(labels)
    positive_freq = np.bincount(inverse, labels) / len(labels)
    penalties = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            row_freq @ np.logaddexp(0, log_odds)
            - positive_freq @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        gradient = (row_freq * predicted - positive_freq) @ design
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = (
            design[:, active]
            * np.sqrt(row_freq * np.maximum(predicted * (1 - predicted), 1e-5))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        while loss(weights + step) > loss(weights) and np.abs(step).max() > TOLERANCE:
            step /= 2
        weights += step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the step from `start` that minimises an L1-penalised quadratic objective."""
    weights, gradient = start.copy(), gradient.copy()
    for _ in range(SWEEPS):
        for index, row in enumerate(hessian):
            correlation = weights[index] * row[index] - gradient[index]
            new_weight = (
                np.copysign(max(abs(correlation) - penalties[index], 0.0), correlation)
                / row[index]
            )
            if new_weight != weights[index]:
                gradient += (new_weight - weights[index]) * row
                weights[index] = new_weight
    return weights - start
