"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are the sum of an intercept, one lookup table entry per feature, and one per selected
feature pair (Lou, Caruana, Gehrke and Hooker, KDD 2013). Boosting cycles through the tables, fits a
shallow tree on each table's bins and adds its output to the table, so no trees need to be stored.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Interaction tables merge `pair_coarsening` adjacent bins into one."""

    bins: int = 128
    pair_coarsening: int = 8
    pairs: int = 6
    rounds: int = 60
    pair_rounds: int = 30
    learning_rate: float = 0.08
    depth: int = 2
    l2: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature."""

    features: tuple[int, ...]
    coarsening: int
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], bins: int, coarsening: int = 1) -> "Term":
        """Create a term with a zero-initialised table."""
        return cls(
            features, coarsening, np.zeros((-(-bins // coarsening),) * len(features))
        )

    def cells(self, binned: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        return np.ravel_multi_index(
            tuple(binned[list(self.features)] // self.coarsening), self.table.shape
        )

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the per-row values by table cell."""
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin edges and the terms that sum to the log-odds."""

    intercept: float
    edges: list[np.ndarray]
    terms: list[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        binned = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(binned)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, settings: Boosting
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges = [_bin_edges(column, settings.bins) for column in features.T]
    binned = _bin_features(features, edges)
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        Term.empty((feature,), settings.bins) for feature in range(len(edges))
    ]
    _boost(main_effects, binned, labels, log_odds, settings.rounds, settings)
    interactions = _strongest_pairs(binned, labels, log_odds, settings)
    _boost(interactions, binned, labels, log_odds, settings.pair_rounds, settings)
    return AdditiveModel(intercept, edges, main_effects + interactions)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values: most at quantiles, some in the widest gaps."""
    if len(values) < 2:
        return np.empty(0)
    sorted_values = np.sort(values)
    distinct = np.unique(sorted_values)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    quantiles = sorted_values[
        np.linspace(0, len(sorted_values) - 1, bins - len(widest_gaps) - 1).astype(int)
    ]
    lower_indices = np.union1d(widest_gaps, np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(splits, column)
            for splits, column in zip(edges, features.T, strict=True)
        ]
    )


def _boost(
    terms: list[Term],
    binned: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    settings: Boosting,
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(binned) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term, strict=True):
            histograms = [
                term.histogram(cells, values)
                for values in _derivatives(labels, log_odds)
            ]
            step = settings.learning_rate * _fit_tree(
                *histograms, settings.depth, settings.l2
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _strongest_pairs(
    binned: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, settings: Boosting
) -> list[Term]:
    """Return empty terms for the feature pairs where a single tree would reduce the loss most."""
    derivatives = _derivatives(labels, log_odds)

    def compute_gain(term: Term) -> float:
        cells = term.cells(binned)
        residuals, hessians = (term.histogram(cells, values) for values in derivatives)
        return float(
            (
                residuals * _fit_tree(residuals, hessians, settings.depth, settings.l2)
            ).sum()
        )

    pairs = combinations(range(len(binned)), 2)
    terms = [
        Term.empty(pair, settings.bins, settings.pair_coarsening) for pair in pairs
    ]
    return sorted(terms, key=compute_gain, reverse=True)[: settings.pairs]


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row residual (negative gradient) and Hessian of the log loss."""
    probabilities = sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int, l2: float
) -> np.ndarray:
    """Fit a greedy tree on the histograms and return its Newton step for every cell."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + l2) + 1e-9
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        left_sum = residuals.sum(other_axes).cumsum()[:-1]
        left_hess = hessians.sum(other_axes).cumsum()[:-1]
        scores = left_sum**2 / (left_hess + l2) + (residual_sum - left_sum) ** 2 / (
            hessian_sum - left_hess + l2
        )
        if len(scores) and scores.max() > best_score:
            best_score = scores.max()
            best_split = ([scores.argmax() + 1], axis)
    if best_split is None:
        return np.full(residuals.shape, residual_sum / (hessian_sum + l2))
    children = zip(
        np.split(residuals, *best_split), np.split(hessians, *best_split), strict=True
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1, l2) for child in children], axis=best_split[1]
    )
