"""Logistic regression over sparse binary features using FTRL-proximal (McMahan et al., KDD 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for FTRL-proximal training.

    The per-coordinate learning rate is `alpha / (beta + sqrt(n))`, where n is the sum of squared
    gradients. The L1 penalty grows by `l1` per pass to keep pace with the accumulated gradients, so a
    feature keeps a nonzero weight only if it corrects about `l1` misclassifications per pass.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.0
    passes: int = 10

    def fit(
        self, rows: Sequence[np.ndarray], labels: np.ndarray, n_features: int
    ) -> tuple[np.ndarray, float]:
        """Fit on rows of distinct feature indices and return the weights and the intercept.

        Weights are constrained to be non-negative, so a feature can only raise the probability of label 1.
        """
        z = np.zeros(n_features)
        grad_sq_sums = np.zeros(n_features)
        intercept = prior_log_odds(labels)
        intercept_grad_sq_sum = 0.0
        rng = np.random.default_rng(0)
        l1_penalty = self.l1
        for _ in range(self.passes):
            for row_idx in rng.permutation(len(rows)):
                features = rows[row_idx]
                grad_norms = np.sqrt(grad_sq_sums[features])
                weights = self._weights(z[features], grad_norms, l1_penalty)
                error = labels[row_idx] - (
                    0.5 + 0.5 * math.tanh(0.5 * (intercept + weights.sum()))
                )
                grad_sq_sums[features] = updated_sq_sums = (
                    grad_norms * grad_norms + error * error
                )
                z[features] += (
                    error
                    + (np.sqrt(updated_sq_sums) - grad_norms) / self.alpha * weights
                )
                intercept_grad_sq_sum += error * error
                intercept += (
                    self.alpha * error / (self.beta + math.sqrt(intercept_grad_sq_sum))
                )
                l1_penalty += self.l1 / len(rows)
        return self._weights(z, np.sqrt(grad_sq_sums), l1_penalty), float(intercept)

    def _weights(
        self, z: np.ndarray, grad_norms: np.ndarray, l1_penalty: float
    ) -> np.ndarray:
        return np.maximum(z - l1_penalty, 0) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed with a prior that assumes it is rare."""
    return math.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))
