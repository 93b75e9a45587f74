"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one linear score and are separated by ordered thresholds:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def scaled(self, scales: np.ndarray) -> "SparseRows":
        """Multiply each column by its scale, dropping the columns whose scale is 0."""
        indices = np.flatnonzero(scales[self.columns])
        column_map = np.cumsum(scales != 0) - 1
        rows = self.rows[indices]
        columns = self.columns[indices]
        values = self.values[indices]
        return SparseRows(
            self.count, rows, column_map[columns], values * scales[columns]
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted ``grades``, ``thresholds`` between them and feature ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        ratings: np.ndarray,
        scales: np.ndarray,
        penalty: float,
    ) -> "OrdinalModel":
        """Fit by maximising the log-likelihood minus the L2 term ``penalty / 2 * ||weights||^2``.

        The penalty applies to the weights of the scaled features. A scale of 0 excludes a feature.
        """
        grades, labels = np.unique(ratings, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(len(scales)))
        features, num_features = features.scaled(scales), np.count_nonzero(scales)

        def get_thresholds(params: np.ndarray) -> np.ndarray:
            # Parameterised as the first threshold and log gaps, so the thresholds stay ordered.
            return np.cumsum(
                np.append(params[num_features], np.exp(params[num_features + 1 :]))
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:num_features]
            gaps = np.exp(params[num_features + 1 :])
            cutpoints = np.concatenate([[-np.inf], get_thresholds(params), [np.inf]])
            scores = features.times(weights)
            logit_below = cutpoints[labels] - scores
            logit_above = scores - cutpoints[labels + 1]
            inner_counts = np.bincount(labels)[1:-1]
            loss = (np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above)).sum()
            loss += penalty / 2 * weights @ weights - inner_counts @ np.log(
                -np.expm1(-gaps)
            )

            p_below = _sigmoid(logit_below)
            p_above = _sigmoid(logit_above)
            grad_terms = (p_above - p_below)[features.rows] * features.values
            weight_grad = (
                np.bincount(features.columns, grad_terms, num_features)
                + penalty * weights
            )
            threshold_grad = (
                np.bincount(labels, p_below)[1:] - np.bincount(labels, p_above)[:-1]
            )
            suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
            log_gap_grad = gaps * (
                suffix_sums[1:] + inner_counts * np.exp(-gaps) / np.expm1(-gaps)
            )
            return loss, np.concatenate([weight_grad, suffix_sums[:1], log_gap_grad])

        best_params = _minimise(objective, np.zeros(num_features + len(grades) - 1))
        weights = scales.copy()
        weights[scales != 0] *= best_params[:num_features]
        return cls(grades, get_thresholds(best_params), weights)

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each row and each grade ``g``."""
        cutpoints = np.append(-np.inf, self.thresholds)
        return _sigmoid(features.times(self.weights)[:, None] - cutpoints)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss converges."""
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if not gradient.any() or losses[0] - loss <= _TOLERANCE * loss:
            return params
        step = -_apply_inverse_hessian(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        losses.append(loss)
        params, (loss, gradient) = params + step, trial
    raise ArithmeticError(
        f"the fit did not converge in {_MAX_ITERATIONS} steps; raise the penalty"
    )


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
