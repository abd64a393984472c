"""Cumulative-link ordinal regression on sparse features.

A single weight vector scores each example, and ordered thresholds map the score to grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillcast.llm.optimizer import minimize

MAX_STEPS = 600


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. ``vector`` has one value per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalRegression:
    """A proportional-odds model: shared weights and increasing thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold ``k``."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def misfit(self, features: SparseRows, grades: np.ndarray) -> np.ndarray:
        """Return the total negative log-likelihood, then its weight and threshold gradients."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        lower = edges[grades]
        upper = edges[grades + 1]
        scores = features.times(self.weights)
        p_at_least = _sigmoid(scores - lower)
        p_above = _sigmoid(scores - upper)
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, lower - scores)
            + np.logaddexp(0, scores - upper)
            - np.log(gap_factor)
        )
        edge_grad = np.bincount(grades, 1 / gap_factor - p_at_least, len(edges))
        edge_grad -= np.bincount(grades + 1, p_above + 1 / gap_factor - 1, len(edges))
        weight_grad = features.transposed().times(p_at_least + p_above - 1)
        return np.concatenate([[loss.sum()], weight_grad, edge_grad[1:-1]])

    @classmethod
    def fit(
        cls, features: SparseRows, grades: np.ndarray, l1: float, steps: int = MAX_STEPS
    ) -> "OrdinalRegression":
        """Fit grades 0, 1, ... by maximum likelihood, with L1 penalty ``l1`` on the weights."""
        n_features = features.shape[1]
        max_grade = grades.max(initial=0)
        return cls.descend(
            lambda model: model.misfit(features, grades),
            n_features,
            max_grade,
            l1,
            steps,
        )

    @classmethod
    def descend(
        cls,
        loss_and_grad: Callable[["OrdinalRegression"], np.ndarray],
        n_features: int,
        max_grade: int,
        l1: float,
        steps: int = MAX_STEPS,
    ) -> "OrdinalRegression":
        """Like ``fit``, but with a callback that sums ``misfit`` over possibly distributed data.

        Weights are constrained to be non-negative, so a feature can only raise the grade. The
        thresholds are parameterised as the first threshold plus softplus gaps, which keeps them
        ordered. Training stops at convergence or after ``steps`` evaluations.
        """
        if not max_grade:
            return cls(np.zeros(n_features), np.zeros(0))

        def build_model(params: np.ndarray) -> "OrdinalRegression":
            gaps = np.logaddexp(0, params[n_features + 1 :]) + 1e-9
            return cls(
                params[:n_features], np.cumsum(np.append(params[n_features], gaps))
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            (loss,), weight_grad, threshold_grad = np.split(
                loss_and_grad(build_model(params)), [1, 1 + n_features]
            )
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
            gap_grad[1:] *= _sigmoid(params[n_features + 1 :])
            return loss + l1 * params[:n_features].sum(), np.append(
                weight_grad + l1, gap_grad
            )

        lower_bounds = np.append(np.zeros(n_features), np.full(max_grade, -np.inf))
        return build_model(minimize(objective, lower_bounds, steps))
