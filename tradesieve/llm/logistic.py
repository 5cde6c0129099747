"""Logistic regression on a bounded sparse sample, penalising logit differences between paired rows."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.shape[1]
        ).astype(float)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by the conjugate gradient method, to a relative residual norm of 0.01."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        prev_residual_sq = residual @ residual
        step_size = prev_residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / prev_residual_sq * direction
    return solution


def fit_with_logit_pairing(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    pairing: float,
    ridge: float,
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method with a backtracking line search.

    The objective is log loss + ``pairing`` / 2 |pair_diffs w|^2 + ``ridge`` / 2 |w|^2.
    """

    def penalty_matvec(vector: np.ndarray) -> np.ndarray:
        return ridge * vector + pairing * pair_diffs.transposed_times(
            pair_diffs.times(vector)
        )

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + weights @ penalty_matvec(weights) / 2

    def make_hessian_matvec(
        probabilities: np.ndarray,
    ) -> Callable[[np.ndarray], np.ndarray]:
        curvature = probabilities * (1 - probabilities)
        return lambda vector: features.transposed_times(
            curvature * features.times(vector)
        ) + penalty_matvec(vector)

    weights = np.zeros(features.shape[1])
    while True:
        probabilities, current_loss = sigmoid(features.times(weights)), compute_loss(
            weights
        )
        gradient = features.transposed_times(probabilities - labels) + penalty_matvec(
            weights
        )
        step = _conjugate_gradient(make_hessian_matvec(probabilities), gradient)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss - (gradient @ step) / 4:
            step = step / 2
        weights = weights - step
