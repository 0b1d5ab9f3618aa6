"""Small linear classifiers that the driver fits on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_linear_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 20) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss.

    Newton steps: each solves the machine exactly for the rows now inside the margin.
    """
    x = np.c_[x, np.ones(len(x))]
    y = np.where(positive, 1.0, -1.0)
    kernel = x @ x.T
    inside = np.ones(len(x), bool)
    share = np.zeros(len(x))
    for _ in range(rounds):
        rows = np.flatnonzero(inside)
        share[:] = 0
        share[rows] = np.linalg.solve(kernel[np.ix_(rows, rows)] + np.eye(len(rows)) / cost, y[rows])
        now = y * (kernel @ share) < 1
        if not now.any() or (now == inside).all():
            break
        inside = now
    return x.T @ share


def fit_logistic(x: np.ndarray, positive: np.ndarray, weight: np.ndarray | None = None,
                 ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights (the last is the bias) of a logistic regression, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    weight = np.ones(len(x)) if weight is None else weight
    coefficients = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = logistic(x @ coefficients)
        slope = x.T @ (weight * (positive - chance)) - ridge * coefficients
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        coefficients += step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
