"""A small logistic regression for models fitted on a bounded sample."""

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Coefficients, the intercept last, by Newton's method with a ridge penalty.

    ``y`` holds probabilities or labels.  Without rows all coefficients are 0.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    weight = np.ones(len(x)) if weight is None else weight
    beta, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 0.01
    for _ in range(30):
        p = sigmoid(x @ beta)
        slope = x.T @ (weight * (p - y)) + penalty * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def apply_logistic(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return sigmoid(x @ beta[:-1] + beta[-1])
