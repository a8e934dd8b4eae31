"""Logistic regression on a small table of counts that Spark has aggregated."""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP weights by Newton's method, under a unit-variance Gaussian centred on ``prior``. Labels may be soft."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + weights - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-8:
            break
        weights = min(
            (weights - step / 2**halvings for halvings in range(30)), key=loss
        )
    return weights
