"""Logistic regression on a small table of grouped counts."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised cross-entropy, using damped Newton steps.

    Row i of `features` represents `counts[i]` examples, of which the fraction `targets[i]` is positive.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to log-odds. Both are 0 if there are no examples.

    Targets are smoothed with one pseudo-example per class, so the slope stays finite when the classes are separable.
    """
    n_positive = counts[is_positive].sum()
    n_negative = counts[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = fit_logistic(
        np.column_stack([scores, np.ones(len(scores))]), targets, counts, ridge=1e-4
    )
    return float(slope), float(intercept)
