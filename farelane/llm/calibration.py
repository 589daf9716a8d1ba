"""Probability calibration using Platt scaling on held-out examples."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50
_RIDGE_PENALTY = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_platt_scaling(scores, positives, negatives) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds, given class counts per score.

    Targets are smoothed by class size, so the fit stays finite even if the classes are separable.
    If either class has no examples, the identity mapping is returned.
    """
    positives = np.asarray(positives, float)
    negatives = np.asarray(negatives, float)
    n_positive = positives.sum()
    n_negative = negatives.sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    counts = positives + negatives
    targets = positives * (n_positive + 1) / (n_positive + 2) + negatives / (
        n_negative + 2
    )
    design = np.column_stack([scores, np.ones(len(counts))])

    def loss(coefs: np.ndarray) -> float:
        return counts @ np.logaddexp(0, design @ coefs) - targets @ (design @ coefs)

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (
            counts * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - counts * probs))
        coefs = min(
            (coefs + step * step_size for step_size in (0, 1, 1 / 2, 1 / 4, 1 / 8)),
            key=loss,
        )
    return float(coefs[0]), float(coefs[1])
