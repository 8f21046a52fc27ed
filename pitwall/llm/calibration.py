"""Probability calibration for raw scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_L2_PENALTY = 1e-6


@dataclass(frozen=True)
class Sigmoid:
    """A logistic function that maps a score to a probability."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))


def fit_sigmoid(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> Sigmoid:
    """Fit a sigmoid by Platt scaling, given the positive and negative sample counts per score.

    Targets are smoothed away from 0 and 1, so the parameters stay finite on separable data.
    """
    pos_target = (positives.sum() + 1) / (positives.sum() + 2)
    neg_target = 1 / (negatives.sum() + 2)
    counts = positives + negatives
    target_sums = pos_target * positives + neg_target * negatives
    features = np.stack([scores, np.ones(len(scores))], axis=1)

    def log_loss(params: np.ndarray) -> float:
        return counts @ np.logaddexp(0, features @ params) - target_sums @ (
            features @ params
        )

    params = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        probs = Sigmoid(*params)(scores)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * probs - target_sums))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return Sigmoid(*params.tolist())
