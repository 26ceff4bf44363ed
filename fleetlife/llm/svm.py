"""A linear support vector machine for samples that fit in memory."""

from __future__ import annotations

import numpy as np


def fit_linear(
    rows: np.ndarray, positive: np.ndarray, penalty: float = 10.0, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise half the squared weights plus ``penalty`` times the mean squared hinge loss.

    Both classes count equally, however many rows they have. Solved by accelerated gradient steps.
    """
    rows = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(rows.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(rows.dtype)
    # Power iteration for the steepest curvature of the loss.
    probe = np.ones(rows.shape[1], rows.dtype)
    curve = 0.0
    for _ in range(20):
        probe = rows.T @ (share * (rows @ probe))
        curve = float(np.linalg.norm(probe))
        probe /= max(curve, 1e-12)
    rate = 1 / (1 + 2.2 * penalty * curve)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        slope = ahead - 2 * penalty * (rows.T @ (share * sign * slack))
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def squash(margin: np.ndarray, slope: float = 1.0, middle: float = 0.0) -> np.ndarray:
    """A score from 0 to 1 that is 0.5 at ``middle``."""
    return 1 / (1 + np.exp(-np.clip(slope * (margin - middle), -60, 60)))
