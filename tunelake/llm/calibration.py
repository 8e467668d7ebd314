"""Turning a classifier's margins into probabilities."""

from __future__ import annotations

import numpy as np


def logistic_curve(margin: np.ndarray, y: np.ndarray, balanced: bool = False) -> tuple[float, float]:
    """Slope and offset that fit labels to margins (Platt scaling, damped Newton steps).

    Smoothed targets keep the curve finite where the margins separate the labels.
    ``balanced`` gives both labels the same total weight, which suits a rare one.
    """
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    weight = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum()) if balanced else np.ones(len(y))
    design = np.column_stack([margin, np.ones_like(margin)])
    curve = start = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        bend = design.T @ (design * (weight * p * (1 - p))[:, None]) + np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, design.T @ (weight * (target - p)) - (curve - start)), -0.5, 0.5)
    return float(curve[0]), float(curve[1])
