"""Turning a classifier's margins into chances."""

from __future__ import annotations

import numpy as np


def fit_chances(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the chance of label 1.

    ``share`` is the share of label 1 where the scores will be used; the
    examples may have another.  Targets are kept off 0 and 1, so classes that
    margins tell apart completely still get a finite slope.
    """
    ones = labels.sum()
    zeros = len(labels) - ones
    share = min(max(share, 1e-3), 1 - 1e-3)
    if not ones or not zeros:
        return 0.0, float(np.log(share / (1 - share)))
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weight = np.where(labels == 1, share / ones, (1 - share) / zeros)
    centre, spread = margins.mean(), margins.std() + 1e-9
    x = np.stack([(margins - centre) / spread, np.ones(len(margins))], 1)
    curve = np.array([0.0, np.log(share / (1 - share))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (chance - target)) + 1e-6 * curve
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(curve[0] / spread), float(curve[1] - curve[0] * centre / spread)


def chances(margins: np.ndarray, slope: float, shift: float) -> np.ndarray:
    """The chance of label 1 for each margin."""
    return 1 / (1 + np.exp(-np.clip(slope * margins + shift, -500, 500)))
