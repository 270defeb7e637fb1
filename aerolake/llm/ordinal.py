"""Cumulative-link regression: one score, ordered thresholds between grades."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), with one ``weights`` for all k."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and k; never rises with k."""
        return _sigmoid(score[:, None] - self.thresholds[None])

    def expected(self, score: np.ndarray) -> np.ndarray:
        return self.tails(score).sum(1)


def fit(features: np.ndarray, grades: np.ndarray, levels: int, l2: float = 1e-3,
        steps: int = 400, rate: float = 0.05, weight: Sequence[float] | None = None) -> OrdinalModel:
    """Maximise the likelihood of ``grades`` (0 to ``levels`` - 1) with Adam.

    Thresholds stay in order because only the logarithms of their gaps are
    free. Each grade counts by its ``weight`` in total, however rare it is; by
    default all count alike. Without rows, all weights are zero and every tail
    is small.
    """
    n, width = features.shape
    free = np.concatenate([np.zeros(width), [0.0], np.zeros(max(levels - 2, 0))])
    if not n:
        return OrdinalModel(np.zeros(width), 3.0 + np.arange(levels - 1))
    share = ((np.ones(levels) if weight is None else np.asarray(weight, float))
             / np.maximum(np.bincount(grades, minlength=levels), 1))[grades]
    share /= share.sum()
    first, second = np.zeros_like(free), np.zeros_like(free)
    rows = np.arange(n)

    def thresholds(p: np.ndarray) -> np.ndarray:
        return p[width] + np.concatenate([[0.0], np.cumsum(np.exp(p[width + 1:]))])

    for step in range(1, steps + 1):
        cuts = np.concatenate([[-np.inf], thresholds(free), [np.inf]])
        score = features @ free[:width]
        upper, lower = _sigmoid(cuts[grades + 1] - score), _sigmoid(cuts[grades] - score)
        chance = np.maximum(upper - lower, 1e-9)
        up, low = share * upper * (1 - upper) / chance, share * lower * (1 - lower) / chance
        by_cut = np.zeros((n, levels + 1))
        by_cut[rows, grades + 1] -= up
        by_cut[rows, grades] += low
        d_cuts = by_cut.sum(0)[1:-1]
        d_gaps = np.cumsum(d_cuts[::-1])[::-1][1:] * np.exp(free[width + 1:])
        slope = np.concatenate([features.T @ (up - low) + l2 * free[:width], [d_cuts.sum()], d_gaps])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        free -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(free[:width], thresholds(free))
