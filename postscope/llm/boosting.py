"""Gradient-boosted decision trees for two classes, small enough to fit on a bounded sample and to broadcast.

Each tree asks the same question at all nodes of a level, so a leaf is the number formed by the answers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    features: np.ndarray  # trees x levels
    limits: np.ndarray  # trees x levels; the answer is whether the feature exceeds the limit
    leaves: np.ndarray  # trees x 2 ** levels

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the first class for each row."""
        total = np.zeros(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            leaf = np.zeros(len(x), np.int64)
            for feature, limit in zip(features, limits):
                leaf = 2 * leaf + (x[:, feature] > limit)
            total += leaves[leaf]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 30, levels: int = 4, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit to rows ``x`` with labels ``y`` (0 or 1) by Newton steps on the logistic loss."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)]
    margin = np.zeros(len(x))
    features, limits, leaves = np.zeros((trees, levels), np.int64), np.zeros((trees, levels)), np.zeros((trees, 2**levels))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        leaf = np.zeros(len(x), np.int64)
        for level in range(levels):
            best = (-1.0, 0, 0)
            for f, own in enumerate(binned):
                if not len(cuts[f]):
                    continue
                shape = (2**level, len(cuts[f]) + 1)
                at = leaf * shape[1] + own
                g, h = (np.bincount(at, w, shape[0] * shape[1]).reshape(shape).cumsum(1) for w in (slope, bend))
                low, high = g[:, :-1] ** 2 / (h[:, :-1] + 1), (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + 1)
                gains = (low + high).sum(0)
                best = max(best, (float(gains.max()), f, int(gains.argmax())))
            _, f, cut = best
            features[tree, level], limits[tree, level] = f, cuts[f][cut] if len(cuts[f]) else np.inf
            leaf = 2 * leaf + (binned[f] > cut)
        g, h = np.bincount(leaf, slope, 2**levels), np.bincount(leaf, bend, 2**levels)
        leaves[tree] = rate * g / (h + 1)
        margin += leaves[tree][leaf]
    return Trees(features, limits, leaves)
