"""Gradient-boosted trees on feature histograms, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of equal depth, one row per tree.

    ``feature`` and ``limit`` hold the inner nodes in level order: a value
    above the limit goes right.  ``leaf`` holds the additions to the log-odds.
    """

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        depth = self.leaf.shape[1].bit_length() - 1
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              least: float = 5.0) -> Trees:
    """Fit to labels 0 and 1 by second-order boosting of the logistic loss.

    Each feature is cut into at most ``bins`` quantile bins; a level of a tree
    is grown from one histogram of gradients per feature.  ``least`` is the
    smallest curvature (about four times the rows) a side must keep.  Without
    rows, or with one class alone, the answer is a constant.
    """
    inner, width = (1 << depth) - 1, x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    score = np.full(len(y), base)
    features, limits, leaves = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        feature, limit = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            best, at = np.full(count, 1e-6), np.full((count, 2), -1)
            for j in range(width):
                cell = (node - first) * bins + binned[:, j]
                g = np.bincount(cell, slope, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(cell, bend, count * bins).reshape(count, bins).cumsum(axis=1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(h < least) | (right_h < least)] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(count), top] > best
                best[better], at[better] = gain[np.arange(count), top][better], np.stack([np.full(count, j), top], 1)[better]
            for k in np.flatnonzero(at[:, 0] >= 0):
                feature[first + k], limit[first + k] = at[k, 0], cuts[at[k, 0]][at[k, 1]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
        at_leaf = node - inner
        g, h = np.bincount(at_leaf, slope, inner + 1), np.bincount(at_leaf, bend, inner + 1)
        leaf = rate * g / (h + 1)
        score += leaf[at_leaf]
        features.append(feature), limits.append(limit), leaves.append(leaf)
    return Trees(base, np.array(features), np.array(limits), np.array(leaves))
