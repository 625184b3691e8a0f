"""Gradient-boosted trees for yes/no decisions on a few dozen numeric features.

Small enough to fit on the Spark driver from a bounded set of labelled rows, and to travel with
tasks, where it scores whole batches with numpy.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth, each fitted to what the earlier ones leave, over binned features."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, least: float = 3.0):
        self.count, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """rows: one row of features each; labels: 0 or 1."""
        points = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, points)) for column in rows.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, rows.T)], axis=1)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        score = np.full(len(rows), self.start)
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            tree, leaf = self._grow(binned, labels - p, p * (1 - p))
            self.trees.append(tree)
            score += tree[2][leaf]
        return self

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        """One tree as (feature, threshold) of its inner nodes in level order and the values of its leaves."""
        features, limits = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, np.inf)
        node = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            width = 2 ** level
            best = np.zeros(width)
            cut = np.full(width, self.bins)
            chosen = np.zeros(width, np.int64)
            for f in range(binned.shape[1]):
                at = node * self.bins + binned[:, f]
                g = np.bincount(at, slope, width * self.bins).reshape(width, -1)
                h = np.bincount(at, curve, width * self.bins).reshape(width, -1)
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain = (left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1))
                gain[(left_h < self.least / 4) | (all_h - left_h < self.least / 4)] = 0
                k = gain.argmax(1)
                top = gain[np.arange(width), k]
                better = top > best + 1e-9
                best[better], cut[better], chosen[better] = top[better], k[better], f
            for w in range(width):
                if cut[w] < len(self.edges[chosen[w]]):
                    features[width - 1 + w], limits[width - 1 + w] = chosen[w], self.edges[chosen[w]][cut[w]]
                else:
                    cut[w] = self.bins
            node = 2 * node + (binned[np.arange(len(node)), chosen[node]] > cut[node])
        g, h = np.bincount(node, slope, 2 ** self.depth), np.bincount(node, curve, 2 ** self.depth)
        return (features, limits, self.rate * g / (h + 1)), node

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of a yes for each row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, limits, values in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += values[node - (2 ** self.depth - 1)]
        return total
