"""Gradient-boosted trees for two classes, small enough to be broadcast."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic boosting of complete trees of ``depth`` over binned features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3):
        self.depth = depth
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        binned = self._binned(features)
        self.base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margin, self.trees = np.full(len(labels), self.base), []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            tree, leaf = self._grow(binned, labels - chance, chance * (1 - chance), rate)
            self.trees.append(tree)
            margin += tree[2][leaf]

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column) for e, column in zip(self.edges, features.T, strict=True)])

    def _grow(self, binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, rate: float):
        """A tree as (feature, highest bin that goes left, leaf values), and each row's leaf."""
        feature, cut = np.zeros(2**self.depth, int), np.full(2**self.depth, BINS)
        node = np.ones(len(slope), int)
        for level in range(self.depth):
            for at in range(2**level, 2 ** (level + 1)):
                rows = np.flatnonzero(node == at)
                if not len(rows):
                    continue
                g, h = (np.stack([np.bincount(b[rows], w[rows], BINS) for b in binned]).cumsum(1) for w in (slope, bend))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                best = int(gain.argmax())
                feature[at], cut[at] = divmod(best, BINS)
            node = 2 * node + (binned[feature[node], np.arange(len(node))] > cut[node])
        leaf = node - 2**self.depth
        value = rate * np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, bend, 2**self.depth) + 1)
        return (feature, cut, value), leaf

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        binned, rows = self._binned(features), np.arange(len(features))
        total = np.full(len(features), self.base)
        for feature, cut, value in self.trees:
            node = np.ones(len(features), int)
            for _ in range(self.depth):
                node = 2 * node + (binned[feature[node], rows] > cut[node])
            total += value[node - 2**self.depth]
        return total
