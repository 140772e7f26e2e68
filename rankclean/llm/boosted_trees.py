"""Gradient-boosted regression trees for yes-or-no answers, in numpy."""

from __future__ import annotations

import numpy as np

DEPTH = 3
BINS = 32


class BoostedTrees:
    """Trees of fixed depth over binned features; each adds to the log-odds of a yes."""

    def __init__(self, features: np.ndarray, answers: np.ndarray, trees: int = 40, rate: float = 0.3):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in features.T]
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        bins, odds = self._bins(features), np.zeros(len(features))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            tree = self._grow(bins, answers - chance, chance * (1 - chance), rate)
            self.trees.append(tree)
            odds += self._leaf_values(tree, bins)

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)], axis=1)

    def _grow(self, bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, rate: float) -> tuple:
        """Split level by level where the loss falls most. Node k has the children 2k+1 and 2k+2."""
        feature, cut = np.zeros(2 ** DEPTH - 1, int), np.full(2 ** DEPTH - 1, BINS)
        at = np.zeros(len(bins), int)
        for node in range(len(feature)):
            rows, best = np.flatnonzero(at == node), 1e-6
            total, mass = slope[rows].sum(), weight[rows].sum()
            for f in range(bins.shape[1]):
                left = np.cumsum(np.bincount(bins[rows, f], slope[rows], BINS))
                held = np.cumsum(np.bincount(bins[rows, f], weight[rows], BINS))
                gain = left ** 2 / (held + 1) + (total - left) ** 2 / (mass - held + 1) - total ** 2 / (mass + 1)
                if gain.max() > best:
                    best, feature[node], cut[node] = gain.max(), f, gain.argmax()
            at[rows] = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
        leaves = at - len(feature)
        values = rate * np.bincount(leaves, slope, 2 ** DEPTH) / (np.bincount(leaves, weight, 2 ** DEPTH) + 1)
        return feature, cut, values

    def _leaf_values(self, tree: tuple, bins: np.ndarray) -> np.ndarray:
        feature, cut, values = tree
        at, rows = np.zeros(len(bins), int), np.arange(len(bins))
        for _ in range(DEPTH):
            at = 2 * at + 1 + (bins[rows, feature[at]] > cut[at])
        return values[at - len(feature)]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        return sum((self._leaf_values(tree, bins) for tree in self.trees), np.zeros(len(features)))
