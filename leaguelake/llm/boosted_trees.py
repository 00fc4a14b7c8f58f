"""Gradient-boosted decision trees for small training sets, with vectorized prediction."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Predicts the log odds of class 1. Trees are complete: node i has children 2i + 1 and 2i + 2."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2):
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(np.unique(cuts[:, f]), x[:, f], "left") for f in range(x.shape[1])], axis=1)
        self.depth, self.rate, self.trees = depth, rate, []
        odds = np.zeros(len(y))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            tree = self._grow(binned, cuts, y - chance, chance * (1 - chance))
            self.trees.append(tree)
            odds += rate * self._leaf_values(tree, x)

    def _grow(self, binned: np.ndarray, cuts: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
        inner = 2**self.depth - 1
        feature, limit, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 2**self.depth)
        at = np.zeros(len(gradient), int)
        for node in range(len(value)):
            own = np.flatnonzero(at == node)
            g, h = gradient[own].sum(), weight[own].sum() + 1.0
            value[node] = g / h
            if node >= inner:
                continue
            best = 1e-6
            for f in range(binned.shape[1]):
                left_g = np.bincount(binned[own, f], gradient[own], BINS).cumsum()[:-1]
                left_h = np.bincount(binned[own, f], weight[own], BINS).cumsum()[:-1] + 1.0
                gain = left_g**2 / left_h + (g - left_g) ** 2 / (h - left_h + 2.0) - g * g / h
                split = int(gain.argmax())
                if gain[split] > best and split < len(values := np.unique(cuts[:, f])):
                    best, feature[node], limit[node] = gain[split], f, values[split]
            right = binned[own, feature[node]] > np.searchsorted(np.unique(cuts[:, feature[node]]), limit[node], "left")
            at[own] = 2 * node + 1 + (right & np.isfinite(limit[node]))
        return feature, limit, value

    def _leaf_values(self, tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
        feature, limit, value = tree
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
        return value[node]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.rate * sum(self._leaf_values(tree, x) for tree in self.trees)
