"""Gradient-boosted trees for two classes, small enough to fit on a bounded sample."""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of fixed depth, each fitted to what the ones before leave of the log loss."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, least: float = 1.0):
        self.count, self.depth, self.rate, self.least = trees, depth, rate, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        import numpy as np

        n, features = x.shape
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(features)], 1)
        slot = binned + np.arange(features) * BINS
        score, self.trees = np.zeros(n), []
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            slope, weight = y - p, p * (1 - p)
            node = np.zeros(n, "i8")
            feature = np.zeros(2 ** self.depth - 1, "i8")
            limit = np.full(2 ** self.depth - 1, np.inf)
            for level in range(self.depth):
                first, width = 2 ** level - 1, 2 ** level
                at = ((node - first)[:, None] * features * BINS + slot).ravel()
                g, h = (np.bincount(at, np.repeat(v, features), width * features * BINS)
                        .reshape(width, features, BINS).cumsum(2) for v in (slope, weight))
                whole_g, whole_h = g[:, :1, -1:], h[:, :1, -1:]
                gain = g ** 2 / (h + self.least) + (whole_g - g) ** 2 / (whole_h - h + self.least)
                gain = gain[:, :, :-1].reshape(width, -1)
                best = gain.argmax(1)
                worth = gain[np.arange(width), best] > (whole_g ** 2 / (whole_h + self.least)).ravel() + 1e-6
                f, b = np.divmod(best, BINS - 1)
                feature[first:first + width] = f
                limit[first:first + width] = np.where(worth, cuts[b, f], np.inf)
                node = 2 * node + 1 + (x[np.arange(n), feature[node]] > limit[node])
            leaf = node - (2 ** self.depth - 1)
            g, h = (np.bincount(leaf, v, 2 ** self.depth) for v in (slope, weight))
            value = self.rate * g / (h + self.least)
            self.trees.append((feature, limit, value))
            score += value[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for each row."""
        import numpy as np

        score, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), "i8")
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            score += value[node - (2 ** self.depth - 1)]
        return score
