"""Gradient-boosted trees for two classes, on small tables of features."""

import numpy as np

DEPTH = 4
TREES = 40
RATE = 0.3
BINS = 16


class BoostedTrees:
    """Trees of fixed depth, each held as arrays: features and limits of its inner nodes, values of its leaves."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.trees = []
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        limits = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for f in x.T]
        binned = np.stack([np.searchsorted(lim, f) for lim, f in zip(limits, x.T)], axis=1)
        odds = np.full(len(y), self.base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            odds += self._grow(binned, limits, y - chance, chance * (1 - chance))

    def _grow(self, binned: np.ndarray, limits: list, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        node = np.zeros(len(slope), np.int64)
        features, cuts = np.zeros(2 ** DEPTH - 1, np.int64), np.full(2 ** DEPTH - 1, np.inf)
        width = BINS * binned.shape[1]
        for place in range(2 ** DEPTH - 1):
            here = np.flatnonzero(node == place)
            cells = (binned[here] + np.arange(0, width, BINS)).ravel()
            g, h = (np.cumsum(np.bincount(cells, np.repeat(w[here], binned.shape[1]), width).reshape(-1, BINS), axis=1)
                    for w in (slope, weight))
            gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
            f, k = np.unravel_index(np.argmax(gain[:, :-1]), gain[:, :-1].shape)
            best = gain[f, k] if k < len(limits[f]) else 0.0
            if best > 1e-6:
                features[place], cuts[place], right = f, limits[f][k], binned[here, f] > k
            node[here] = 2 * place + 1 + (right if best > 1e-6 else 0)
        leaf = node - (2 ** DEPTH - 1)
        values = RATE * np.bincount(leaf, slope, 2 ** DEPTH) / (np.bincount(leaf, weight, 2 ** DEPTH) + 1)
        self.trees.append((features, cuts, values))
        return values[leaf]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, values in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            out += values[node - (2 ** DEPTH - 1)]
        return out
