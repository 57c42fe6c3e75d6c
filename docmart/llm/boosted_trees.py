"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Features are cut into at most 64 bins once; every split search is then a histogram of gradients.
A tree is a complete binary tree of fixed depth stored level by level, so scoring walks all trees
of all rows at once with array lookups instead of node objects.
"""

from __future__ import annotations

import dataclasses

import numpy as np

BINS = 64


@dataclasses.dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` are (trees, 2**depth - 1); ``leaf`` is (trees, 2**depth)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        rows, trees = len(x), len(self.feature)
        inner = self.feature.shape[1]
        node = np.zeros((rows, trees), dtype=np.int64)
        tree, row = np.arange(trees), np.arange(rows)[:, None]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return _sigmoid(self.base + self.leaf[tree, node - inner].sum(axis=1))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        smoothing: float = 5.0) -> BoostedTrees:
    """Fit boosted trees to rows ``x`` with classes ``y`` (0 or 1) by Newton steps on the log loss.

    Without rows, or with one class only, the model is a constant.
    """
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, feature, threshold, leaf)
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(width)], axis=1)
    cell = binned + np.arange(width) * BINS
    raw = np.full(len(y), base)
    for t in range(trees):
        p = _sigmoid(raw)
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            slot = ((node - first)[:, None] * (width * BINS) + cell).ravel()
            size = nodes * width * BINS
            g = np.bincount(slot, np.repeat(gradient, width), size).reshape(nodes, width, BINS).cumsum(axis=2)
            h = np.bincount(slot, np.repeat(curvature, width), size).reshape(nodes, width, BINS).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing)
                    - g_all ** 2 / (h_all + smoothing))
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for k in range(nodes):
                j, cut = divmod(int(best[k]), BINS)
                if cut < len(edges[j]) and gain[k, j, cut] > 1e-6:
                    feature[t, first + k], threshold[t, first + k] = j, edges[j][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, curvature, inner + 1) + smoothing)
        raw += leaf[t][at]
    return BoostedTrees(base, feature, threshold, leaf)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))
