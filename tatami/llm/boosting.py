"""Gradient boosted trees for small tables of numbers, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tatami.llm.common import sigmoid


@dataclass
class Trees:
    """Complete trees of one depth: node n splits to 2n + 1 (at most ``cut``) and 2n + 2."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    bias: float

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.bias)
        inner = self.features.shape[1]
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
            total += leaf[node - inner]
        return sigmoid(total)


def fit_trees(rows: np.ndarray, labels: np.ndarray, count: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Trees fitted one after another to the gradient of the logistic loss."""
    width = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    columns = binned + np.arange(width) * bins
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    total = np.full(len(labels), bias)
    inner = (1 << depth) - 1
    features, cuts, leaves = np.zeros((count, inner), np.int64), np.zeros((count, inner)), np.zeros((count, inner + 1))
    for tree in range(count):
        chance = sigmoid(total)
        pull, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            place = ((node - first)[:, None] * (width * bins) + columns).ravel()
            sums = [
                np.bincount(place, np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                for x in (pull, weight)
            ]
            left, right = sums, [x[:, :, -1:] - x for x in sums]
            gain = (left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)).reshape(nodes, -1)
            feature, at = np.divmod(gain.argmax(axis=1), bins)
            own = first + np.arange(nodes)
            features[tree, own] = feature
            cuts[tree, own] = [edges[f][b] if b < len(edges[f]) else np.inf for f, b in zip(feature, at, strict=True)]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > cuts[tree, node])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += leaves[tree, leaf]
    return Trees(features, cuts, leaves, bias)
