"""Gradient-boosted trees for yes-or-no questions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; a tree's inner nodes are numbered level by level."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of "yes" for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        depth = (self.leaves.shape[1] - 1).bit_length()
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - (len(leaves) - 1)]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2,
                      bins: int = 32, smooth: float = 5.0) -> BoostedTrees:
    """Fit trees one after the other to the gradient of the logistic loss.

    Cuts lie between quantiles of each feature; a leaf's value is a Newton
    step, held back by ``smooth``.
    """
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    logit, made = np.full(len(y), base), ([], [], [])
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-logit))
        slope, curve = y - chance, chance * (1 - chance)
        node, features, cuts = np.zeros(len(y), np.int64), [], []
        for level in range(depth):
            width = 1 << level
            own = node - (width - 1)
            place = (own[:, None] * x.shape[1] + np.arange(x.shape[1])) * bins + binned
            sums = [np.bincount(place.ravel(), np.repeat(values, x.shape[1]), width * x.shape[1] * bins)
                    .reshape(width, x.shape[1], bins).cumsum(axis=2) for values in (slope, curve)]
            (left, left_curve), (whole, whole_curve) = sums, (s[:, :, -1:] for s in sums)
            gain = (left ** 2 / (left_curve + smooth)
                    + (whole - left) ** 2 / (whole_curve - left_curve + smooth))[:, :, :-1].reshape(width, -1)
            feature, at = np.divmod(gain.argmax(axis=1), bins - 1)
            features.extend(feature)
            cuts.extend(edges[at, feature])
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[own]] > at[own])
        leaf = node - ((1 << depth) - 1)
        value = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, curve, 1 << depth) + smooth)
        logit += value[leaf]
        for kept, part in zip(made, (features, cuts, value)):
            kept.append(part)
    return BoostedTrees(*map(np.array, made), base)
