"""Small gradient-boosted trees for binary labels, for models that travel to tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of one depth: for each, the features and bins that split its inner nodes, and its leaf values."""

    edges: list[np.ndarray]
    prior: float
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], "left") for k, e in enumerate(self.edges)], axis=1).astype(np.uint8)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of label 1."""
        bins, at_row = self.binned(rows), np.arange(len(rows))
        total = np.full(len(rows), self.prior)
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + 1 + (bins[at_row, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, *, trees: int = 60, depth: int = 4, rate: float = 0.25, ridge: float = 5.0) -> BoostedTrees:
    """Fit by second-order boosting on histograms; needs both labels among the rows."""
    edges = []
    for column in rows.T:
        values = np.sort(column)
        cuts = values[np.linspace(0, len(values) - 1, BINS + 1).astype(int)][1:-1]
        edges.append(np.array(sorted({*cuts.tolist(), *((0.0,) if values[0] == 0 < values[-1] else ())}))[: BINS - 1])
    share = labels.mean()
    model = BoostedTrees(edges, float(np.log(share / (1 - share))))
    bins, n_features = model.binned(rows), rows.shape[1]
    codes = bins + np.arange(n_features) * BINS
    margin = np.full(len(rows), model.prior)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        features, cuts = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, BINS)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, n_features * BINS
            code = (codes + (node - first)[:, None] * width).ravel()
            sums = [np.bincount(code, np.repeat(v, n_features), 2**level * width).reshape(2**level, n_features, BINS).cumsum(2) for v in (slope, weight)]
            (left_s, left_w), (all_s, all_w) = sums, (s[:, :, -1:] for s in sums)
            gain = left_s**2 / (left_w + ridge) + (all_s - left_s) ** 2 / (all_w - left_w + ridge) - all_s**2 / (all_w + ridge)
            best = gain.reshape(2**level, -1).argmax(axis=1)
            features[first : first + 2**level], cuts[first : first + 2**level] = best // BINS, best % BINS
            node = 2 * node + 1 + (bins[np.arange(len(rows)), features[node]] > cuts[node])
        leaf = node - (2**depth - 1)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + ridge)
        margin += leaves[leaf]
        model.features.append(features)
        model.cuts.append(cuts)
        model.leaves.append(leaves)
    return model
