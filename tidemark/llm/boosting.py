"""Gradient-boosted decision trees for a small table of features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Tree = list[tuple[int, float, float]]       # per node of a full tree: feature, threshold, leaf value


@dataclass
class BoostedTrees:
    """Logistic boosting: the summed leaf values are log-odds."""

    trees: list[Tree]
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.prior)
        for tree in self.trees:
            at = np.zeros(len(features), np.int64)
            split = np.array([n[0] for n in tree]), np.array([n[1] for n in tree])
            for _ in range(self.depth):
                right = features[np.arange(len(features)), split[0][at]] > split[1][at]
                at = 2 * at + 1 + right
            total += np.array([n[2] for n in tree])[at]
        return 1 / (1 + np.exp(-total))


def boost(features: np.ndarray, truth: np.ndarray, rounds: int = 40, depth: int = 3,
          rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit full trees of ``depth`` to the logistic loss by Newton steps."""
    share = min(max(truth.mean(), 1e-3), 1 - 1e-3)
    model = BoostedTrees([], depth, float(np.log(share / (1 - share))))
    total = np.full(len(truth), model.prior)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend = truth - p, p * (1 - p)
        tree: Tree = [(0, np.inf, 0.0)] * (2 ** (depth + 1) - 1)
        at = np.zeros(len(truth), np.int64)
        for node in range(len(tree)):
            rows = np.flatnonzero(at == node)
            g, h = slope[rows], bend[rows]
            value = rate * g.sum() / (h.sum() + ridge)
            if node >= 2 ** depth - 1:
                tree[node] = (0, np.inf, value)
                total[rows] += value
                continue
            best = (0.0, 0, np.inf)
            for f in range(features.shape[1]):
                column = features[rows, f]
                for threshold in np.unique(column)[:-1]:
                    left = column <= threshold
                    gl, hl = g[left].sum(), h[left].sum()
                    gain = (gl ** 2 / (hl + ridge) + (g.sum() - gl) ** 2 / (h.sum() - hl + ridge)
                            - g.sum() ** 2 / (h.sum() + ridge))
                    best = max(best, (gain, f, threshold))
            tree[node] = (best[1], best[2], 0.0)
            at[rows] = 2 * node + 1 + (features[rows, best[1]] > best[2])
        model.trees.append(tree)
    return model
