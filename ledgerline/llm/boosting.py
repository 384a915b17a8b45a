"""Gradient-boosted regression trees for a yes-or-no question, for small tables of numbers."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting. Each tree asks one question a level; questions compare a feature with a quantile."""

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.2, smallest: float = 1.0):
        self.rounds, self.depth, self.rate, self.smallest = rounds, depth, rate, smallest
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> BoostedTrees:
        weight = np.ones(len(y)) if weight is None else weight
        share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        cuts = [(i, c) for i in range(x.shape[1]) for c in np.unique(np.quantile(x[:, i], np.linspace(0, 0.97, 24)))
                if c < x[:, i].max()]
        above = np.array([x[:, i] > c for i, c in cuts])
        score = np.full(len(y), self.start)
        for _ in range(self.rounds if len(cuts) else 0):
            p = 1 / (1 + np.exp(-score))
            slope, bend = weight * (y - p), weight * p * (1 - p)
            leaf, asked = np.zeros(len(y), int), []
            for level in range(self.depth):
                # The question that fits the slopes best over all leaves of this level.
                gain = np.zeros(len(cuts))
                for node in range(1 << level):
                    inside = leaf == node
                    s, b = above[:, inside] @ slope[inside], above[:, inside] @ bend[inside]
                    all_s, all_b = slope[inside].sum(), bend[inside].sum()
                    gain += s ** 2 / (b + self.smallest) + (all_s - s) ** 2 / (all_b - b + self.smallest)
                asked.append(int(gain.argmax()))
                leaf = 2 * leaf + above[asked[-1]]
            value = self.rate * (np.bincount(leaf, slope, 1 << self.depth)
                                 / (np.bincount(leaf, bend, 1 << self.depth) + self.smallest))
            self.trees.append(([cuts[q] for q in asked], value))
            score += value[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for asked, value in self.trees:
            leaf = np.zeros(len(x), int)
            for i, cut in asked:
                leaf = 2 * leaf + (x[:, i] > cut)
            score += value[leaf]
        return 1 / (1 + np.exp(-score))
