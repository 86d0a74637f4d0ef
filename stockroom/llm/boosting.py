"""Small gradient-boosted trees for 0/1 labels, fitted in numpy on a bounded table."""

from __future__ import annotations

import numpy as np

CUTS = 24


class BoostedTrees:
    """Additive depth-limited regression trees on the logistic loss.

    Each tree is stored as full levels: in node ``i`` a row with ``feature > cut`` goes to
    child ``2 i + 2``, any other to ``2 i + 1``.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.2):
        self.trees, self.depth, self.rate, self.start = trees, depth, rate, 0.0
        self._fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _leaves(self, tree, rows: np.ndarray) -> np.ndarray:
        features, cuts, _ = tree
        node = np.zeros(len(rows), dtype=np.intp)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
        return node

    def fit(self, rows: np.ndarray, labels: np.ndarray, times: np.ndarray) -> BoostedTrees:
        """Learn from ``rows``, each of which counts as often as ``times`` says."""
        inner, mean = (1 << self.depth) - 1, np.clip(np.average(labels, weights=times), 1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[:-1], weights=times,
                                      method="inverted_cdf")) for column in rows.T]
        binned = [np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)]
        score = np.full(len(rows), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            pull, weight = times * (labels - p), times * np.maximum(p * (1 - p), 1e-6)
            features, chosen = np.zeros(inner, dtype=np.intp), np.full(inner, np.inf)
            node = np.zeros(len(rows), dtype=np.intp)
            for i in range(inner):
                mine = np.flatnonzero(node == i)
                best = 1e-6
                for f, places in enumerate(binned):
                    sums = np.bincount(places[mine], pull[mine], len(cuts[f]) + 1).cumsum()
                    sizes = np.bincount(places[mine], weight[mine], len(cuts[f]) + 1).cumsum()
                    left, right = sums[:-1], sums[-1] - sums[:-1]
                    gain = (left ** 2 / (sizes[:-1] + 1) + right ** 2 / (sizes[-1] - sizes[:-1] + 1)
                            - sums[-1] ** 2 / (sizes[-1] + 1))
                    if len(gain) and gain.max() > best:
                        best, features[i], chosen[i] = gain.max(), f, cuts[f][gain.argmax()]
                node[mine] = 2 * i + 1 + (rows[mine, features[i]] > chosen[i])
            values = np.bincount(node, pull, 2 * inner + 1) / (np.bincount(node, weight, 2 * inner + 1) + 1)
            self._fitted.append((features, chosen, self.rate * values))
            score += self.rate * values[node]
        return self

    def predict(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        for tree in self._fitted:
            score += tree[2][self._leaves(tree, rows)]
        return 1 / (1 + np.exp(-score))
