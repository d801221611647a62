"""A generalised additive model with pairwise interactions, boosted on numpy arrays.

Every feature is cut into quantile bins. Boosting goes round the features, fitting one
shallow tree at a time to the current residuals and adding its leaves to the
feature's lookup table; the pairs of features that explain most of what is left get
two-dimensional tables in the same way. Scoring adds one table entry per feature
and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]                       # per feature, the upper bounds of its bins
    bias: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.bias)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse(bins[i]), coarse(bins[j])]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-self.margin(self.binned(x))))


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def leaf_values(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a tree that splits the bins up to ``depth`` times in a row."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(gradient) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            return np.concatenate((shallow_tree(gradient[:cut], weight[:cut], depth - 1),
                                   shallow_tree(gradient[cut:], weight[cut:], depth - 1)))
    return np.full(len(gradient), leaf_values(g[-1], w[-1]))


def quadrant_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Best tree with one cut on each axis of a pair, and its gain."""
    g, w = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (gradient, weight))
    cut = lambda a: np.stack([a[1:-1, 1:-1], a[1:-1, -1:] - a[1:-1, 1:-1], a[-1:, 1:-1] - a[1:-1, 1:-1],
                              a[-1, -1] - a[1:-1, -1:] - a[-1:, 1:-1] + a[1:-1, 1:-1]])
    gs, ws = cut(g), cut(w)
    gain = (gs ** 2 / (ws + 1)).sum(0)
    r, c = np.unravel_index(int(gain.argmax()), gain.shape)
    leaf = leaf_values(gs[:, r, c], ws[:, r, c])
    out = np.empty_like(gradient)
    out[:r + 1, :c + 1], out[:r + 1, c + 1:], out[r + 1:, :c + 1], out[r + 1:, c + 1:] = leaf
    return out, float(gain[r, c])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.2) -> AdditiveModel:
    """Fit to features ``x`` and labels ``y`` of 0 and 1; without both labels the score is constant."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x[:, j], quantiles)) if len(x) else np.zeros(0) for j in range(x.shape[1])])
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.bias = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(BINS) for _ in model.edges]
    if len(np.unique(y)) < 2:
        return model
    bins = model.binned(x)
    margin = model.margin(bins)

    def slopes(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(cells, y - p, n), np.bincount(cells, p * (1 - p), n)

    for _ in range(rounds):
        for table, b in zip(model.tables, bins):
            step = rate * shallow_tree(*slopes(b, BINS))
            table += step
            margin += step[b]
    cells = {(i, j): coarse(bins[i]) * PAIR_BINS + coarse(bins[j]) for i, j in combinations(range(len(bins)), 2)}
    grid = lambda pair: [a.reshape(PAIR_BINS, PAIR_BINS) for a in slopes(cells[pair], PAIR_BINS ** 2)]
    model.pairs = sorted(cells, key=lambda pair: quadrant_tree(*grid(pair))[1], reverse=True)[:pairs]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * quadrant_tree(*grid(pair))[0]
            table += step
            margin += step.reshape(-1)[cells[pair]]
    return model
