"""Generalised additive model with pairwise interactions, fitted by cyclic boosting.

Each feature is cut into bins and has a lookup table of scores, one for each bin; chosen
pairs of features have a table over both their bins.  Boosting visits the tables in turn
and adds to each a shallow tree's small step towards the residuals.  A row's score is
the sum of its table entries, so it can be read off feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
STEP = 0.1
_SMOOTHING = 1.0


@dataclass
class AdditiveModel:
    """Bin edges and score tables; scores 0.5 throughout until fitted."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        bins = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)]
        for table, at in zip(self.tables, bins):
            total += table[at]
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[_coarse(bins[a]), _coarse(bins[b])]
        return _probability(total)


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _best_cut(pull: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to split bins in two, and what the split gains, from each bin's residual sum and weight."""
    left, left_weight = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1]
    right, right_weight = pull.sum() - left, weight.sum() - left_weight
    gain = left ** 2 / (left_weight + _SMOOTHING) + right ** 2 / (right_weight + _SMOOTHING)
    cut = int(np.argmax(gain))
    return cut + 1, float(gain[cut])


def _tree(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Scores of a tree of up to four leaves over one feature's bins."""
    cut, _ = _best_cut(pull, weight)
    values = np.empty(len(pull))
    for part in (slice(0, cut), slice(cut, len(pull))):
        inner = _best_cut(pull[part], weight[part])[0] if len(pull[part]) > 1 else 1
        for leaf in (slice(part.start, part.start + inner), slice(part.start + inner, part.stop)):
            values[leaf] = pull[leaf].sum() / (weight[leaf].sum() + _SMOOTHING)
    return values


def _pair_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Scores of a tree that splits on the first feature, then each half on the second, and its gain."""
    cut, _ = _best_cut(pull.sum(axis=1), weight.sum(axis=1))
    values, gain = np.empty(pull.shape), 0.0
    for half in (slice(0, cut), slice(cut, len(pull))):
        inner, inner_gain = _best_cut(pull[half].sum(axis=0), weight[half].sum(axis=0))
        gain += inner_gain
        for leaf in (slice(0, inner), slice(inner, pull.shape[1])):
            values[half, leaf] = pull[half, leaf].sum() / (weight[half, leaf].sum() + _SMOOTHING)
    return values, gain


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit a model to rows of features and 0/1 labels; without rows it scores 0.5."""
    if not len(labels):
        return AdditiveModel()
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.quantile(column, quantiles) for column in features.T]
    bins = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(model.edges)]
    model.tables = [np.zeros(BINS) for _ in bins]
    total = np.full(len(labels), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = _probability(total)
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            pull, weight = residuals()
            step = STEP * _tree(np.bincount(at, pull, BINS), np.bincount(at, weight, BINS))
            table += step
            total += step[at]

    def on_grid(values: np.ndarray, cell: np.ndarray) -> np.ndarray:
        return np.bincount(cell, values, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS)

    pull, weight = residuals()
    cells = {(a, b): _coarse(bins[a]) * PAIR_BINS + _coarse(bins[b]) for a, b in combinations(range(len(bins)), 2)}
    gains = {pair: _pair_tree(on_grid(pull, cell), on_grid(weight, cell))[1] for pair, cell in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 3):
        for table, pair in zip(model.pair_tables, model.pairs):
            pull, weight = residuals()
            step = STEP * _pair_tree(on_grid(pull, cells[pair]), on_grid(weight, cells[pair]))[0]
            table += step
            total += step.reshape(-1)[cells[pair]]
    return model
