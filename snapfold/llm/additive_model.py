"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic boosting fits shallow trees on one feature at a time. The feature pairs that best explain the
residuals are then added to the cycle. Each term's trees sum to one lookup table over binned values.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_BINS = 48
_BOOSTING_ROUNDS = 60
_LEARNING_RATE = 0.1
_RIDGE = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and a log-odds table per feature or pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(logits)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, num_pairs: int
) -> AdditiveModel:
    """Fit all main effects and the top ``num_pairs`` pairwise interactions using logistic loss.

    If either class is absent, the model predicts a constant: 0 if there are only negatives, else 1.
    """
    positive_weight = weights[labels == 1].sum()
    negative_weight = weights[labels == 0].sum()
    if not (positive_weight and negative_weight):
        return AdditiveModel(-np.inf if negative_weight else np.inf, [], {})
    edges = [_bin_edges(column) for column in features.T]
    intercept = float(np.log(positive_weight / negative_weight))
    booster = _Booster(_bin_features(features, edges), labels, weights, intercept)

    main_effects = [(feature,) for feature in range(len(edges))]
    booster.boost(main_effects, _BOOSTING_ROUNDS)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=booster.gain, reverse=True
    )
    booster.boost([*ranked_pairs[:num_pairs], *main_effects], _BOOSTING_ROUNDS)
    return AdditiveModel(intercept, edges, booster.tables)


class _Booster:
    """Boosting state: the lookup tables and training log-odds, updated one tree at a time."""

    def __init__(
        self,
        bins: list[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        intercept: float,
    ) -> None:
        self._bins = bins
        self._labels = labels
        self._weights = weights
        self._odds = np.full(len(labels), intercept)
        self.tables: dict[Term, np.ndarray] = {}

    def boost(self, terms: list[Term], num_rounds: int) -> None:
        """Cycle through the terms, adding a new tree scaled by the learning rate to each table."""
        cell_indices = {term: self._cells(term) for term in terms}
        for term in terms * num_rounds:
            table = self.tables.setdefault(term, np.zeros((_BINS,) * len(term)))
            update = (
                _LEARNING_RATE
                * _grow_tree(self._histogram(cell_indices[term], table.shape))[0]
            )
            table += update
            self._odds += update.ravel()[cell_indices[term]]

    def gain(self, term: Term) -> float:
        """Estimate the loss reduction from fitting one more tree on ``term``."""
        return _grow_tree(self._histogram(self._cells(term), (_BINS,) * len(term)))[1]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], (_BINS,) * len(term)
        )

    def _histogram(
        self, cell_indices: np.ndarray, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum the weighted residuals and Hessians per cell, stacked on a last axis of size two."""
        probs = _sigmoid(self._odds)
        gradient_stats = self._labels - probs, probs * (1 - probs)
        sums = [
            np.bincount(cell_indices, self._weights * stat, np.prod(shape))
            for stat in gradient_stats
        ]
        return np.stack(sums, axis=-1).reshape(*shape, 2)


def _grow_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a depth-2 tree and return its table and gain. Pairs split on one feature per level."""
    if histogram.ndim == 2:
        return _split_histogram(histogram, (0, 0))
    return max(
        _split_histogram(histogram, (0, 1)),
        _split_histogram(histogram, (1, 0)),
        key=lambda tree: tree[1],
    )


def _split_histogram(
    histogram: np.ndarray, axes: tuple[int, ...]
) -> tuple[np.ndarray, float]:
    if not axes or histogram.shape[axes[0]] == 1:
        total = histogram.reshape(-1, 2).sum(axis=0)
        return np.full(histogram.shape[:-1], total[0] / (total[1] + _RIDGE)), float(
            _gain(total)
        )
    axis = axes[0]
    bin_sums = (
        histogram.swapaxes(0, axis).reshape(histogram.shape[axis], -1, 2).sum(axis=1)
    )
    left_sums = bin_sums.cumsum(axis=0)
    gains = _gain(left_sums[:-1]) + _gain(left_sums[-1] - left_sums[:-1])
    # Break ties by choosing the middle split, which leaves a margin on both sides.
    best_splits = np.flatnonzero(gains == gains.max())
    children = np.split(histogram, [best_splits[len(best_splits) // 2] + 1], axis)
    tables, gains = zip(
        *(_split_histogram(child, axes[1:]) for child in children), strict=True
    )
    return np.concatenate(tables, axis), sum(gains)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _RIDGE)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges with uniform edges, which allow splits in gaps between clusters."""
    uniform_edges = np.linspace(values.min(), values.max(), _BINS // 3 + 1)[1:]
    quantiles = np.quantile(
        values, np.linspace(0, 1, _BINS - len(uniform_edges) + 1)[1:-1]
    )
    return np.unique(np.concatenate([uniform_edges, quantiles]))


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, features[:, i])
        for i, feature_edges in enumerate(edges)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
