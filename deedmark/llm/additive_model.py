"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables over binned features: one per feature, and one per selected
feature pair. Shallow trees are boosted one table at a time, round-robin and with a low learning rate,
so feature order does not matter (Lou, Caruana, Gehrke and Hooker, KDD 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveSettings:
    """Training hyperparameters.

    `penalty` is the L2 regularisation term added to a leaf's Hessian sum, which shrinks leaves with
    few rows towards zero.
    """

    max_bins: int = 64
    cycles: int = 60
    rate: float = 0.05
    pairs: int = 6
    pair_cycles: int = 20
    depth: int = 2
    penalty: float = 1.0


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, features.T, strict=True)
    ]


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, each midway between two observed values."""
    values, counts = np.unique(column, return_counts=True)
    quantile = (np.cumsum(counts) - counts / 2) * max_bins // max(len(column), 1)
    return ((values[:-1] + values[1:]) / 2)[np.diff(quantile) > 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(
    grad: np.ndarray, hess: np.ndarray, depth: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a greedy tree to negative-gradient and Hessian histograms; return per-cell Newton steps and the gain."""
    total_grad, total_hess = grad.sum(), hess.sum()
    best_gain = total_grad**2 / (total_hess + penalty)
    best_split = None
    for axis in range(grad.ndim if depth else 0):
        other_axes = tuple(other for other in range(grad.ndim) if other != axis)
        left_grad = grad.sum(other_axes).cumsum()[:-1]
        left_hess = hess.sum(other_axes).cumsum()[:-1]
        gains = left_grad**2 / (left_hess + penalty) + (
            total_grad - left_grad
        ) ** 2 / (total_hess - left_hess + penalty)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, [gains.argmax() + 1])
    if best_split is None:
        return np.full(grad.shape, total_grad / (total_hess + penalty)), best_gain
    axis, split_indices = best_split
    children = zip(
        np.split(grad, split_indices, axis), np.split(hess, split_indices, axis)
    )
    steps, gains = zip(*(_grow_tree(*child, depth - 1, penalty) for child in children))
    return np.concatenate(steps, axis), sum(gains)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `tables` maps each term (one or two feature indices) to its per-bin log-odds contributions."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, settings: AdditiveSettings
    ) -> Self:
        """Boost the main effects, then the pairwise interactions with the highest gain on the residuals.

        With no training rows, the model predicts 0.5.
        """
        edges = [_compute_bin_edges(column, settings.max_bins) for column in features.T]
        bins, tables = _bin_features(features, edges), {}
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), intercept)

        def fit_tree(term: Term) -> tuple[np.ndarray, float]:
            shape = tuple(len(edges[feature]) + 1 for feature in term)
            cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
            probabilities = _sigmoid(log_odds)
            derivatives = (labels - probabilities, probabilities * (1 - probabilities))
            grad, hess = (
                np.bincount(cells, weights, np.prod(shape)).reshape(shape)
                for weights in derivatives
            )
            return _grow_tree(grad, hess, settings.depth, settings.penalty)

        def boost(terms: list[Term], cycles: int) -> None:
            for term in terms * cycles:
                step = settings.rate * fit_tree(term)[0]
                tables[term] = tables.get(term, 0) + step
                log_odds[:] += step[tuple(bins[feature] for feature in term)]

        boost([(feature,) for feature in range(len(edges))], settings.cycles)
        ranked_pairs = sorted(
            combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1]
        )
        boost(ranked_pairs[: settings.pairs], settings.pair_cycles)
        return cls(edges, intercept, tables)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)
