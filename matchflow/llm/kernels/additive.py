"""Logistic generalised additive model with pairwise interactions (GA2M) over binned features.

Training follows Lou, Caruana, Gehrke and Hooker (2013): shallow trees are boosted on each
feature in turn, then on the feature pairs whose best 2D split explains most of the residual.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Added to each leaf's Hessian to shrink the updates of leaves with few samples.
_LEAF_L2_PENALTY = 1.0
_TREE_DEPTH = 2


class Term(NamedTuple):
    """Lookup table of log-odds contributions for one binned feature or feature pair."""

    features: tuple[int, ...]
    #: Inclusive upper bin edges for each feature, excluding the last bin.
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class Model(NamedTuple):
    """Additive model whose log odds are the intercept plus one table entry per term."""

    intercept: float
    terms: list[Term]

    def probabilities(self, features: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each feature vector."""
        samples = features.flatten().to_numpy().reshape(len(features), -1)
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return pa.array(_sigmoid(log_odds))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _empty_term(samples: np.ndarray, features: tuple[int, ...], bins: int) -> Term:
    quantiles = np.arange(1, bins) / bins
    edges = tuple(np.unique(np.quantile(samples[:, i], quantiles)) for i in features)
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Sum the gradients and Hessians in each cell, stacked along a new first axis."""
    sums = [np.bincount(cells, values, term.table.size) for values in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _fit_univariate_tree(histogram: np.ndarray, depth: int = _TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree on one feature and return the update for each bin."""
    left_sums = histogram.cumsum(axis=1)
    total = left_sums[:, -1:]
    if depth == 0 or histogram.shape[1] == 1:
        return _newton_step(total).repeat(histogram.shape[1])
    split = (_gain(left_sums) + _gain(total - left_sums))[:-1].argmax() + 1
    return np.concatenate(
        [
            _fit_univariate_tree(child, depth - 1)
            for child in np.hsplit(histogram, [split])
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features, returning its updates and gain."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left], 1
    )
    gains = _gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        _newton_step(quadrants[..., row, column])[
            2 * (rows > row) + (columns > column)
        ],
        gains.max(),
    )


def fit(
    samples: np.ndarray,
    labels: np.ndarray,
    bins: int,
    pairs: int,
    cycles: int,
    rate: float,
) -> Model:
    """Fit a main effect for each column of ``samples``, then the top ``pairs`` interactions."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return Model(intercept, [])
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term]) -> list[Term]:
        for term, cells in [(term, term.cells(samples)) for term in terms] * cycles:
            histogram = _histogram(term, cells, _derivatives(labels, log_odds))
            tree = (
                _fit_univariate_tree(histogram)
                if term.table.ndim == 1
                else _fit_interaction_tree(histogram)[0]
            )
            term.table[...] += rate * tree
            log_odds[...] += rate * tree.ravel()[cells]
        return terms

    main_effects = boost(
        [_empty_term(samples, (i,), bins) for i in range(samples.shape[1])]
    )
    derivatives = _derivatives(labels, log_odds)
    interaction_bins = max(2, bins // 8)
    candidates = sorted(
        (
            _empty_term(samples, pair, interaction_bins)
            for pair in combinations(range(samples.shape[1]), 2)
        ),
        key=lambda term: -_fit_interaction_tree(
            _histogram(term, term.cells(samples), derivatives)
        )[1],
    )
    return Model(intercept, main_effects + boost(candidates[:pairs]))
