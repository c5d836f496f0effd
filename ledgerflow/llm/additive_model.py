"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Training uses cyclic gradient boosting, fitting a shallow tree to one term at a time. A tree over
one or two binned features is equivalent to a small table, so all of a term's trees sum to a single
lookup table.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_NUM_BINS = 64
# Interaction terms merge this many adjacent bins of each feature into one.
_INTERACTION_BIN_FACTOR = 4
_MAX_LEAVES = 3
# Limits the update for leaves with few samples or highly confident predictions.
_L2_PENALTY = 2.0

# Feature indices: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as an intercept plus a table lookup per term, binning features by ``edges``."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_cells(bins, term)]
        return sigmoid(logits)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 40,
    interactions: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit all main effects, then the pairwise interactions that best explain the residuals.

    Labels must be in [0, 1]. With no rows or only one distinct label, the model predicts the
    smoothed positive rate for every row.
    """
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(positive_rate / (1 - positive_rate)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [np.empty(0)] * features.shape[1], {})
    edges = [_compute_bin_edges(values) for values in features.T]
    bins = _bin_features(features, edges)
    logits = np.full(len(labels), intercept)

    def boost(terms: list[Term]) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(_term_shape(term)) for term in terms}
        cells = {term: _cells(bins, term) for term in terms}
        for term in terms * n_rounds:
            fit_tree = (
                _fit_main_effect_tree if len(term) == 1 else _fit_interaction_tree
            )
            update = learning_rate * fit_tree(
                _build_histograms(
                    cells[term], term, _gradients_and_hessians(labels, logits)
                )
            )
            tables[term] += update
            logits[:] += update.ravel()[cells[term]]
        return tables

    main_effects = boost([(feature,) for feature in range(len(edges))])
    derivatives = _gradients_and_hessians(labels, logits)

    def score_interaction(pair: Term) -> float:
        return (
            _split_gains(
                _quadrant_sums(_build_histograms(_cells(bins, pair), pair, derivatives))
            )
            .sum(axis=0)
            .max()
        )

    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=score_interaction, reverse=True
    )
    return AdditiveModel(
        intercept, edges, main_effects | boost(ranked_pairs[:interactions])
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges with evenly spaced ones, so that sparse ranges are also split."""
    quantiles = np.quantile(values, np.linspace(0, 1, _NUM_BINS * 3 // 4)[1:-1])
    return np.union1d(
        quantiles, np.linspace(quantiles[0], quantiles[-1], _NUM_BINS // 4)
    )


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, values)
        for bin_edges, values in zip(edges, features.T, strict=True)
    ]


def _term_shape(term: Term) -> tuple[int, ...]:
    return (
        (_NUM_BINS,) if len(term) == 1 else (_NUM_BINS // _INTERACTION_BIN_FACTOR,) * 2
    )


def _cells(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        [bins[feature] // _INTERACTION_BIN_FACTOR for feature in term],
        _term_shape(term),
    )


def _gradients_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probs = sigmoid(logits)
    return labels - probs, probs * (1 - probs)


def _build_histograms(
    cells: np.ndarray, term: Term, derivatives: tuple[np.ndarray, ...]
) -> np.ndarray:
    shape = _term_shape(term)
    return np.array(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _split_gains(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _fit_main_effect_tree(histograms: np.ndarray) -> np.ndarray:
    """Greedily grow a tree with up to ``_MAX_LEAVES`` leaves and return its value for each bin."""
    prefix_sums = np.pad(histograms.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = np.array([0, _NUM_BINS])
    candidates = np.arange(1, _NUM_BINS)
    for _ in range(_MAX_LEAVES - 1):
        leaf = np.searchsorted(splits, candidates, side="right")
        start = prefix_sums[:, splits[leaf - 1]]
        middle = prefix_sums[:, candidates]
        end = prefix_sums[:, splits[leaf]]
        gains = (
            _split_gains(middle - start)
            + _split_gains(end - middle)
            - _split_gains(end - start)
        )
        splits = np.union1d(splits, candidates[gains.argmax()])
    return np.repeat(_leaf_values(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _quadrant_sums(histograms: np.ndarray) -> np.ndarray:
    """Sum the histograms over the four quadrants of every candidate pair of split points."""
    prefix_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    col_sums = prefix_sums[:, -1:]
    total = prefix_sums[:, -1:, -1:]
    return np.stack(
        [
            prefix_sums,
            row_sums - prefix_sums,
            col_sums - prefix_sums,
            total - row_sums - col_sums + prefix_sums,
        ],
        axis=1,
    )


def _fit_interaction_tree(histograms: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its value per cell."""
    quadrants = _quadrant_sums(histograms)
    gains = _split_gains(quadrants).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gains.shape)
    return _leaf_values(quadrants[:, :, split_row, split_col])[
        2 * (rows > split_row) + (cols > split_col)
    ]
