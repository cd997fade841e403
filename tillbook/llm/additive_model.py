"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of lookup tables: one per binned feature, and one with coarser bins for each
selected feature pair. The tables are learned by cyclic boosting of shallow trees, each fitted to
a single feature or pair. See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models
with pairwise interactions", KDD 2013.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 64
_PAIR_BINS = 16
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _logistic(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 6,
    n_rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Boost the main effects, then the `n_pairs` interactions that best explain the residuals.

    If either class is missing, the model predicts a constant: the smoothed positive-class rate.
    """
    n_positives = labels.sum()
    intercept = float(np.log((n_positives + 0.5) / (len(labels) - n_positives + 0.5)))
    if n_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)

    def boost(terms: Sequence[Term], fit_tree: Callable) -> None:
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(n_rounds):
            for term, cells in zip(terms, cells_by_term):
                _, tree = fit_tree(_histogram(term, cells, labels, log_odds))
                term.table[...] += learning_rate * tree
                log_odds[...] += learning_rate * tree.ravel()[cells]

    def score_pair(pair: Term) -> float:
        return _fit_pair_tree(_histogram(pair, pair.cells(samples), labels, log_odds))[
            0
        ]

    main_effects = _init_terms(samples, 1, _BINS)
    boost(main_effects, _fit_single_feature_tree)
    pairs = sorted(_init_terms(samples, 2, _PAIR_BINS), key=score_pair, reverse=True)[
        :n_pairs
    ]
    boost(pairs, _fit_pair_tree)
    return AdditiveModel(intercept, (*main_effects, *pairs))


def _init_terms(samples: np.ndarray, arity: int, max_bins: int) -> list[Term]:
    edges = [_compute_bin_edges(column, max_bins) for column in samples.T]
    return [
        Term(
            group,
            tuple(edges[f] for f in group),
            np.zeros([len(edges[f]) + 1 for f in group]),
        )
        for group in combinations(range(samples.shape[1]), arity)
    ]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return half quantile and half equal-width edges, so gaps between classes can be split."""
    levels = np.linspace(0, 1, max_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        np.concatenate([np.quantile(values, levels), low + levels * (high - low)])
    )


def _histogram(term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray):
    """Sum the log-loss residuals and Hessians per cell, stacking them along the last axis."""
    probs = _logistic(log_odds)
    gradient_stats = (labels - probs, probs * (1 - probs))
    sums = [np.bincount(cells, stat, term.table.size) for stat in gradient_stats]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of a split after each bin of the last feature. The last bin means no split."""
    left = histogram.cumsum(axis=-2)
    return _gain(left) + _gain(left[..., -1:, :] - left)


def _fit_single_feature_tree(
    histogram: np.ndarray, depth: int = 2
) -> tuple[float, np.ndarray]:
    """Fit a greedy tree to one feature's bins and return its gain and per-bin Newton steps."""
    if depth == 0 or len(histogram) < 2:
        sums = histogram.sum(axis=0)
        return _gain(sums), np.full(len(histogram), sums[0] / (sums[1] + _L2_PENALTY))
    children = np.split(histogram, [_split_gains(histogram).argmax() + 1])
    gains, steps = zip(
        *(_fit_single_feature_tree(child, depth - 1) for child in children)
    )
    return sum(gains), np.concatenate(steps)


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on either feature, then splits each child on the other."""
    gain, steps = _fit_rows_first_tree(histogram)
    swapped_gain, swapped_steps = _fit_rows_first_tree(histogram.swapaxes(0, 1))
    return (gain, steps) if gain >= swapped_gain else (swapped_gain, swapped_steps.T)


def _fit_rows_first_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    left = histogram.cumsum(axis=0)
    right = left[-1] - left
    gains = _split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)
    split = gains.argmax()
    left_steps, right_steps = (
        _fit_single_feature_tree(child[split], depth=1)[1] for child in (left, right)
    )
    return gains[split], np.where(
        np.arange(len(histogram))[:, None] <= split, left_steps, right_steps
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
