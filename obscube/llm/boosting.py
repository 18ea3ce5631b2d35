"""Histogram-based gradient-boosted trees for binary classification, trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BINS = 64
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2


class Split(NamedTuple):
    """A condition on a decision path: whether or not a feature exceeds a threshold."""

    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row in heap order. Unsplit nodes have infinite thresholds."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each sample."""
        num_internal = self.features.shape[1]
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        log_odds = np.full(len(samples), self.bias)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node_ids = np.zeros(len(samples), np.intp)
            for _ in range(num_internal.bit_length()):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (values[row_offsets + features[node_ids]] > thresholds[node_ids])
                )
            log_odds += leaves[node_ids - num_internal]
        return log_odds

    def paths(self) -> Iterator[tuple[Split, ...]]:
        """Yield the decision path to every non-root node of each tree, including internal nodes."""
        for features, thresholds in zip(self.features, self.thresholds, strict=True):
            stack = [(0, ())]
            while stack:
                node, path = stack.pop()
                if path:
                    yield path
                if node < len(features) and np.isfinite(thresholds[node]):
                    for above in (False, True):
                        split = Split(
                            int(features[node]), above, float(thresholds[node])
                        )
                        stack.append((2 * node + 1 + above, (*path, split)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Compute the prior log odds of the positive class, using Laplace smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    feature_share: float,
    seed: int = 0,
) -> Forest:
    """Fit trees by Newton boosting on logistic loss, subsampling ``feature_share`` of the features per tree."""
    rng = np.random.default_rng(seed)
    edges = [_bin_edges(values) for values in samples.T]
    binned = np.array(
        [
            np.searchsorted(bins, values)
            for bins, values in zip(edges, samples.T, strict=True)
        ],
        np.uint8,
    )
    num_internal = 2**depth - 1
    initial_splits = np.zeros((trees, num_internal), np.intp), np.full(
        (trees, num_internal), np.inf
    )
    forest = Forest(
        prior_log_odds(labels), *initial_splits, np.zeros((trees, num_internal + 1))
    )
    margins = np.full(len(samples), forest.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(feature_share * len(edges)))
        ]
        node_ids = np.zeros(len(samples), np.intp)
        for level in range(depth):
            best_indices, split_bins = _best_splits(
                binned[sampled_features], node_ids, 2**level, residuals, hessians
            )
            features = sampled_features[best_indices]
            for node in np.flatnonzero(split_bins < BINS):
                forest.features[tree, 2**level - 1 + node] = features[node]
                forest.thresholds[tree, 2**level - 1 + node] = edges[features[node]][
                    split_bins[node]
                ]
            node_ids = 2 * node_ids + (
                binned[features[node_ids], sample_indices] > split_bins[node_ids]
            )
        newton_steps = np.bincount(node_ids, residuals, num_internal + 1) / (
            np.bincount(node_ids, hessians, num_internal + 1) + L2_PENALTY
        )
        forest.leaves[tree] = rate * newton_steps
        margins += forest.leaves[tree][node_ids]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Choose bin edges midway between adjacent values, at quantiles and in the widest gaps, where classes separate."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), 3 * BINS // 4)[1:-1]
    )
    widest_gap_indices = np.argsort(np.diff(distinct), kind="stable")[-BINS // 4 :]
    return midpoints[
        np.union1d(np.minimum(quantile_indices, len(midpoints) - 1), widest_gap_indices)
    ]


def _best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and split bin for each node at a tree level.

    The split bin is the last bin assigned to the left child, or ``BINS`` if no split has positive gain.
    """
    gains = np.zeros((num_nodes, len(binned), BINS))
    for feature, bins in enumerate(binned):
        flat_indices = node_ids * BINS + bins
        histograms = [
            np.bincount(flat_indices, weights, num_nodes * BINS)
            for weights in (residuals, hessians, None)
        ]
        left = np.reshape(histograms, (3, num_nodes, BINS)).cumsum(axis=2)
        total = left[:, :, -1:]
        left_score, right_score, parent_score = (
            grad**2 / (hess + L2_PENALTY)
            for grad, hess, _ in (left, total - left, total)
        )
        gains[:, feature] = (left_score + right_score - parent_score) * (
            np.minimum(left[2], total[2] - left[2]) >= MIN_LEAF_ROWS
        )
    gains = gains.reshape(num_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), BINS)
    return features, np.where(gains.max(axis=1) > 1e-9, bins, BINS)
