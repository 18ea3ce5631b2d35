"""L1-regularized logistic regression on binary features, fitted with the proximal Newton method."""

from __future__ import annotations

import numpy as np

from obscube.llm.boosting import prior_log_odds, sigmoid

TOLERANCE = 1e-7
_BLOCK_ROWS = 2048


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean logistic loss plus ``penalty`` times the weights' L1 norm.

    Iteration stops once a step improves the objective by no more than the tolerance, so the fit always converges.
    Empty or single-class labels give zero weights and the smoothed log odds as the intercept.
    """
    if len(np.unique(labels)) < 2 or features.shape[1] == 0:
        return prior_log_odds(labels), np.zeros(features.shape[1])
    _, unique_idx, group_ids = np.unique(
        np.packbits(features, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.column_stack([np.ones(len(unique_idx), bool), features[unique_idx]])
    freqs = np.bincount(group_ids) / len(labels)
    positive_freqs = np.bincount(group_ids, labels) / len(labels)
    blocks = [
        slice(start, start + _BLOCK_ROWS)
        for start in range(0, len(design), _BLOCK_ROWS)
    ]
    penalties = np.append(0.0, np.full(features.shape[1], penalty))

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([design[block] @ weights for block in blocks])

    def objective(weights: np.ndarray) -> float:
        margins = compute_margins(weights)
        return (
            freqs @ np.logaddexp(0, margins)
            - positive_freqs @ margins
            + penalties @ np.abs(weights)
        )

    weights = np.append(prior_log_odds(labels), np.zeros(features.shape[1]))
    while True:
        probs = sigmoid(compute_margins(weights))
        prev_objective = objective(weights)
        residuals, curvatures = freqs * probs - positive_freqs, freqs * np.maximum(
            probs * (1 - probs), 1e-6
        )
        gradient = sum(residuals[block] @ design[block] for block in blocks)
        hessian = sum(
            (design[block].T * curvatures[block]) @ design[block] for block in blocks
        )
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        while objective(weights + step) > prev_objective:
            step /= 2
        weights = weights + step
        if prev_objective - objective(weights) <= TOLERANCE:
            return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize the penalized quadratic approximation by greedily updating the coordinate with the largest gain."""
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    curvatures = np.diag(hessian)
    while True:
        unpenalized = weights - current_gradient / curvatures
        thresholded = np.sign(unpenalized) * np.maximum(
            np.abs(unpenalized) - penalties / curvatures, 0
        )
        gains = curvatures * (thresholded - weights) ** 2
        best_idx = gains.argmax()
        if gains[best_idx] <= TOLERANCE / 1000:
            return weights
        current_gradient += hessian[best_idx] * (
            thresholded[best_idx] - weights[best_idx]
        )
        weights[best_idx] = thresholded[best_idx]
