"""Logistic regression with sparse features and soft targets, for training sets of bounded size."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    offset: np.ndarray | float = 0.0,
    l2_penalty: float = 1e-5,
    steps: int = 400,
) -> np.ndarray:
    """Fit ``num_features`` weights that minimise the mean cross-entropy, using accelerated gradient descent.

    Args:
        row_indices, col_indices, values: The sparse feature matrix in coordinate (COO) format.
        targets: The probability that each row is positive.
        offset: Fixed log-odds added to the weighted features, either a scalar or one value per row.
    """
    active_features, col_indices = np.unique(col_indices, return_inverse=True)
    num_examples = max(len(targets), 1)
    # Upper bound on the loss curvature along each weight, which gives rare features larger step sizes.
    row_sums = np.bincount(row_indices, np.abs(values), len(targets))
    curvature = (
        np.bincount(
            col_indices, np.abs(values) * row_sums[row_indices], len(active_features)
        )
        / (4 * num_examples)
        + l2_penalty
    )
    weights = lookahead = np.zeros(len(active_features))
    for step in range(steps):
        errors = (
            sigmoid(
                offset
                + np.bincount(
                    row_indices, values * lookahead[col_indices], len(targets)
                )
            )
            - targets
        )
        gradient = (
            np.bincount(col_indices, values * errors[row_indices], len(active_features))
            / num_examples
            + l2_penalty * lookahead
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return np.bincount(active_features, weights, num_features).astype(float)
