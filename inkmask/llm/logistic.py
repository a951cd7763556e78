"""Calibrated logistic regression on a bounded sample, plus a quadratic loss term aggregated over the full corpus."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-7
_WEAK_PENALTY = 1e-4


class QuadraticLoss(NamedTuple):
    """Second-order approximation, around the weights ``origin``, of the loss over rows that are not in memory."""

    origin: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray

    @classmethod
    def none(cls, size: int) -> QuadraticLoss:
        """Return a zero loss, representing no additional rows."""
        return cls(np.zeros(size), np.zeros(size), np.zeros((size, size)))


class Classifier(NamedTuple):
    """A linear model with Platt scaling parameters. The last feature must be the constant 1 (the intercept)."""

    weights: np.ndarray
    slope: float
    shift: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of the positive class."""
        return self.slope * (features @ self.weights) + self.shift


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def loss_derivatives(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the log loss, both summed over rows."""
    probs = sigmoid(features @ weights)
    scaled = features * np.sqrt(probs * (1 - probs))[:, None]
    return features.T @ (probs - labels), scaled.T @ scaled


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, penalty: float, extra_loss: QuadraticLoss
) -> Classifier:
    """Fit binary labels with ``extra_loss`` added to the objective, then calibrate with Platt scaling.

    Calibration needs out-of-sample predictions. A single Newton step approximates each row's leave-one-out margin,
    so no holdout set is required. A model that performs no better than chance gets slope 0.
    """
    penalties = np.append(np.full(features.shape[1] - 1, penalty), _WEAK_PENALTY)
    weights, hessian = _minimize(features, labels, penalties, extra_loss)
    margins = features @ weights
    probs = sigmoid(margins)
    leverage = np.einsum("ij,ij->i", features @ _invert_symmetric(hessian), features)
    loo_margins = margins + (probs - labels) * leverage / (
        1 - probs * (1 - probs) * leverage
    )

    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    platt_features = np.column_stack([loo_margins, np.ones(len(loo_margins))])
    (slope, shift), _ = _minimize(
        platt_features, targets, np.full(2, _WEAK_PENALTY), QuadraticLoss.none(2)
    )
    if slope <= 0 or not n_positive or not n_negative:
        return Classifier(weights, 0.0, prior_log_odds(labels))
    return Classifier(weights, slope, shift)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds of the positive class, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))


def _minimize(
    features: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
    extra_loss: QuadraticLoss,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal weights and their Hessian, using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        delta = weights - extra_loss.origin
        extra_term = delta @ (extra_loss.gradient + extra_loss.curvature @ delta / 2)
        return (
            (np.logaddexp(0, margins) - targets * margins).sum()
            + penalties @ weights**2 / 2
            + extra_term
        )

    weights = extra_loss.origin
    for _ in range(_MAX_STEPS):
        gradient, hessian = loss_derivatives(features, targets, weights)
        gradient += (
            penalties * weights
            + extra_loss.gradient
            + extra_loss.curvature @ (weights - extra_loss.origin)
        )
        hessian += np.diag(penalties) + extra_loss.curvature
        step = _invert_symmetric(hessian) @ gradient
        current_loss = loss(weights)
        if gradient @ step < _TOLERANCE:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights, hessian


def _invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Invert by eigendecomposition, since OpenBLAS's threaded LU solver can hang after a fork, as in PySpark."""
    return np.linalg.pinv(matrix, hermitian=True)
