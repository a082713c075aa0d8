"""Logistic regression on a bounded sample, used to fit small models and calibrate classifiers."""

from dataclasses import dataclass

import numpy as np

# Logit magnitude used when the training data is empty or contains only one class.
_MAX_LOGIT = 30.0
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class Logistic:
    """A linear model of the log-odds of the positive class."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
    ) -> "Logistic":
        """Minimise log-loss plus ``ridge / 2`` times the squared weights, using Newton's method with backtracking.

        With no positive labels the model always predicts negative; with only positive labels, always positive.
        """
        if not labels.any() or labels.all():
            return cls(
                np.zeros(features.shape[1]), _MAX_LOGIT if labels.any() else -_MAX_LOGIT
            )
        design = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], ridge), 1e-6)

        def loss(candidate: np.ndarray) -> float:
            return (
                np.logaddexp(0, np.where(labels, -1, 1) * (design @ candidate)).sum()
                + penalty @ candidate**2 / 2
            )

        coefficients = np.zeros(design.shape[1])
        for _ in range(_MAX_ITERATIONS):
            probabilities = sigmoid(design @ coefficients)
            gradient = design.T @ (probabilities - labels) + penalty * coefficients
            weighted_design = (
                design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if gradient @ step < 1e-6:
                break
            while loss(coefficients - step) > loss(coefficients):
                step /= 2
            coefficients -= step
        return cls(coefficients[:-1], float(coefficients[-1]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return this model calibrated on held-out data (Platt scaling), or unchanged if either class is missing."""
        if not labels.any() or labels.all():
            return self
        scaler = Logistic.fit(self.logits(features)[:, None], labels)
        return Logistic(
            self.weights * scaler.weights[0],
            float(self.bias * scaler.weights[0] + scaler.bias),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
