"""Naive NumPy reference implementations of the modelling steps, used to verify the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np


def series_by_company(stored_rows) -> dict[str, list[tuple]]:
    """Return each company's distinct `(window_end, amount)` pairs, sorted and excluding null amounts."""
    points_by_company = defaultdict(set)
    for company, _, window_end, amount, _ in stored_rows:
        points_by_company[company].update(
            [] if amount is None else [(window_end, float(amount))]
        )
    return {company: sorted(points) for company, points in points_by_company.items()}


def build_lagged_samples(values, look_back: int) -> tuple[np.ndarray, np.ndarray]:
    positions = range(look_back, len(values))
    inputs = np.array(
        [values[position - look_back : position] for position in positions]
    ).reshape(-1, look_back)
    return inputs, np.array([values[position] for position in positions])


@dataclass
class Holdout:
    span: float
    train: tuple[np.ndarray, np.ndarray]
    test: tuple[np.ndarray, np.ndarray]

    @property
    def counts(self) -> tuple[int, int]:
        return len(self.train[1]), len(self.test[1])

    @property
    def label_deviation(self) -> float:
        """The train RMSE, in currency units, of a baseline that always predicts the mean."""
        return self.span * float(np.std(self.train[1]))

    @property
    def is_learnable(self) -> bool:
        return self.counts[0] >= 100 and bool(np.ptp(self.train[1]))

    def errors(self, predict) -> tuple[float | None, float | None]:
        """Return the train and test RMSE in currency units. `predict` maps inputs to scaled predictions."""
        return tuple(
            (
                self.span * math.sqrt(np.mean((predict(inputs) - labels) ** 2))
                if len(labels)
                else None
            )
            for inputs, labels in (self.train, self.test)
        )


def split_holdout(points: list[tuple], look_back: int) -> Holdout:
    values = np.array([amount for _, amount in points] or [0.0])
    span = float(np.ptp(values)) or 1.0
    scaled = (values - values.min()) / span
    split_index = len(values) * 67 // 100
    return Holdout(
        span,
        build_lagged_samples(scaled[:split_index][:-1], look_back),
        build_lagged_samples(scaled[split_index:-1], look_back),
    )


def build_predictor(kernel, bias, dense_w, dense_b):
    """Return a function that runs the model's forward pass with the given weights."""

    def predict(inputs: np.ndarray) -> np.ndarray:
        z = inputs @ np.array(kernel).T + np.array(bias)
        sigmoid = 1 / (1 + np.exp(-z))
        return (
            sigmoid[:, 8:] * np.tanh(sigmoid[:, :4] * np.tanh(z[:, 4:8]))
        ) @ np.array(dense_w) + dense_b

    return predict


def predictor_from_row(row):
    return build_predictor(row.kernel, row.bias, row.dense_w, row.dense_b)


def predictor_from_flat_weights(weights: np.ndarray):
    gate_weights = weights[:-5].reshape(12, -1)
    return build_predictor(
        gate_weights[:, :-1], gate_weights[:, -1], weights[-5:-1], weights[-1]
    )


def numeric_gradient(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Approximate the gradient of the mean squared error using central differences."""

    def loss(perturbed_weights: np.ndarray) -> float:
        return np.mean(
            (predictor_from_flat_weights(perturbed_weights)(inputs) - labels) ** 2
        )

    return np.array(
        [
            (loss(weights + step) - loss(weights - step)) / 2e-6
            for step in 1e-6 * np.eye(len(weights))
        ]
    )


def fit_ridge(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.001):
    """Fit ridge regression as ordinary least squares, augmenting the design matrix with one row per penalised weight."""
    num_features = inputs.shape[1]
    design = np.vstack(
        [
            np.column_stack([inputs, np.ones(len(labels))]),
            math.sqrt(penalty) * np.eye(num_features, num_features + 1),
        ]
    )
    coefficients = np.linalg.lstsq(
        design, np.append(labels, np.zeros(num_features)), rcond=None
    )[0]
    return lambda features: features @ coefficients[:-1] + coefficients[-1]
