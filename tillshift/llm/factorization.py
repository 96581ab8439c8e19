"""A factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector, and a pairwise interaction is the dot product of two latent
vectors. The sum over all pairs equals half of (the square of the sum minus the sum of the squares) of the scaled
vectors, so scoring is linear in the number of nonzero features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector as (unique indices, values).
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam on log loss, with a learning rate that decays linearly to zero.

    The L2 penalty on factors is `factor_penalty` times that on weights, which keeps the model simple when labeled
    data is scarce.
    """

    rank: int = 8
    steps: int = 500
    batch_rows: int = 64
    step_size: float = 0.05
    factor_penalty: float = 20
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model parameters: a global `bias`, plus one entry in `weights` and one row in `factors` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, row: SparseRow) -> float:
        """Return the predicted probability of class 1."""
        indices, values = row
        scaled = self.factors[indices] * values[:, None]
        interactions = (
            np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()
        ) / 2
        return float(
            _sigmoid(self.bias[0] + self.weights[indices] @ values + interactions)
        )

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of a dense batch's mean log loss with respect to the bias, weights and factors."""
        sums = batch @ self.factors
        squares = np.square(batch)
        interactions = (
            np.square(sums).sum(axis=1) - squares @ np.square(self.factors).sum(axis=1)
        ) / 2
        errors = (
            _sigmoid(self.bias[0] + batch @ self.weights + interactions) - labels
        ) / len(labels)
        factor_gradients = (
            batch.T @ (errors[:, None] * sums)
            - (errors @ squares)[:, None] * self.factors
        )
        return [errors.sum(keepdims=True), errors @ batch, factor_gradients]


def fit_factorization_machine(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    penalties: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model to labels in [0, 1]. `penalties` holds one L2 penalty per feature and sets the feature count."""
    rng = np.random.default_rng(training.seed)
    num_features = len(penalties)
    params = [
        np.zeros(1),
        np.zeros(num_features),
        rng.normal(0, 0.01, (num_features, training.rank)),
    ]
    model = FactorizationMachine(*params)
    means, variances = ([np.zeros_like(param) for param in params] for _ in range(2))
    l2_penalties = 0, penalties, training.factor_penalty * penalties[:, None]
    for step in range(1, training.steps + 1):
        batch_indices = rng.integers(len(rows), size=training.batch_rows)
        batch = np.zeros((len(batch_indices), num_features))
        for dense_row, index in zip(batch, batch_indices):
            dense_row[rows[index][0]] = rows[index][1]
        learning_rate = training.step_size * (1 - (step - 1) / training.steps)
        gradients = model.gradients(batch, labels[batch_indices])
        for param, gradient, penalty, mean, variance in zip(
            params, gradients, l2_penalties, means, variances
        ):
            gradient += penalty * param
            mean += 0.1 * (gradient - mean)
            variance += 0.001 * (np.square(gradient) - variance)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
            )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
