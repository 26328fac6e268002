"""A factorisation machine (Rendle, 2010) for binary classification over sparse features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse example: its distinct feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters. Small datasets get extra epochs to reach about ``min_steps`` steps."""

    rank: int = 8
    epochs: int = 4
    min_steps: int = 200
    batch_size: int = 32
    weight_rate: float = 0.15
    factor_rate: float = 0.02
    decay: float = 1e-3
    seed: int = 1


@dataclass
class FactorizationMachine:
    """A bias, a linear weight per feature, and a latent factor vector per feature for pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of one row of values, or of each row of a matrix.

        The pairwise interaction term is computed as (square of the sum - sum of the squares) / 2,
        which is linear rather than quadratic in the number of features.
        """
        factors = self.factors[features]
        interactions = 0.5 * (
            ((values @ factors) ** 2).sum(axis=-1)
            - values**2 @ (factors**2).sum(axis=1)
        )
        return self.bias + values @ self.weights[features] + interactions

    def probability(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1."""
        return 0.5 + 0.5 * np.tanh(self.margin(features, values) / 2)


def fit_factorization_machine(
    examples: Sequence[Example],
    labels: np.ndarray,
    n_features: int,
    settings: TrainingSettings = TrainingSettings(),
) -> FactorizationMachine:
    """Fit a factorisation machine by minimising the log loss with mini-batch AdaGrad.

    Features unseen in training don't affect predictions. If a class is missing, the model predicts a smoothed prior.
    """
    n_positives = float(labels.sum())
    prior = float(np.log((n_positives + 0.1) / (len(labels) - n_positives + 0.1)))
    model = FactorizationMachine(
        prior, np.zeros(n_features), np.zeros((n_features, settings.rank))
    )
    if n_positives in (0, len(labels)):
        return model

    rng = np.random.default_rng(settings.seed)
    seen_features = np.unique(np.concatenate([features for features, _ in examples]))
    model.factors[seen_features] = rng.normal(
        0, 0.02, (len(seen_features), settings.rank)
    )
    weight_grad_sq_sum = np.full(n_features, 1e-3)
    factor_grad_sq_sum = np.full(model.factors.shape, 1e-3)
    epochs = max(
        settings.epochs, settings.min_steps // -(-len(labels) // settings.batch_size)
    )
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), settings.batch_size):
            batch = order[start : start + settings.batch_size]
            features, values = _to_dense_matrix([examples[index] for index in batch])
            errors = (model.probability(features, values) - labels[batch]) / len(batch)
            factors = model.factors[features]
            weight_grad = errors @ values + settings.decay * model.weights[features]
            factor_grad = values.T @ (errors[:, None] * (values @ factors))
            factor_grad += (settings.decay - errors @ values**2)[:, None] * factors
            weight_grad_sq_sum[features] += weight_grad**2
            factor_grad_sq_sum[features] += factor_grad**2
            model.weights[features] -= (
                settings.weight_rate
                * weight_grad
                / np.sqrt(weight_grad_sq_sum[features])
            )
            model.factors[features] -= (
                settings.factor_rate
                * factor_grad
                / np.sqrt(factor_grad_sq_sum[features])
            )
    return model


def _to_dense_matrix(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices present in the examples, and a dense matrix of their values."""
    feature_indices, values = zip(*examples)
    features, column_indices = np.unique(
        np.concatenate(feature_indices), return_inverse=True
    )
    matrix = np.zeros((len(examples), len(features)))
    matrix[
        np.repeat(
            np.arange(len(examples)), [len(indices) for indices in feature_indices]
        ),
        column_indices,
    ] = np.concatenate(values)
    return features, matrix
