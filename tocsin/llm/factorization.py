"""A logistic factorization machine for binary features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MINIBATCH_SIZE = 128
_INIT_SCALE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adagrad training on the summed log loss with L2 regularization."""

    rank: int = 8
    steps: int = 2000
    linear_rate: float = 1.0
    factor_rate: float = 0.05
    linear_penalty: float = 0.01
    factor_penalty: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the log odds as the sum of a bias, linear weights and pairwise interactions.

    The interaction weight of two features is the dot product of their ``factors``.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> FactorizationMachine:
        """Fit to ``rows`` of distinct feature indices. With no rows, the model predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        factors = rng.normal(0, _INIT_SCALE, (n_features, config.rank))
        model = cls(np.zeros(1), np.zeros(n_features), factors)
        param_groups = [
            (model.bias, config.linear_rate, 0),
            (model.weights, config.linear_rate, config.linear_penalty),
            (model.factors, config.factor_rate, config.factor_penalty),
        ]
        grad_sq_sums = [np.full_like(param, 1e-3) for param, _, _ in param_groups]
        for _ in range(config.steps if len(rows) else 0):
            batch_indices = rng.integers(len(rows), size=_MINIBATCH_SIZE)
            grads = model._loss_slopes(
                [rows[i] for i in batch_indices], labels[batch_indices]
            )
            for (param, lr, penalty), grad, grad_sq_sum in zip(
                param_groups, grads, grad_sq_sums
            ):
                grad = grad + penalty / len(rows) * param
                grad_sq_sum += grad**2
                param -= lr * grad / np.sqrt(grad_sq_sum)
        return model

    def probabilities(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of label 1 for each row of distinct feature indices."""
        return self._forward(*_to_coo_indices(rows), len(rows))[0]

    def _forward(
        self, row_ids: np.ndarray, feature_ids: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return probabilities and factor sums. Squaring the sum gives all pairs in linear time."""
        factors = self.factors[feature_ids]
        factor_sums = _sum_by_group(row_ids, factors, n_rows)
        unary_terms = np.bincount(
            row_ids, self.weights[feature_ids] - (factors**2).sum(axis=1) / 2, n_rows
        )
        log_odds = self.bias + unary_terms + (factor_sums**2).sum(axis=1) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums

    def _loss_slopes(
        self, rows: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        row_ids, feature_ids = _to_coo_indices(rows)
        probabilities, factor_sums = self._forward(row_ids, feature_ids, len(rows))
        errors = (probabilities - labels) / len(rows)
        weight_grads = np.bincount(feature_ids, errors[row_ids], len(self.weights))
        weighted_sums = _sum_by_group(
            feature_ids, (errors[:, None] * factor_sums)[row_ids], len(self.weights)
        )
        return [
            errors.sum(),
            weight_grads,
            weighted_sums - weight_grads[:, None] * self.factors,
        ]


def _to_coo_indices(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of all active features, in COO format."""
    row_ids = np.repeat(np.arange(len(rows)), [len(features) for features in rows])
    return row_ids, np.concatenate([np.empty(0, np.int64), *rows])


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.empty((n_groups, values.shape[1]))
    for column in range(values.shape[1]):
        sums[:, column] = np.bincount(group_ids, values[:, column], n_groups)
    return sums
