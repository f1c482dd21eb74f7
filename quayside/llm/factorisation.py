"""A factorisation machine for binary classification (Rendle, "Factorization Machines").

Every feature has a weight and a short vector of latent factors. Each pair of features contributes
the product of their values times the dot product of their factors. Per factor, the sum over all
pairs is half of ``(sum of x v)^2 - sum of (x v)^2``, so scoring a row takes time linear in its
number of non-zero features.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from quayside.llm.arrays import counts_to_offsets, counts_to_segment_ids, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with no empty rows.

    The ``features`` and ``values`` of row ``r`` start at offset ``bounds[r]``.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        counts = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], counts)
        return SparseRows(
            counts_to_offsets(counts),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def terms(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply each entry's value by the coefficient of its feature."""
        return coefficients[self.features] * self.values

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.bounds[:-1])


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier with per-feature ``weights`` and a rank-by-feature ``factors`` matrix."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int = 8,
        steps: int = 800,
        batch_size: int = 64,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-3,
        seed: int = 0,
    ) -> Self:
        """Minimise the logistic loss with AdaGrad. The bias is the smoothed log odds of label 1.

        ``l2_penalty`` is the regularisation strength. Training cost does not grow with row count.
        """
        rng = np.random.default_rng(seed)
        parameters = np.zeros((1 + rank, num_features))
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        model = cls(float(np.log(odds)), parameters[0], parameters[1:])
        if len(labels) == 0:
            return model
        parameters[1:] = rng.normal(0, 0.01, (rank, num_features))
        squared_gradient_sum = np.full_like(parameters, 1e-6)
        for _ in range(steps):
            batch_indices = rng.integers(len(labels), size=batch_size)
            gradient = model.gradient(rows.take(batch_indices), labels[batch_indices])
            gradient += parameters * l2_penalty
            squared_gradient_sum += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(squared_gradient_sum)
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        squared_sums = sum(
            rows.sums(rows.terms(factor)) ** 2 for factor in self.factors
        )
        summed_squares = rows.sums(rows.terms((self.factors**2).sum(0)) * rows.values)
        return (
            self.bias
            + rows.sums(rows.terms(self.weights))
            + (squared_sums - summed_squares) / 2
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss: one row for the weights, then one per factor."""
        row_indices = counts_to_segment_ids(np.diff(rows.bounds))
        errors = (
            (self.probabilities(rows) - labels)[row_indices] * rows.values / len(labels)
        )
        interaction_sums = (
            rows.sums(terms)[row_indices] - terms
            for terms in map(rows.terms, self.factors)
        )
        entry_gradients = [errors, *(errors * sums for sums in interaction_sums)]
        return np.stack(
            [
                np.bincount(rows.features, grad, len(self.weights))
                for grad in entry_gradients
            ]
        )
