"""A second-order factorization machine (Rendle, "Factorization Machines", 2010) with a logistic output."""

from typing import NamedTuple

import numpy as np

from martwright.llm.words import Ragged, expand_ranges

_BATCH_SIZE = 512
_MIN_STEPS = 150


class Examples(NamedTuple):
    """Sparse examples in CSR layout: each row's feature indices (`features`) and the corresponding `values`."""

    features: Ragged
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Examples":
        starts = self.features.offsets[rows]
        indices = expand_ranges(starts, self.features.offsets[rows + 1] - starts)
        return Examples(
            Ragged(self.features.values[indices.values], indices.offsets),
            self.values[indices.values],
        )


class FactorizationMachine(NamedTuple):
    """A model with a weight and a latent vector per feature. Interaction weights are dot products of the vectors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rank: int, base_rate: float
    ) -> "FactorizationMachine":
        factors = np.random.default_rng(0).normal(0, 0.05, (num_features, rank))
        return cls(
            np.array([np.log(base_rate / (1 - base_rate))]),
            np.zeros(num_features),
            factors,
        )

    def to_vector(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_vector(self, params: np.ndarray) -> "FactorizationMachine":
        """Return a model of the same shape whose parameters are views of the flat array `params`."""
        bias, weights, factors = np.split(params, [1, 1 + len(self.weights)])
        return FactorizationMachine(bias, weights, factors.reshape(self.factors.shape))

    def probabilities(self, examples: Examples) -> np.ndarray:
        return self._forward(examples)[0]

    def improved(
        self,
        examples: Examples,
        labels: np.ndarray,
        l2_penalty: float,
        learning_rate: float,
    ) -> "FactorizationMachine":
        """Return a copy trained on log loss with Adam for about two epochs. The L2 penalty excludes the bias."""
        params = self.to_vector()
        rng = np.random.default_rng(0)
        model = self.with_vector(params)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, max(_MIN_STEPS, 2 * len(labels) // _BATCH_SIZE) + 1):
            batch_rows = rng.integers(len(labels), size=_BATCH_SIZE)
            gradient = model.gradient(examples.take(batch_rows), labels[batch_rows])
            gradient[1:] += l2_penalty * params[1:]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            params -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
        return model

    def gradient(self, examples: Examples, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss, in the same layout as `to_vector`."""
        probabilities, terms, factor_sums = self._forward(examples)
        errors = (probabilities - labels) / len(labels)
        rows = examples.features.owners()
        scaled_errors = errors[rows] * examples.values
        factor_grads = np.zeros_like(self.factors)
        weight_grads = np.bincount(
            examples.features.values, scaled_errors, len(self.weights)
        )
        np.add.at(
            factor_grads,
            examples.features.values,
            scaled_errors[:, None] * (factor_sums[rows] - terms),
        )
        return np.concatenate([[errors.sum()], weight_grads, factor_grads.ravel()])

    def _forward(self, examples: Examples) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing interactions in linear time as (square of sum - sum of squares) / 2."""
        features, offsets = examples.features
        terms = self.factors[features] * examples.values[:, None]
        factor_sums = Ragged(terms, offsets).sums()
        unary_sums = Ragged(
            self.weights[features] * examples.values - (terms**2).sum(axis=1) / 2,
            offsets,
        ).sums()
        logits = self.bias + unary_sums + (factor_sums**2).sum(axis=1) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, factor_sums
