"""Logistic regression on hashed n-grams, with probability calibration."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from chartlake.llm.optimize import dot, minimize

HASH_BITS = 18


@dataclass(frozen=True)
class Features:
    """A sparse matrix in COO format with a row per text and a column per hash bucket."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, feature_groups: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Features":
        """Build features from the hashes and offsets of each n-gram group, such as word bigrams.

        Each value is the square root of the n-gram's relative frequency within its group, so every
        group has unit L2 norm regardless of text length.
        """
        parts = []
        for hashes, offsets in feature_groups:
            lengths = np.diff(offsets)
            dtype = np.min_scalar_type((len(lengths) + 1) << HASH_BITS)
            flat_indices = np.repeat(
                np.arange(len(lengths), dtype=dtype) << HASH_BITS, lengths
            )
            flat_indices |= (hashes >> np.uint64(64 - HASH_BITS)).astype(dtype)
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            rows = (flat_indices >> HASH_BITS).astype(np.int32)
            columns = (flat_indices & (2**HASH_BITS - 1)).astype(np.int32)
            parts.append(
                (rows, columns, np.sqrt(counts / lengths[rows], dtype=np.float32))
            )
        return cls(len(lengths), *map(np.concatenate, zip(*parts)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.texts)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], 2**HASH_BITS)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, batches: list[Features], labels: np.ndarray, penalty: float
    ) -> "LogisticModel":
        """Minimize the log loss plus `penalty` times half the squared L2 norm of all parameters.

        With no training rows, the model always predicts 0.5.
        """
        batch_ends = np.cumsum([batch.texts for batch in batches], dtype=int)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = _log_loss(
                cls(params[:-1], params[-1])._margins(batches), labels
            )
            gradient = penalty * params
            gradient[-1] += errors.sum()
            for batch, batch_errors in zip(batches, np.split(errors, batch_ends)):
                gradient[:-1] += batch.transposed_times(batch_errors)
            return loss + penalty * dot(params, params) / 2, gradient

        solution = minimize(objective, np.zeros(2**HASH_BITS + 1), tolerance=1e-4)
        return cls(solution[:-1].astype(np.float32), float(solution[-1]))

    def calibrated(
        self, batches: list[Features], labels: np.ndarray
    ) -> "LogisticModel":
        """Return a model calibrated with Platt scaling on held-out rows.

        Smoothed targets keep the slope finite when the classes are separable. The slope cannot be
        estimated from a single class, so in that case the model is returned unchanged.
        """
        positives = np.count_nonzero(labels)
        negatives = np.count_nonzero(labels == 0)
        if not positives or not negatives:
            return self
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([self._margins(batches), np.ones(len(labels))])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = _log_loss(inputs @ params, targets)
            return loss, errors @ inputs

        slope, intercept = minimize(
            objective, np.array([1.0, 0.0]), tolerance=1e-9
        ).tolist()
        return LogisticModel(slope * self.weights, slope * self.bias + intercept)

    def probabilities(self, features: Features) -> np.ndarray:
        return _sigmoid(self._margins([features]))

    def _margins(self, batches: list[Features]) -> np.ndarray:
        return (
            np.concatenate([[], *(batch.times(self.weights) for batch in batches)])
            + self.bias
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient with respect to the margins."""
    return (
        np.sum(np.logaddexp(0, margins) - targets * margins),
        _sigmoid(margins) - targets,
    )
