"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov, 2011).

Outputs are grouped into ``width`` classes of ``width`` members, and P(output) = P(class) P(member | class). Each of the
two softmaxes adds one weight row per feature to its bias. Rows are indexed by feature hash, combined with the class for
the second softmax, so the model size is fixed regardless of the number of n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Lags of the context tokens in each feature: a bigram, a trigram, and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_START_SYMBOL = 0xFFFFFFFF
# Damps a row's first updates, so a feature seen only once or twice has little influence.
_DAMPING = 64


def hash_features(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return hashes of shape (features, tokens). Texts begin at ``starts``, and features never cross a text boundary."""
    lagged = [symbols.astype(np.uint32)]
    for _ in range(max(map(max, FEATURES))):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][starts] = _START_SYMBOL
    hashes = np.empty((len(FEATURES), len(symbols)), np.uint32)
    for feature_id, (feature_hashes, lags) in enumerate(zip(hashes, FEATURES), 1):
        feature_hashes[:] = feature_id << 26
        for lag in lags:
            feature_hashes += lagged[lag]
            feature_hashes *= _HASH_MULTIPLIER
            feature_hashes ^= feature_hashes >> 15
    return hashes


@dataclass(frozen=True)
class FactoredSoftmax:
    """A distribution over outputs, conditioned on hashed features.

    Attributes:
        bias: Prior log-probabilities, with one row per class for its members and a final row for the classes.
        weights: The weight matrix, of shape (``2 ** hash_bits``, ``width``).
    """

    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> FactoredSoftmax:
        """Create a model with output probabilities proportional to ``masses``, a square matrix with a row per class."""
        unnormalized = np.maximum(np.vstack([masses, masses.sum(axis=1)]), 1e-12)
        bias = np.log(unnormalized / unnormalized.sum(axis=1, keepdims=True))
        return cls(
            bias.astype(np.float32), np.zeros((1 << hash_bits, len(masses)), np.float32)
        )

    def log_probabilities(self, hashes: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each output, given the features in its column of ``hashes``."""
        log_probs = np.zeros(len(outputs))
        for batch, _, logits, target_indices in self._decisions(hashes, outputs):
            log_probs[batch] += logits.take(target_indices) - np.log(
                _row_sums(np.exp(logits))
            )
        return log_probs

    def descend(
        self,
        hashes: np.ndarray,
        outputs: np.ndarray,
        usage_counts: np.ndarray,
        rate: float,
    ) -> None:
        """Take a sparse gradient step per mini-batch, updating the weights and per-row ``usage_counts`` in place.

        A row's step size decays with its cumulative and in-batch usage, keeping both common and rare features stable.
        """
        # Viewing each pair of weights as one complex number halves the cost of the scatter-add.
        weight_pairs = self.weights.view(np.complex64)
        columns = np.arange(weight_pairs.shape[1])
        for _, rows, logits, target_indices in self._decisions(hashes, outputs):
            error = np.exp(logits, out=logits)
            error *= (-1 / _row_sums(error))[:, None]
            error.ravel()[target_indices] += 1
            usage_before = usage_counts.take(rows)
            np.add.at(usage_counts, rows.ravel(), 1)
            usage_after = usage_counts.take(rows)
            step_sizes = rate / np.sqrt(
                (usage_after * (usage_after - usage_before) + _DAMPING).astype(
                    np.float32
                )
            )
            flat_indices = (rows * len(columns))[:, :, None] + columns
            np.add.at(
                weight_pairs.ravel(),
                flat_indices.ravel(),
                (step_sizes[:, :, None] * error).view(np.complex64).ravel(),
            )

    def _decisions(self, hashes: np.ndarray, outputs: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, weight row indices, logits and flat target indices for each mini-batch and softmax."""
        n_rows, width = self.weights.shape
        classes, members = np.divmod(outputs.astype(np.uint32), np.uint32(width))
        softmaxes = ((np.full_like(classes, width), classes), (classes, members))
        for start in range(0, len(outputs), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for bias_rows, targets in softmaxes:
                rows = (
                    (hashes[:, batch] + bias_rows[batch]) * _HASH_MULTIPLIER
                    >> 33 - n_rows.bit_length()
                ).astype(np.intp)
                logits = self.bias.take(bias_rows[batch], axis=0)
                for feature_rows in rows:
                    logits += self.weights.take(feature_rows, axis=0)
                # Clip the logits to prevent overflow. The resulting distribution still sums to one.
                np.clip(logits, -60, 60, out=logits)
                yield batch, rows, logits, np.arange(0, logits.size, width) + targets[
                    batch
                ]


def _row_sums(values: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", values)
