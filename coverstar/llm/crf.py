"""A linear-chain conditional random field with binary labels and hashed features (Lafferty et al., 2001).

The sequences in a batch are concatenated. Each position has a 2 x 2 potential matrix indexed by previous
and current label; at the start of a sequence, it is independent of the previous label. Forward, backward
and Viterbi messages are then prefix products of these matrices, which a parallel scan computes in a
logarithmic number of NumPy calls, regardless of where the sequence boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 20
# Index for features unknown to the model. Its weight is fixed at 0.
UNKNOWN_FEATURE = 0
# Scores are clipped to this magnitude to keep their exponentials finite. Probabilities have saturated by then.
MAX_SCORE = 40.0

LEARNING_RATE = 1.0
# Clip gradients, or large early ones would permanently reduce the AdaGrad learning rate of frequent features.
MAX_GRADIENT = 4.0
MIN_EPOCHS = 3
MIN_UPDATES = 60

_CHAIN_START = 2
# A multiplier from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def hash_features(templates: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each feature template's integer value at each position."""
    values = (
        np.array(templates, np.uint64) * _HASH_MULTIPLIER
        + np.arange(len(templates), dtype=np.uint64)[:, None]
    )
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map feature hashes to indices in the model's weight vector."""
    return (hashes >> 64 - FEATURE_BITS).astype(np.int32)


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences: a feature index per template and position, and an ascending sequence ID per position."""

    features: np.ndarray
    chain: np.ndarray

    @classmethod
    def of(
        cls, templates: Sequence[np.ndarray], sequence_ids: np.ndarray
    ) -> SequenceBatch:
        """Build a batch from each feature template's integer value at each position. Hash collisions are possible."""
        return cls(
            to_feature_indices(hash_features(templates)), sequence_ids.astype(np.int32)
        )

    @property
    def is_first(self) -> np.ndarray:
        return np.diff(self.chain, prepend=-1) != 0

    def subset(self, positions: np.ndarray) -> SequenceBatch:
        return SequenceBatch(self.features[:, positions], self.chain[positions])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature weights for label 1 and transition scores from label 0, label 1 and the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, batches: Iterable[tuple[SequenceBatch, np.ndarray]]) -> LinearChainCRF:
        """Maximise the conditional likelihood with AdaGrad. Without training data, the model always predicts label 0."""
        model = cls(
            np.zeros(1 << FEATURE_BITS, np.float32), np.array([[0.0, -2.0]] * 3)
        )
        weight_accumulator = np.ones_like(model.weights)
        transition_accumulator = np.ones_like(model.transitions)
        batches = [
            (batch, labels.astype(np.int8)) for batch, labels in batches if len(labels)
        ]
        for step in range(
            max(MIN_EPOCHS * len(batches), MIN_UPDATES) if batches else 0
        ):
            weight_grads, transition_grads = model.gradient(
                *batches[step % len(batches)]
            )
            weight_grads[UNKNOWN_FEATURE] = 0
            _adagrad_step(model.weights, weight_grads, weight_accumulator)
            _adagrad_step(model.transitions, transition_grads, transition_accumulator)
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Compute the probability of label 1 at each position using the forward-backward algorithm."""
        return self._pair_marginals(batch)[:, 1].sum(axis=0)

    def viterbi(self, batch: SequenceBatch) -> np.ndarray:
        """Return a mask of the positions with label 1 in the most probable labelling of each sequence."""
        log_potentials = self._steps(batch)
        best_scores = _scan(log_potentials, _max_product)[0]
        # Best label at each position given the next label. The last position wraps around to a sequence start, like any sequence end.
        backpointers = (
            best_scores[:, None] + np.roll(log_potentials, -1, axis=2)
        ).argmax(axis=0)
        backtrace = _scan(
            backpointers[:, ::-1],
            lambda later, earlier: np.take_along_axis(earlier, later, axis=0),
        )
        return backtrace[0, ::-1] == 1

    def gradient(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients for weights and transitions: observed minus expected counts."""
        residuals = -self._pair_marginals(batch)
        residuals[np.roll(labels, 1), labels, np.arange(len(labels))] += 1
        emission_residuals = np.tile(residuals[:, 1].sum(axis=0), len(batch.features))
        start_residuals = residuals[:, :, batch.is_first].sum(axis=2)
        return (
            np.bincount(batch.features.ravel(), emission_residuals, len(self.weights)),
            np.vstack(
                [residuals.sum(axis=2) - start_residuals, start_residuals.sum(axis=0)]
            ),
        )

    def _steps(self, batch: SequenceBatch) -> np.ndarray:
        """Return log potentials indexed by (previous label, current label, position)."""
        log_potentials = np.repeat(
            self.transitions[:_CHAIN_START, :, None], len(batch.chain), axis=2
        )
        log_potentials[:, :, batch.is_first] = self.transitions[_CHAIN_START, :, None]
        log_potentials[:, 1] += (
            self.weights.take(batch.features).sum(axis=0).clip(-MAX_SCORE, MAX_SCORE)
        )
        return log_potentials

    def _pair_marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return pairwise marginal probabilities indexed by (previous label, current label, position)."""
        potentials = np.exp(self._steps(batch))
        forward = _scan(potentials, _sum_product)[0]
        backward = _scan(potentials.transpose(1, 0, 2)[:, :, ::-1], _sum_product).sum(
            axis=0
        )[:, ::-1]
        # Values that np.roll wraps around cross a sequence boundary, so they do not affect the result.
        joint = (
            np.roll(forward, 1, axis=1)[:, None]
            * potentials
            * np.roll(backward, -1, axis=1)
        )
        return _normalise(joint)


def _scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run an inclusive prefix scan of an associative operation along the last axis in O(n) work (Blelloch, 1990)."""
    count = items.shape[-1]
    if count < 2:
        return items
    pair_prefixes = _scan(combine(items[..., :-1:2], items[..., 1::2]), combine)
    prefixes = np.empty(items.shape, items.dtype)
    prefixes[..., 0] = items[..., 0]
    prefixes[..., 1::2] = pair_prefixes
    prefixes[..., 2::2] = combine(
        pair_prefixes[..., : (count - 1) // 2], items[..., 2::2]
    )
    return prefixes


def _sum_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _normalise(left[:, :1] * right[0] + left[:, 1:] * right[1])


def _max_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = np.maximum(left[:, :1] + right[0], left[:, 1:] + right[1])
    return scores - scores[0, 0]


def _normalise(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices.sum(axis=(0, 1))


def _adagrad_step(
    params: np.ndarray, grads: np.ndarray, accumulator: np.ndarray
) -> None:
    nonzero_indices = np.nonzero(grads != 0)
    clipped_grads = grads[nonzero_indices].clip(-MAX_GRADIENT, MAX_GRADIENT)
    accumulator[nonzero_indices] += clipped_grads**2
    params[nonzero_indices] += (
        LEARNING_RATE * clipped_grads / np.sqrt(accumulator[nonzero_indices])
    )
