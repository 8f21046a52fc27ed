"""A linear-chain conditional random field (CRF) with two labels and named binary features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pitwall.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_NUM_ITERATIONS = 150
_LEARNING_RATE = 0.2
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class LabelledSequence:
    """A training sequence with per-element features and labels, and a sample weight."""

    features: Sequence[Sequence[str]]
    labels: Sequence[bool]
    weight: float = 1.0


@dataclass(frozen=True)
class ChainCrf:
    """A CRF model with feature weights for the true label and a 2x2 transition score matrix."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(cls, sequences: Sequence[LabelledSequence]) -> ChainCrf:
        """Fit the model by maximising the L2-regularised conditional log-likelihood with Adam."""
        data = TrainingSet(sequences)
        parameters, mean, variance = np.zeros((3, len(data.names) + 4))
        for step in range(1, _NUM_ITERATIONS + 1):
            gradient = data.gradient(parameters) + _L2_PENALTY * parameters
            mean += 0.1 * (gradient - mean)
            variance += 0.01 * (gradient**2 - variance)
            scale = np.sqrt(variance / (1 - 0.99**step)) + 1e-9
            parameters -= _LEARNING_RATE * mean / (1 - 0.9**step) / scale
        weights = dict(zip(data.names, parameters[:-4].tolist(), strict=True))
        return cls(weights, parameters[-4:].reshape(2, 2).tolist())

    def decode(self, features: Sequence[Sequence[str]]) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        false_score = true_score = 0.0
        backpointers = []
        for position, active_features in enumerate(features):
            if position:
                to_false = (false_score + false_to_false, true_score + true_to_false)
                to_true = (false_score + false_to_true, true_score + true_to_true)
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                false_score = max(to_false)
                true_score = max(to_true)
            true_score += sum(self.weights.get(name, 0.0) for name in active_features)
        labels = [true_score > false_score] if features else []
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


class TrainingSet:
    """Sequences packed in time-major order for a single vectorised forward-backward pass.

    Sequences are sorted by descending length, so those active at each time step are a prefix of
    those active at the previous step.
    """

    def __init__(self, sequences: Sequence[LabelledSequence]) -> None:
        sequences = sorted(sequences, key=lambda seq: -len(seq.labels))
        steps = [
            [(seq, step) for seq in sequences if step < len(seq.labels)]
            for step in range(len(sequences[0].labels) if sequences else 0)
        ]
        elements = [element for step in steps for element in step]
        features = [seq.features[step] for seq, step in elements]
        self.names = sorted({name for row in features for name in row})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for row in features for name in row], int
        )
        self._element_of = offsets_to_row_indices(
            lengths_to_offsets([len(row) for row in features])
        )
        self._labels = np.array([seq.labels[step] for seq, step in elements], int)
        self._weights = np.array([seq.weight for seq, _ in elements], float)
        self._weights /= self._weights.sum()

        offsets = lengths_to_offsets([len(step) for step in steps])
        self._moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                offsets, offsets[1:], offsets[2:], strict=False
            )
        ]

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return expected minus observed counts for each feature, then for the four transitions."""
        size = len(self._labels)
        scores = np.bincount(
            self._element_of, parameters[self._features], minlength=size
        )
        emissions = np.exp(-np.logaddexp(0, np.stack([scores, -scores], axis=1)))
        transitions = np.exp(parameters[-4:]).reshape(2, 2)

        forward = emissions.copy()
        backward = np.ones((size, 2))
        transition_grad = np.zeros(4)
        for prev, curr in self._moves:
            forward[curr] = _normalise_rows(
                forward[prev] @ transitions * emissions[curr]
            )
        for prev, curr in reversed(self._moves):
            message = _normalise_rows(emissions[curr] * backward[curr])
            backward[prev] = message @ transitions.T
            scale = self._weights[curr] / (forward[prev] * backward[prev]).sum(axis=1)
            transition_grad += (
                (forward[prev].T * scale) @ message * transitions
            ).ravel()
            observed = 2 * self._labels[prev] + self._labels[curr]
            transition_grad -= np.bincount(observed, self._weights[curr], minlength=4)

        residuals = self._weights * (
            _normalise_rows(forward * backward)[:, 1] - self._labels
        )
        feature_grad = np.bincount(
            self._features, residuals[self._element_of], len(self.names)
        )
        return np.concatenate([feature_grad, transition_grad])


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows[:, :1] + rows[:, 1:])
