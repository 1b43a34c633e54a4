"""A bidirectional LSTM that gives every element of a sequence one logit.

Sequences lie end to end in the rows of one matrix. The input and forget gates are coupled, which keeps
the cells within ±1, so the network behaves on very long sequences as it did on the short ones it learnt from.
"""

import math
from collections.abc import Sequence

import numpy as np

from ledgerlens.llm.adam import Adam, Weights, sigmoid
from ledgerlens.llm.arrays import lengths_to_offsets

_DIRECTIONS = ("forward", "backward")


def init_weights(n_features: int, width: int, hidden: int, seed: int) -> Weights:
    """Random weights for a dense layer of ``width``, an LSTM of ``hidden`` per direction, and the output."""
    random = np.random.default_rng(seed)
    shapes = {"dense": (n_features, width), "output": (width + 2 * hidden,)}
    weights = {"dense_bias": np.zeros(width), "output_bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (width, 3 * hidden),
            f"{direction}_recurrent": (hidden, 3 * hidden),
        }
        weights[f"{direction}_bias"] = np.zeros(3 * hidden)
    weights |= {
        name: random.normal(0, 0.5 / shape[0] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _DirectionalPass:
    """One direction's pass. All sequences advance together, longest first, and drop out as they end."""

    def __init__(
        self, weights: Weights, direction: str, inputs: np.ndarray, lengths: np.ndarray
    ):
        self.weights = weights
        self.direction = direction
        self.inputs = inputs
        recurrent = weights[f"{direction}_recurrent"]
        hidden = len(recurrent)
        order = np.argsort(-lengths)
        bounds = lengths_to_offsets(lengths)
        origins, stride = (
            (bounds[order], 1)
            if direction == "forward"
            else (bounds[order + 1] - 1, -1)
        )
        unfinished = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        self.steps = [
            origins[:count] + stride * step for step, count in enumerate(unfinished)
        ]

        self.gates = (
            inputs @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
        )
        self.cells, self.states = np.zeros((2, len(inputs), hidden), inputs.dtype)
        cell = state = np.zeros((len(lengths), hidden), inputs.dtype)
        for rows in self.steps:
            sums = self.gates[rows] + state[: len(rows)] @ recurrent
            self.gates[rows] = gates = np.hstack(
                [sigmoid(sums[:, : 2 * hidden]), np.tanh(sums[:, 2 * hidden :])]
            )
            write = gates[:, :hidden]
            show = gates[:, hidden : 2 * hidden]
            candidate = gates[:, 2 * hidden :]
            self.cells[rows] = cell = (1 - write) * cell[
                : len(rows)
            ] + write * candidate
            self.states[rows] = state = show * np.tanh(cell)

    def gradients(self, of_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagation through time: the gradients by this direction's weights, and by its inputs."""
        name, (write, show, candidate) = self.direction, np.split(self.gates, 3, axis=1)
        of_states = of_states.copy()
        squashed = np.tanh(self.cells)
        of_cells, earlier_cells, earlier_states = np.zeros(
            (3, *self.cells.shape), self.cells.dtype
        )
        for before, rows in zip(self.steps, self.steps[1:]):
            earlier_cells[rows] = self.cells[before[: len(rows)]]
            earlier_states[rows] = self.states[before[: len(rows)]]
        by_write = (candidate - earlier_cells) * write * (1 - write)
        slopes = np.hstack(
            [by_write, squashed * show * (1 - show), write * (1 - candidate**2)]
        )
        state_by_cell = show * (1 - squashed**2)
        of_sums = np.empty_like(self.gates)
        for step, rows in reversed(list(enumerate(self.steps))):
            of_cell = of_cells[rows] + of_states[rows] * state_by_cell[rows]
            of_sums[rows] = of_sum = (
                np.hstack([of_cell, of_states[rows], of_cell]) * slopes[rows]
            )
            if step:
                before = self.steps[step - 1][: len(rows)]
                of_cells[before] = of_cell * (1 - write[rows])
                of_states[before] += of_sum @ self.weights[f"{name}_recurrent"].T
        gradients = {
            f"{name}_input": self.inputs.T @ of_sums,
            f"{name}_recurrent": earlier_states.T @ of_sums,
            f"{name}_bias": of_sums.sum(0),
        }
        return gradients, of_sums @ self.weights[f"{name}_input"].T


class BiLstmForwardPass:
    """The network applied to sequences of ``lengths`` rows of ``features`` from 0 to 255, giving `logits`."""

    def __init__(self, weights: Weights, features: np.ndarray, lengths: Sequence[int]):
        self.weights = weights
        self.features = features.astype(weights["dense"].dtype) / 255
        self.dense = np.tanh(self.features @ weights["dense"] + weights["dense_bias"])
        self.sweeps = [
            _DirectionalPass(weights, name, self.dense, np.array(lengths, np.int64))
            for name in _DIRECTIONS
        ]
        self.joined = np.hstack([self.dense, *(sweep.states for sweep in self.sweeps)])
        self.logits = self.joined @ weights["output"] + weights["output_bias"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """The gradients of the mean cross-entropy with ``labels``."""
        of_logits = (sigmoid(self.logits) - labels) / len(labels)
        gradients = {
            "output": of_logits @ self.joined,
            "output_bias": of_logits.sum(keepdims=True),
        }
        of_dense, of_states = np.split(
            np.outer(of_logits, self.weights["output"]), [self.dense.shape[1]], axis=1
        )
        for sweep, of_own_states in zip(
            self.sweeps, np.split(of_states, 2, axis=1), strict=True
        ):
            of_weights, of_inputs = sweep.gradients(of_own_states)
            gradients = gradients | of_weights
            of_dense = of_dense + of_inputs
        of_sums = of_dense * (1 - self.dense**2)
        return gradients | {
            "dense": self.features.T @ of_sums,
            "dense_bias": of_sums.sum(0),
        }


def train(
    weights: Weights,
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    window: int,
    updates: int,
    seed: int,
) -> None:
    """Fit ``weights`` in place to random batches of ``examples``, each the features and labels of a sequence.

    A sequence is cut evenly into windows of at most ``window`` elements, and gives any one of them each time
    it is drawn. So a very long one neither slows an update nor crowds out the others.
    """
    random = np.random.default_rng(seed)
    optimiser = Adam(weights)

    def window_of(index: int) -> tuple[np.ndarray, np.ndarray]:
        features, labels = examples[index]
        count = math.ceil(len(labels) / window)
        drawn = random.integers(count)
        rows = slice(len(labels) * drawn // count, len(labels) * (drawn + 1) // count)
        return features[rows], labels[rows]

    for update in range(updates):
        features, labels = zip(
            *map(window_of, random.integers(len(examples), size=24)), strict=True
        )
        labelling = BiLstmForwardPass(
            weights, np.vstack(features), [len(sequence) for sequence in labels]
        )
        optimiser.step(
            labelling.gradients(np.concatenate(labels)),
            0.02 * min(1, 2 - 2 * update / updates),
        )
