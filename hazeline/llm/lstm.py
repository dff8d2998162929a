"""A small bidirectional LSTM for sequence labelling, implemented in NumPy."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hazeline.llm.batches import concat_ranges, prefix_sums
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)


class BiLstm(NamedTuple):
    """A dense layer feeding a forward and a backward LSTM, with a sigmoid output layer over all three.

    The first axis of the LSTM weights is the direction, and the gate order is input, forget, output, candidate.
    Sequences are concatenated and passed with their lengths, so one very long sequence adds no padding to the others.
    """

    dense: np.ndarray
    dense_bias: np.ndarray
    incoming: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_inputs: int, n_dense: int = 32, n_hidden: int = 16, seed: int = 0
    ) -> BiLstm:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        rng = np.random.default_rng(seed)
        gate_bias = np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], n_hidden), (2, 1, 1))
        lstm_params = [
            init_weights(2, n_dense, 4 * n_hidden),
            init_weights(2, n_hidden, 4 * n_hidden),
            gate_bias,
        ]
        params = [
            init_weights(n_inputs, n_dense),
            np.zeros(n_dense),
            *lstm_params,
            init_weights(n_dense + 2 * n_hidden, 1),
            np.zeros(1),
        ]
        return cls(*[param.astype(np.float32) for param in params])

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> BiLstm:
        """Return a copy trained with one Adam step per learning rate, each on the next (inputs, lengths, labels) batch."""
        model = BiLstm(*[param.copy() for param in self])
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(
            zip(learning_rates, batches, strict=False), 1
        ):
            for param, m, v, gradient in zip(
                model,
                first_moments,
                second_moments,
                model.gradients(*batch),
                strict=True,
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                )
        return model

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each timestep."""
        return self._forward(inputs, lengths).probabilities

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        cache = self._forward(inputs, lengths)
        n_dense = self.incoming.shape[1]
        n_hidden = self.recurrent.shape[1]
        d_logits = (cache.probabilities - labels)[:, None] / len(labels)
        d_dense, *d_directions = np.split(
            d_logits * self.output.T, [n_dense, n_dense + n_hidden], axis=1
        )
        d_states = np.stack(
            [grad[order] for grad, order in zip(d_directions, cache.order, strict=True)]
        )

        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        tanh_cells = np.tanh(cache.cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        factors = np.concatenate(
            [candidate, cache.cells_before, tanh_cells, input_gate], axis=2
        )
        d_gates = factors * np.concatenate(
            [(cache.gates * (1 - cache.gates))[..., :-n_hidden], 1 - candidate**2],
            axis=2,
        )
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), n_hidden), inputs.dtype
        )
        for step in reversed(cache.steps):
            n_active = step.stop - step.start
            d_state = d_states[:, step] + d_state_next[:, :n_active]
            d_cell = d_state * d_state_d_cell[:, step] + d_cell_next[:, :n_active]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=2
            )
            d_state_next[:, :n_active], d_cell_next[:, :n_active] = (
                d_gates[:, step] @ self.recurrent.mT,
                d_cell * forget_gate[:, step],
            )

        dense = cache.features[:, :n_dense]
        for order, grad in zip(cache.order, d_gates @ self.incoming.mT, strict=True):
            d_dense[order] += grad
        d_dense = d_dense * (dense > 0)
        lstm_grads = (
            dense[cache.order].mT @ d_gates,
            cache.states_before.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
        )
        return BiLstm(
            inputs.T @ d_dense,
            d_dense.sum(axis=0),
            *lstm_grads,
            cache.features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        dense = np.maximum(inputs @ self.dense + self.dense_bias, 0)
        order, steps = _pack_by_timestep(lengths)
        gates = dense[order] @ self.incoming + self.gate_bias
        n_hidden = self.recurrent.shape[1]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        states, cells, states_before, cells_before = np.zeros(
            (4, 2, len(inputs), n_hidden), inputs.dtype
        )
        for prev_step, step in pairwise([None, *steps]):
            if prev_step:
                active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                states_before[:, step], cells_before[:, step] = (
                    states[:, active],
                    cells[:, active],
                )
            preactivations = gates[:, step] + states_before[:, step] @ self.recurrent
            gates[:, step], candidate[:, step] = _sigmoid(preactivations), np.tanh(
                preactivations[..., -n_hidden:]
            )
            cells[:, step] = (
                forget_gate[:, step] * cells_before[:, step]
                + input_gate[:, step] * candidate[:, step]
            )
            states[:, step] = output_gate[:, step] * np.tanh(cells[:, step])
        unpacked_states = np.empty_like(states)
        unpacked_states[[[0], [1]], order] = states
        features = np.hstack([dense, *unpacked_states])
        probabilities = _sigmoid(features @ self.output + self.output_bias)[:, 0]
        return _ForwardCache(
            order,
            steps,
            gates,
            cells,
            states_before,
            cells_before,
            features,
            probabilities,
        )


class _ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, saved for backpropagation."""

    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states_before: np.ndarray
    cells_before: np.ndarray
    features: np.ndarray
    probabilities: np.ndarray


def _pack_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the time-major row order for each direction, and the slice of that order for each timestep.

    Sequences are sorted by descending length within a slice, so those still active are a prefix of the previous slice.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = prefix_sums(lengths)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    timesteps = np.repeat(np.arange(len(n_active)), n_active)
    sequence_idx = longest_first[concat_ranges(np.zeros_like(n_active), n_active)]
    order = np.stack(
        [offsets[sequence_idx] + timesteps, offsets[sequence_idx + 1] - 1 - timesteps]
    )
    return order, [
        slice(*bounds) for bounds in pairwise(prefix_sums(n_active).tolist())
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
