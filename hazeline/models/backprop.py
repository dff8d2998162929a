"""Forward pass, backpropagation and the Adam optimiser for a dense neural network.

All weights and biases are stored in one flat vector so that Spark can sum gradients element-wise.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# Weights of shape (inputs, units), and one bias per unit.
Layer = tuple[np.ndarray, np.ndarray]

# Standard Adam hyperparameters (Kingma and Ba, 2015).
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-7


def initialize_parameters(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases for the given layer sizes, starting with the input size."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(
        sum((n_inputs + 1) * n_units for n_inputs, n_units in pairwise(sizes))
    )
    for weights, _ in as_layers(parameters, sizes):
        weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(6 / sum(weights.shape))
    return parameters


def as_layers(parameters: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Return per-layer weight and bias views into a flat parameter vector."""
    layers, start = [], 0
    for n_inputs, n_units in pairwise(sizes):
        block = parameters[start : start + (n_inputs + 1) * n_units].reshape(
            n_inputs + 1, n_units
        )
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def _forward_pass(layers: Sequence[Layer], x: np.ndarray) -> list[np.ndarray]:
    activations = [x]
    for weights, biases in layers[:-1]:
        pre_activation = activations[-1] @ weights
        pre_activation += biases
        activations.append(np.maximum(pre_activation, 0, out=pre_activation))
    weights, biases = layers[-1]
    return [*activations, activations[-1] @ weights + biases]


def predict(layers: Sequence[Layer], x: np.ndarray) -> np.ndarray:
    return _forward_pass(layers, x)[-1][:, 0]


def compute_gradient(
    layers: Sequence[Layer], x: np.ndarray, y: np.ndarray, gradients: Sequence[Layer]
) -> np.ndarray:
    """Write the MSE gradient into ``gradients``, which is shaped like ``layers``, and return the predictions."""
    *activations, output = _forward_pass(layers, x)
    delta = (output - y[:, None]) * (2 / len(y))
    for layer_idx in reversed(range(len(layers))):
        np.matmul(activations[layer_idx].T, delta, out=gradients[layer_idx][0])
        delta.sum(axis=0, out=gradients[layer_idx][1])
        if layer_idx:
            delta = delta @ layers[layer_idx][0].T
            delta *= activations[layer_idx] > 0
    return output[:, 0]


class Adam:
    """Adam optimiser with decoupled weight decay, or AdamW (Loshchilov and Hutter, 2019)."""

    def __init__(self, parameters: np.ndarray, weight_decay: float):
        self.parameters = parameters
        self.weight_decay = weight_decay
        self.momentum, self.variance = np.zeros((2, len(parameters)))
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.momentum += (1 - MOMENTUM_DECAY) * (gradient - self.momentum)
        self.variance += (1 - VARIANCE_DECAY) * (gradient * gradient - self.variance)
        mean = self.momentum / (1 - MOMENTUM_DECAY**self.steps)
        rms = np.sqrt(self.variance / (1 - VARIANCE_DECAY**self.steps))
        self.parameters = self.parameters - learning_rate * (
            mean / (rms + EPSILON) + self.weight_decay * self.parameters
        )
