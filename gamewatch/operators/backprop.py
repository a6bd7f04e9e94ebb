"""NumPy backpropagation and Adam updates, run by each training task on its local rows.

A network's parameters are stored as a flat vector so that Spark can average them across tasks.
Leading axes index stacked networks: NumPy call overhead dominates for matrices this small, so a
vectorised update of many networks is much faster than updating them one at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

# Standard Adam hyperparameters (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-7


@dataclass(frozen=True)
class Architecture:
    """Network architecture: the input and layer widths, and which layers use a ReLU activation."""

    widths: tuple[int, ...]
    rectified: tuple[bool, ...]

    @property
    def parameter_count(self) -> int:
        """The number of weights and biases in one network."""
        return sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.widths))

    def layers(self, params: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return writable views of each layer's weights (fan_in, fan_out) and bias (1, fan_out)."""
        views, start = [], 0
        for fan_in, fan_out in pairwise(self.widths):
            end = start + (fan_in + 1) * fan_out
            layer_params = params[..., start:end].reshape(
                *params.shape[:-1], fan_in + 1, fan_out
            )
            views.append((layer_params[..., :fan_in, :], layer_params[..., fan_in:, :]))
            start = end
        return views

    def initialize(self, count: int, rng: np.random.Generator) -> np.ndarray:
        """Initialise ``count`` networks with Glorot-uniform weights.

        Zero biases often leave a dead ReLU in the bottleneck layer at initialisation, so each
        bias is set to keep its unit active for most standardised inputs.
        """
        params = np.zeros((count, self.parameter_count))
        activation = rng.standard_normal((256, self.widths[0]))
        for (weights, bias), use_relu in zip(self.layers(params), self.rectified):
            limit = np.sqrt(6 / sum(weights.shape[1:]))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
            activation = activation @ weights
            bias[:] = use_relu * activation.std(1, keepdims=True) - activation.mean(
                1, keepdims=True
            )
            activation = (
                np.maximum(activation + bias, 0) if use_relu else activation + bias
            )
        return params

    def loss_and_gradient(
        self, params: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each network's reconstruction MSE and gradient on ``batch`` (features, rows)."""
        layers = self.layers(params)
        activations = [batch]
        for (weights, bias), use_relu in zip(layers, self.rectified):
            z = weights.mT @ activations[-1]
            z += bias.mT
            activations.append(np.maximum(z, 0.0, out=z) if use_relu else z)

        error = activations[-1] - batch
        num_values = batch.shape[-2] * batch.shape[-1]
        delta, gradients = error * (2 / num_values), []
        for layer_index in reversed(range(len(layers))):
            if self.rectified[layer_index]:
                delta *= activations[layer_index + 1] > 0.0
            gradients += [
                np.add.reduce(delta, axis=-1),
                activations[layer_index] @ delta.mT,
            ]
            if layer_index:
                delta = layers[layer_index][0] @ delta
        flat_grads = [
            grad.reshape(*params.shape[:-1], -1) for grad in reversed(gradients)
        ]
        return np.einsum("...fr,...fr", error, error) / num_values, np.concatenate(
            flat_grads, axis=-1
        )


class Adam(NamedTuple):
    """Adam optimiser state: stacked network parameters, moment estimates and the step count."""

    networks: np.ndarray
    first: np.ndarray
    second: np.ndarray
    steps: float

    @classmethod
    def start(cls, params: np.ndarray) -> Self:
        """Return the initial state, with both moments set to zero."""
        return cls(params, np.zeros_like(params), np.zeros_like(params), 0)

    def update(self, gradient: np.ndarray) -> Self:
        """Return the state after one Adam step using ``gradient``."""
        steps = self.steps + 1
        first_moment = FIRST_DECAY * self.first + (1 - FIRST_DECAY) * gradient
        second_moment = SECOND_DECAY * self.second + (1 - SECOND_DECAY) * gradient**2
        step_size = LEARNING_RATE / (1 - FIRST_DECAY**steps)
        denom = np.sqrt(second_moment / (1 - SECOND_DECAY**steps)) + EPSILON
        return Adam(
            self.networks - step_size * first_moment / denom,
            first_moment,
            second_moment,
            steps,
        )

    def restack(self, transform: Callable[[np.ndarray], np.ndarray]) -> Self:
        """Return the state with ``transform`` applied to the parameters and both moments."""
        return Adam(
            transform(self.networks),
            transform(self.first),
            transform(self.second),
            self.steps,
        )
