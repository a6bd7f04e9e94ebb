"""A dense autoencoder together with the scaler and threshold it is served with."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Any, Self

from gamewatch.errors import ModelError
from gamewatch.models.scaler import Scaler
from gamewatch.schema import FEATURES

# Serving defaults for networks without a fitted scaler and threshold: a typical player's per-minute
# means and standard deviations, and the reconstruction error above which a minute is anomalous.
SERVING_SCALER = Scaler(
    FEATURES,
    means=(27.8, 50000.0, 1.0, 100000.0),
    stds=(10.0, 20000.0, 1.0, 50000.0),
    epsilon=1e-6,
)
SERVING_THRESHOLD = 10.0

ACTIVATIONS = ("relu", "linear")


@dataclass(frozen=True)
class Layer:
    """A dense layer: ``output[j] = activation(bias[j] + sum(input[i] * weights[i][j]))``."""

    weights: tuple[tuple[float, ...], ...]
    bias: tuple[float, ...]
    activation: str

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ModelError(
                f"activation must be one of {ACTIVATIONS}, not {self.activation!r}"
            )
        if not self.bias or {len(row) for row in self.weights} != {len(self.bias)}:
            raise ModelError(
                "a layer needs one weight per input and output, and a bias per output"
            )
        parameters = chain(self.bias, *self.weights)
        if not all(value is not None and math.isfinite(value) for value in parameters):
            raise ModelError("a layer's weights and biases must be finite")

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Self:
        """Build a layer from a mapping with ``weights``, ``bias`` and ``activation``."""
        weights = tuple(tuple(row) for row in fields["weights"])
        return cls(weights, tuple(fields["bias"]), fields["activation"])


@dataclass(frozen=True)
class Autoencoder:
    """A stack of layers that reconstructs a standardized feature vector.

    Layer shapes are validated on construction, so an incomplete model cannot be published.
    """

    name: str
    layers: tuple[Layer, ...]
    scaler: Scaler = SERVING_SCALER
    threshold: float = SERVING_THRESHOLD

    def __post_init__(self) -> None:
        if not self.layers:
            raise ModelError(f"network {self.name!r} has no layers")
        width = len(self.features)
        for layer_number, layer in enumerate(self.layers, start=1):
            if len(layer.weights) != width:
                raise ModelError(
                    f"layer {layer_number} of {self.name!r} takes {len(layer.weights)} inputs "
                    f"but is given {width}"
                )
            width = len(layer.bias)
        if width != len(self.features):
            raise ModelError(
                f"network {self.name!r} returns {width} values for {len(self.features)} features"
            )

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Self:
        """Deserialize a model from JSON-decoded ``dataclasses.asdict`` output."""
        layers = tuple(Layer.from_dict(layer) for layer in fields["layers"])
        return cls(
            fields["name"],
            layers,
            Scaler.from_dict(fields["scaler"]),
            fields["threshold"],
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in input and output order."""
        return self.scaler.features
