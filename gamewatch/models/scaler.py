"""Feature standardization using per-feature means and standard deviations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from gamewatch.errors import ModelError


@dataclass(frozen=True)
class Scaler:
    """Standardizes feature ``i`` as ``(x - means[i]) / (stds[i] + epsilon)``."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    epsilon: float = 0.0
    training_rows: int | None = None

    def __post_init__(self) -> None:
        if not self.features or not len(self.features) == len(self.means) == len(
            self.stds
        ):
            raise ModelError(
                "a scaler needs one mean and one deviation for each feature"
            )
        if (
            not all(map(math.isfinite, (*self.means, *self.stds)))
            or min(self.scales) <= 0
        ):
            raise ModelError(
                "a scaler needs finite means and positive, finite deviations"
            )

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Self:
        """Deserialize a scaler from JSON-decoded ``dataclasses.asdict`` output."""
        tuple_fields = {
            name: tuple(fields[name]) for name in ("features", "means", "stds")
        }
        return cls(**{**fields, **tuple_fields})

    @property
    def scales(self) -> tuple[float, ...]:
        """The divisor for each feature, ``std + epsilon``."""
        return tuple(std + self.epsilon for std in self.stds)

    def mean_of(self, feature: str) -> float:
        """Return the mean of ``feature``, in raw units."""
        return self.means[self.features.index(feature)]

    def standardize(self, vector: Sequence[float]) -> tuple[float, ...]:
        """Convert a raw feature vector to z-scores."""
        return tuple(
            (x - mean) / scale
            for x, mean, scale in zip(vector, self.means, self.scales)
        )
