"""Immutable model parameters. Their size depends on the model's shape, not on data volume."""

from gamewatch.models.autoencoder import (
    SERVING_SCALER,
    SERVING_THRESHOLD,
    Autoencoder,
    Layer,
)
from gamewatch.models.clusters import Cluster, ClusterModel
from gamewatch.models.scaler import Scaler

__all__ = [
    "SERVING_SCALER",
    "SERVING_THRESHOLD",
    "Autoencoder",
    "Cluster",
    "ClusterModel",
    "Layer",
    "Scaler",
]
