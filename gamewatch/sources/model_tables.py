"""Load externally trained models from tables with one row per parameter or layer.

Only the rows of the requested model are collected to the driver.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.errors import ModelError
from gamewatch.models import Autoencoder, Cluster, ClusterModel, Layer, Scaler
from gamewatch.schema import FEATURES

SCALER_COLUMNS = "model_name string, feature string, mean double, std double"
CENTROID_COLUMNS = (
    "model_name string, centroid_id bigint, feature string, numerical_value double"
)
LAYER_COLUMNS = (
    "model_name string, layer int, weights array<array<double>>, bias array<double>, "
    "activation string"
)


def cluster_model_from_tables(
    scalers: DataFrame, centroids: DataFrame, name: str
) -> ClusterModel:
    """Build the cluster model ``name`` from its scaler rows and unscaled centroid coordinates."""
    scaler_rows = sorted(
        _collect_model_rows(scalers, name, "scaler"),
        key=lambda row: _feature_sort_key(row.feature),
    )
    scaler = Scaler(
        features=tuple(row.feature for row in scaler_rows),
        means=tuple(row.mean for row in scaler_rows),
        stds=tuple(row.std for row in scaler_rows),
    )

    coordinates = defaultdict(dict)
    for row in _collect_model_rows(centroids, name, "centroids"):
        coordinates[row.centroid_id][row.feature] = row.numerical_value
    clusters = []
    for centroid_id, values in sorted(coordinates.items()):
        if set(values) != set(scaler.features):
            raise ModelError(
                f"centroid {centroid_id} of {name!r} does not match its scaler"
            )
        clusters.append(Cluster(centroid_id, tuple(values[f] for f in scaler.features)))
    return ClusterModel(scaler, tuple(clusters))


def autoencoder_from_table(layers: DataFrame, name: str) -> Autoencoder:
    """Build the autoencoder ``name`` from its layer rows, with the serving scaler and threshold."""
    rows = sorted(
        _collect_model_rows(layers, name, "layers"), key=lambda row: row.layer
    )
    layer_numbers = [row.layer for row in rows]
    if layer_numbers != list(range(1, len(rows) + 1)):
        raise ModelError(
            f"network {name!r} is incomplete: it has the layers {layer_numbers}"
        )
    return Autoencoder(name, tuple(Layer.from_dict(row.asDict()) for row in rows))


def _collect_model_rows(df: DataFrame, name: str, component: str) -> list:
    rows = df.filter(F.col("model_name") == name).collect()
    if not rows:
        raise ModelError(f"the stored model {name!r} is missing: found no {component}")
    return rows


def _feature_sort_key(feature: str) -> tuple[int, str]:
    return (FEATURES.index(feature) if feature in FEATURES else len(FEATURES), feature)
