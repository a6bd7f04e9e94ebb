"""Tests for model validation and derived properties that do not require Spark."""

import math
from dataclasses import replace

import pytest

from gamewatch.errors import ModelError
from gamewatch.models import Autoencoder, Cluster, ClusterModel, Layer, Scaler
from gamewatch.schema import FEATURES
from tests.helpers import make_random_autoencoder

IDENTITY_SCALER = Scaler(FEATURES, means=(0.0,) * 4, stds=(1.0,) * 4)


def make_cluster_model(*clusters: tuple) -> ClusterModel:
    """Build a model from (rate, volume, players, size) tuples, with cluster IDs starting at 1."""
    return ClusterModel(
        IDENTITY_SCALER,
        tuple(
            Cluster(id_, (rate, volume, players, 0.0), size, radius=1.0, spread=1.0)
            for id_, (rate, volume, players, size) in enumerate(clusters, start=1)
        ),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"stds": (1.0, 0.0, 1.0, 1.0)},
        {"means": (0.0, math.nan, 0.0, 0.0)},
        {"means": (0.0,)},
    ],
)
def test_rejects_invalid_scaler(change):
    with pytest.raises(ModelError, match="a scaler needs"):
        replace(IDENTITY_SCALER, **change)


@pytest.mark.parametrize(
    ("weights", "bias", "activation"),
    [
        (((1.0, 2.0), (3.0,)), (0.0, 0.0), "relu"),
        (((1.0,),), (), "relu"),
        (((math.inf,),), (0.0,), "relu"),
        (((None,),), (0.0,), "relu"),
        (((1.0,),), (0.0,), "tanh"),
    ],
)
def test_rejects_invalid_layer(weights, bias, activation):
    with pytest.raises(ModelError):
        Layer(weights, bias, activation)


@pytest.mark.parametrize(
    ("kept", "complaint"),
    [
        ([], "no layers"),
        ([0, 2, 3, 4, 5], "layer 2 .* takes 4"),
        ([0, 1, 2], "returns 2 values"),
    ],
)
def test_layer_dimensions_must_be_compatible(kept, complaint):
    layers = make_random_autoencoder().layers
    with pytest.raises(ModelError, match=complaint):
        Autoencoder("broken", tuple(layers[index] for index in kept))


def test_cluster_ids_must_be_distinct_and_ascending():
    with pytest.raises(ModelError, match="distinct and ascending"):
        ClusterModel(IDENTITY_SCALER, (Cluster(2, (0.0,) * 4), Cluster(1, (1.0,) * 4)))


def test_centroid_requires_all_features():
    with pytest.raises(ModelError, match="centroid 1"):
        ClusterModel(IDENTITY_SCALER, (Cluster(1, (0.0, 0.0)),))


def test_cluster_roles_depend_on_centroid_and_size_not_id():
    model = make_cluster_model(
        (900, 10, 8.0, 5), (300, 10, 1.5, 2), (28, 10, 1.0, 90), (5, 1e9, 1.0, 1)
    )
    assert model.normal_cluster().id == 3
    assert model.bot_like_cluster().id == 2
    assert model.volume_outlier().id == 4


def test_cluster_roles_break_ties_by_lowest_id():
    model = make_cluster_model(
        (1, 5, 9.0, 10), (2, 5, 9.0, 10), (7, 1, 1.0, 1), (7, 1, 1.2, 1)
    )
    roles = model.normal_cluster(), model.volume_outlier(), model.bot_like_cluster()
    assert [cluster.id for cluster in roles] == [1, 1, 3]


def test_bot_like_cluster_requires_low_player_count_and_above_normal_rate():
    assert (
        make_cluster_model(
            (28, 1, 1.0, 90), (28, 1, 1.2, 5), (900, 1, 1.6, 5)
        ).bot_like_cluster()
        is None
    )
    assert (
        make_cluster_model((28, 1, 2.0, 90), (900, 1, 2.0, 5)).bot_like_cluster()
        is None
    )


def test_volume_outlier_can_exclude_empty_clusters():
    model = make_cluster_model((1, 5, 1.0, 10), (1, 1e9, 1.0, 0))
    assert model.volume_outlier().id == 2
    assert model.volume_outlier(among=model.occupied).id == 1


def test_davies_bouldin_index_requires_two_non_empty_clusters():
    assert make_cluster_model((0, 0, 0, 3), (4, 0, 0, 0)).davies_bouldin_index() is None
    assert make_cluster_model((0, 0, 0, 3), (4, 0, 0, 1)).davies_bouldin_index() == 0.5


def test_normal_cluster_raises_without_cluster_sizes():
    with pytest.raises(ModelError, match="measure the model"):
        ClusterModel(IDENTITY_SCALER, (Cluster(1, (0.0,) * 4),)).normal_cluster()
