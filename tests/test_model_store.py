"""Tests for saving, publishing and serving models, and loading them from model tables."""

from dataclasses import replace

import pytest

from gamewatch.errors import ModelError
from gamewatch.models import SERVING_SCALER, Autoencoder, Cluster, ClusterModel
from gamewatch.plans.behavior_clusters import analyst_briefing
from gamewatch.plans.deployment import SERVING_NAME, model_deployment
from gamewatch.plans.network_scoring import player_lookup_verdicts
from gamewatch.plans.workspace import Workspace
from gamewatch.sources.model_store import (
    ModelRegistry,
    load_autoencoder,
    load_model,
    save_model,
)
from gamewatch.sources.model_tables import (
    autoencoder_from_table,
    cluster_model_from_tables,
)
from tests.helpers import make_random_autoencoder

CLUSTER_MODEL = ClusterModel(
    SERVING_SCALER, (Cluster(2, (0.1, 1e300, 1 / 3, -5e-324), 7, 0.3, 0.2),), cutoff=2.5
)


@pytest.mark.parametrize(
    "model", [SERVING_SCALER, CLUSTER_MODEL, make_random_autoencoder()], ids=type
)
def test_model_save_load_round_trip(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path), type(model)) == model


def test_save_creates_new_revision_and_retains_previous(spark, tmp_path):
    old = make_random_autoencoder(seed=1)
    new = make_random_autoencoder(seed=2)
    assert [save_model(spark, model, str(tmp_path)) for model in (old, new)] == [1, 2]
    assert load_model(spark, str(tmp_path), Autoencoder) == new
    assert load_model(spark, str(tmp_path), Autoencoder, revision=1) == old


def test_load_raises_on_missing_model_or_type_mismatch(spark, tmp_path):
    with pytest.raises(ModelError, match="there is no model in"):
        load_model(spark, str(tmp_path), Autoencoder)
    save_model(spark, CLUSTER_MODEL, str(tmp_path))
    with pytest.raises(ModelError, match="holds a ClusterModel"):
        load_model(spark, str(tmp_path), Autoencoder)


def test_serving_address_is_stable_across_upgrade_and_rollback(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    old = make_random_autoencoder("net", seed=1)
    new = replace(make_random_autoencoder("net", seed=2), threshold=3.0)
    address = registry.deploy("live", registry.publish(old))
    version = registry.publish(new)
    assert load_autoencoder(spark, address) == old

    assert registry.deploy("live", version) == address
    assert load_autoencoder(spark, address) == new
    registry.deploy("live", "net@1")
    assert load_autoencoder(spark, address) == old


@pytest.mark.parametrize("version", ["net@2", "other@1", "net", "../net@1"])
def test_failed_deployment_preserves_served_version(spark, tmp_path, version):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.deploy("live", registry.publish(make_random_autoencoder("net")))
    with pytest.raises(ModelError):
        registry.deploy("live", version)
    assert registry.served_version("live") == "net@1"


def test_unknown_serving_name_raises(spark, tmp_path):
    with pytest.raises(ModelError, match="nothing is deployed as 'live'"):
        ModelRegistry(spark, str(tmp_path)).served_model("live")


def test_deployment_registers_both_versions_and_serves_latest(spark, odd_dir, tmp_path):
    model_deployment(spark, odd_dir, output_dir=str(tmp_path))
    registry = Workspace(spark, str(tmp_path)).registry
    assert registry.versions() == ["autoencoder_v1@1", "autoencoder_v2@1"]
    assert registry.served_version(SERVING_NAME) == "autoencoder_v2@1"


@pytest.mark.parametrize("job", [analyst_briefing, player_lookup_verdicts])
def test_missing_model_error_includes_model_name(spark, odd_dir, job):
    with pytest.raises(ModelError, match="the stored model 'absent' is missing"):
        job(spark, odd_dir, model="absent")


@pytest.mark.parametrize(
    ("lost", "complaint"), [(3, "incomplete"), (6, "returns 8 values")]
)
def test_rejects_autoencoder_with_missing_layer(spark, small_dir, lost, complaint):
    layers = spark.read.parquet(f"{small_dir}/model_layers.parquet").filter(
        f"layer <> {lost}"
    )
    with pytest.raises(ModelError, match=complaint):
        autoencoder_from_table(layers, "autoencoder_v1")


def test_rejects_centroids_with_missing_feature(spark, small_dir):
    scalers = spark.read.parquet(f"{small_dir}/model_scalers.parquet")
    centroids = spark.read.parquet(f"{small_dir}/model_centroids.parquet")
    incomplete_centroids = centroids.filter("feature <> 'avg_price'")
    with pytest.raises(ModelError, match="does not match its scaler"):
        cluster_model_from_tables(scalers, incomplete_centroids, "item_behavior")
