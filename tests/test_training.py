"""Tests for autoencoder training: numerical correctness, distributed execution and jobs."""

import subprocess
import sys
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gamewatch.models import SERVING_SCALER, Autoencoder, Layer, Scaler
from gamewatch.operators import training
from gamewatch.operators.backprop import Adam, Architecture
from gamewatch.plans import deployment, network_scoring, network_training
from gamewatch.plans.inputs import NETWORK, GameData
from gamewatch.plans.shared_sql import IS_HISTORY, item_minutes, peaks, player_minutes
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import FEATURES
from gamewatch.sources.model_store import load_model
from tests.helpers import (
    RUN_TIME,
    assert_same_rows,
    to_matrix,
    compute_numpy_errors,
    read_report,
    records,
    run_sql,
    to_tuples,
    make_vectors_df,
)

ARCHITECTURE = Architecture((4, 8, 4, 2, 4, 8, 4), rectified=(True,) * 5 + (False,))

# Vectors from ``make_planar_vectors`` all have distinct prices, so price is a unique row key.
PLANE_KEYS = ["avg_price"]


def make_run_options(output_dir) -> dict:
    return {"as_of": RUN_TIME, "output_dir": str(output_dir)}


def load_history_features(data_dir: str) -> np.ndarray:
    rows = run_sql(data_dir, f"FROM {item_minutes()} WHERE {IS_HISTORY}")
    return np.nan_to_num(to_matrix(rows, FEATURES))


def fit_scaler(features: np.ndarray) -> Scaler:
    stds = features.std(axis=0)
    return Scaler(
        FEATURES, tuple(features.mean(axis=0)), tuple(np.where(stds == 0, 1, stds))
    )


def with_parameters(model: Autoencoder, parameters: np.ndarray) -> Autoencoder:
    layer_pairs = zip(ARCHITECTURE.layers(parameters), model.layers)
    layers = [
        Layer(w.tolist(), tuple(bias[0]), layer.activation)
        for (w, bias), layer in layer_pairs
    ]
    return replace(model, layers=layers)


def numeric_gradient(loss_fn, parameters: np.ndarray, step: float = 1e-6) -> np.ndarray:
    perturbations = np.eye(len(parameters)) * step
    return np.array(
        [
            loss_fn(parameters + delta) - loss_fn(parameters - delta)
            for delta in perturbations
        ]
    ) / (2 * step)


def make_planar_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors with two degrees of freedom, which a two-unit bottleneck can encode."""
    latent = np.random.default_rng(seed).uniform(0, 1, (count, 2))
    return latent @ [[30, 5e4, 1, 0], [0, 2e4, 3, 1e5]]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ARCHITECTURE.initialize(1, rng)[0]
    batch = rng.standard_normal((4, 50))
    expected = numeric_gradient(
        lambda p: ARCHITECTURE.loss_and_gradient(p, batch)[0], network
    )
    assert ARCHITECTURE.parameter_count == 174
    assert ARCHITECTURE.loss_and_gradient(network, batch)[1] == pytest.approx(
        expected, abs=1e-7
    )


def test_stacked_networks_are_independent():
    rng = np.random.default_rng(1)
    networks = ARCHITECTURE.initialize(6, rng).reshape(2, 3, -1)
    batches = rng.standard_normal((2, 1, 4, 64))
    losses, gradients = ARCHITECTURE.loss_and_gradient(networks, batches)
    loss, gradient = ARCHITECTURE.loss_and_gradient(networks[1, 2], batches[1, 0])
    assert losses[1, 2] == pytest.approx(loss) and gradients[1, 2] == pytest.approx(
        gradient
    )


def test_first_adam_step_equals_learning_rate_regardless_of_gradient_magnitude():
    optimizer = Adam.start(np.zeros(3)).update(np.array([50.0, -0.02, 0.0]))
    assert optimizer.networks == pytest.approx([-0.001, 0.001, 0], rel=1e-4)


@pytest.mark.parametrize("rows_per_shard", [16_000, training.ROWS_PER_SHARD])
def test_autoencoder_fits_normal_data_and_flags_anomalies(spark, rows_per_shard):
    vectors_df = make_vectors_df(spark, make_planar_vectors(30_001, 1).tolist())
    run = training.fit_autoencoder(
        vectors_df, "plane", PLANE_KEYS, rows_per_shard=rows_per_shard
    )

    holdout_errors = compute_numpy_errors(run.model, make_planar_vectors(5000, 2))
    assert (
        list(run.losses) == list(range(1, 21)) and run.losses[20] < run.losses[1] / 10
    )
    assert holdout_errors.mean() < 0.05
    assert (holdout_errors > run.model.threshold).mean() == pytest.approx(
        0.01, abs=0.006
    )
    high_rate_low_volume = np.array([[29.0, 1e3, 2, 5e4]])
    assert (
        compute_numpy_errors(run.model, high_rate_low_volume) > 3 * run.model.threshold
    )


def run_short_training(spark, partitions: int = 2, seed: int = 1) -> dict[int, float]:
    """Train for two epochs on two shards and return the loss per epoch."""
    vectors_df = make_vectors_df(
        spark, make_planar_vectors(25_000, 1).tolist()
    ).repartition(partitions)
    options = {"epochs": 2, "seed": seed, "rows_per_shard": 12_500}
    return training.fit_autoencoder(vectors_df, "plane", PLANE_KEYS, **options).losses


def test_training_depends_on_seed_but_not_partitioning_or_shard_caching(
    spark, monkeypatch
):
    baseline_losses = pytest.approx(run_short_training(spark), rel=1e-9)
    assert run_short_training(spark, seed=2) != baseline_losses
    assert run_short_training(spark, partitions=7) == baseline_losses
    monkeypatch.setattr(training, "cached", nullcontext)
    assert run_short_training(spark) == baseline_losses


def test_duplicate_vectors_are_distributed_evenly_across_shards(spark):
    duplicates_df = make_vectors_df(spark, [(1, 1, 1, 1)] * 40_000)
    shards = training._build_shards(
        *training._prepare_training_matrix(duplicates_df, FEATURES),
        rows_per_shard=10_000,
    )
    sizes = [
        size for _, size in shards.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sizes == pytest.approx([10_000] * 4, rel=0.05)


@pytest.mark.parametrize("rows_per_shard", [70, 1000])
def test_epoch_trains_on_each_row_exactly_once(spark, rows_per_shard):
    class RowCounter:
        """Stub architecture for 201 networks, where loss i is row i's fraction of the batch."""

        def loss_and_gradient(self, networks, batch):
            return (
                np.bincount(batch[0].astype(int), minlength=201) / batch.shape[1],
                0 * networks,
            )

    rows_df = spark.range(201).selectExpr("double(id) AS x", "xxhash64(id) AS draw")
    identity_scaler = Scaler(("x",), (0.0,), (1.0,), training_rows=201)
    shards = training._build_shards(rows_df, identity_scaler, rows_per_shard)
    row_fractions, _ = training._run_epoch(
        shards, RowCounter(), Adam.start(np.zeros((201, 1))), 16, (1,)
    )
    assert row_fractions * 201 == pytest.approx([1] * 201)


def test_training_tasks_deserialize_without_gamewatch_package(
    spark, monkeypatch, tmp_path
):
    original_mean_over_shards = training._mean_over_shards
    serialized_tasks = []

    def capture_task(shards, task_fn):
        serialized_tasks.append(cloudpickle.dumps(task_fn))
        return original_mean_over_shards(shards, task_fn)

    monkeypatch.setattr(training, "_mean_over_shards", capture_task)
    training.fit_autoencoder(
        make_vectors_df(spark, make_planar_vectors(9, 1).tolist()), "plane", epochs=1
    )
    unpickle_script = "import pickle, sys; sys.modules['gamewatch'] = None; pickle.load(sys.stdin.buffer)"
    for task in serialized_tasks:
        subprocess.run(
            [sys.executable, "-c", unpickle_script],
            input=task,
            cwd=tmp_path,
            check=True,
        )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_returned_weights_reproduce_reported_errors(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    rows = records(
        network_training.autoencoder_training(
            spark, data_dir, **make_run_options(tmp_path)
        )
    )
    exported_model = load_model(
        spark, str(tmp_path / "models" / "item_autoencoder"), Autoencoder
    )

    assert (
        len({(row["layer"], row["input_index"], row["output_index"]) for row in rows})
        == 174
    )
    for row in rows:
        layer = exported_model.layers[row["layer"] - 1]
        input_weights = [*layer.weights, layer.bias][row["input_index"]]
        assert row["weight"] == input_weights[row["output_index"]]

    features = load_history_features(data_dir)
    errors = compute_numpy_errors(
        replace(exported_model, scaler=fit_scaler(features)), features
    )
    [reported_metrics] = {
        (row["training_rows"], row["training_mse"], row["threshold"]) for row in rows
    }
    assert reported_metrics == pytest.approx(
        (len(features), errors.mean(), np.quantile(errors, 0.99))
    )
    assert compute_numpy_errors(exported_model, features) == pytest.approx(errors)
    assert errors.mean() <= 0.95
    assert len(read_report(tmp_path, "item_autoencoder_losses")) == 20


def test_fine_tuning_matches_full_batch_adam(spark, monkeypatch, odd_dir, tmp_path):
    fine_tune_small_shards = partial(training.fine_tune, rows_per_shard=100)
    monkeypatch.setattr(network_training, "fine_tune", fine_tune_small_shards)
    features = load_history_features(odd_dir)
    initial_model = replace(
        GameData(spark, odd_dir).network(NETWORK), scaler=fit_scaler(features)
    )

    def compute_loss(parameters: np.ndarray) -> float:
        return compute_numpy_errors(
            with_parameters(initial_model, parameters), features
        ).mean()

    parameters = np.concatenate(
        [np.ravel([*layer.weights, layer.bias]) for layer in initial_model.layers]
    )
    expected_losses = [compute_loss(parameters)]
    first_moment = 0
    second_moment = 0
    for step in range(1, 21):
        gradient = numeric_gradient(compute_loss, parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        gradient_rms = np.sqrt(second_moment / (1 - 0.999**step))
        parameters = parameters - 0.001 * first_moment / (1 - 0.9**step) / (
            gradient_rms + 1e-7
        )
        expected_losses.append(compute_loss(parameters))

    result = network_training.autoencoder_fine_tuning(
        spark, odd_dir, **make_run_options(tmp_path)
    )
    assert dict(to_tuples(result)) == pytest.approx(
        dict(enumerate(expected_losses)), rel=1e-6
    )
    published_model = Workspace(spark, str(tmp_path)).registry.load(
        "autoencoder_v1_tuned@1"
    )
    assert compute_numpy_errors(published_model, features).mean() == pytest.approx(
        expected_losses[-1], rel=1e-6
    )


def test_fine_tuning_without_history_returns_empty_result(spark, empty_dir):
    assert network_training.autoencoder_fine_tuning(spark, empty_dir).isEmpty()


def test_calibration_is_stored_with_the_model(spark, odd_dir, tmp_path):
    options = make_run_options(tmp_path)
    [calibration] = records(network_training.error_threshold(spark, odd_dir, **options))
    network_training.feature_scaler(spark, odd_dir, **options)

    model = load_model(spark, str(tmp_path / "models" / NETWORK), Autoencoder)
    scaler = load_model(spark, str(tmp_path / "models" / "feature_scaler"), Scaler)
    assert model.threshold == calibration["threshold"]
    assert model.features == scaler.features == FEATURES
    assert model.scaler.stds == pytest.approx(scaler.stds)


def test_player_autoencoder_scores_with_its_own_scaler_and_threshold(
    spark, odd_dir, tmp_path
):
    result = network_training.player_autoencoder_anomalies(
        spark, odd_dir, **make_run_options(tmp_path)
    )
    model = load_model(
        spark, str(tmp_path / "models" / "player_autoencoder"), Autoencoder
    )

    minutes_sql = (
        f"SELECT *, {IS_HISTORY} AS past FROM {player_minutes()} WHERE past IS NOT NULL"
    )
    minutes = records(run_sql(odd_dir, minutes_sql))
    features = np.nan_to_num(to_matrix(minutes, FEATURES))
    history_mask = [row["past"] for row in minutes]
    errors = compute_numpy_errors(
        replace(model, scaler=fit_scaler(features[history_mask])), features
    )
    threshold = np.quantile(errors[history_mask], 0.99)
    keys = [(row["player_id"], row["minute_window"], row["past"]) for row in minutes]
    expected = [(*key, mse, threshold) for key, mse in zip(keys, errors)]
    assert_same_rows(result.drop("verdict"), expected)
    assert result.filter("(verdict = 'ANOMALY') <> (mse > threshold)").isEmpty()
    # One of the four features is constant, so an all-zero reconstruction has an MSE of 3/4.
    assert errors[history_mask].mean() <= 0.95 * 0.75


def test_end_to_end_pipeline_matches_stages_run_separately(spark, odd_dir, tmp_path):
    pipeline_dir = str(tmp_path / "whole")
    stage_options = {"output_dir": str(tmp_path / "staged")}
    pipeline_df = deployment.train_deploy_investigate(
        spark, odd_dir, epochs=3, **make_run_options(pipeline_dir)
    )

    served_model = Workspace(spark, pipeline_dir).registry.served_model(
        deployment.SERVING_NAME
    )
    peak_rows = records(run_sql(odd_dir, f"FROM {peaks()}"))
    errors = compute_numpy_errors(
        replace(served_model, scaler=SERVING_SCALER), to_matrix(peak_rows, FEATURES)
    )
    expected = [
        (row["player_id"], row["minute_window"], mse)
        for row, mse in zip(peak_rows, errors)
    ]
    assert_same_rows(pipeline_df.select("player_id", "minute_window", "mse"), expected)

    network_training.autoencoder_training(
        spark, odd_dir, as_of=RUN_TIME, epochs=3, **stage_options
    )
    model_path = str(tmp_path / "staged" / "models" / "item_autoencoder")
    deployment_df = deployment.deploy_model(
        spark, odd_dir, model=model_path, serving_preset=True, **stage_options
    )
    verdicts_df = network_scoring.all_player_verdicts(
        spark, odd_dir, model=deployment_df.first().address
    )
    common_columns = ["player_id", "minute_window", "apm", "volume", "verdict"]
    assert_same_rows(
        verdicts_df.select(*common_columns), pipeline_df.select(*common_columns)
    )
