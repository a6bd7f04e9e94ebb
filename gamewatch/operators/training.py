"""Distributed autoencoder training on the full dataset.

The standardised rows are partitioned evenly into shards of bounded size. In each pass, every task
processes one shard and Spark averages the results weighted by row count, so only one set of
parameters is collected to the driver.

A row's shard and sort order are determined by a stored hash, and each task is seeded with its
partition id, so failed tasks can be retried safely. When ``keys`` that identify a row are given,
the hash is computed from them, and the same rows produce the same model on any cluster.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.errors import EmptyHistoryError
from gamewatch.models import Autoencoder, Layer, Scaler
from gamewatch.operators import backprop
from gamewatch.operators.backprop import Adam, Architecture
from gamewatch.operators.reconstruction import (
    Calibration,
    calibrate,
    prepare_training_input,
)
from gamewatch.operators.scaling import standardize
from gamewatch.schema import FEATURES
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.scratch import cached, scratch_scope

log = logging.getLogger(__name__)

# Pickle the backprop module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(backprop)

HIDDEN_WIDTHS = (8, 4, 2, 4, 8)
EPOCHS = 20
BATCH_SIZE = 64

# Approximate maximum shard size, which determines the number of shards. An epoch takes one step
# per mini-batch of a shard, so smaller shards run faster but make less progress per epoch.
ROWS_PER_SHARD = 250_000

# After this many epochs, only the best initialisation continues training.
TRIAL_EPOCHS = 5

_GRADIENT_BLOCK_ROWS = 4096

# A dead unit's moments decay towards subnormal doubles, on which arithmetic is very slow.
_NEGLIGIBLE = 1e-100


class TrainingRun(NamedTuple):
    """A trained model with its scaler and threshold, its calibration, and the loss per epoch."""

    model: Autoencoder
    calibration: Calibration
    losses: dict[int, float]


@scratch_scope()
def fit_autoencoder(
    history: DataFrame,
    name: str,
    keys: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    starts: int = 4,
    seed: int = 42,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> TrainingRun:
    """Train a new autoencoder with ReLU hidden layers to reconstruct the standardised history.

    In each epoch, every task makes one pass of shuffled mini-batch Adam over its shard, and the
    parameters are averaged (McMahan et al., 2017). A network this narrow often converges to a poor
    local minimum, so ``starts`` initialisations are trained in parallel and the best is kept.
    """
    matrix, scaler = _prepare_training_matrix(history, features, keys)
    widths = (len(features), *hidden, len(features))
    shape = Architecture(widths, rectified=(True,) * len(hidden) + (False,))
    state = Adam.start(shape.initialize(starts, np.random.default_rng(seed)))

    losses = np.zeros((starts, epochs))
    with cached(_build_shards(matrix, scaler, rows_per_shard)) as shards:
        for epoch in range(epochs):
            losses[:, epoch], state = _run_epoch(
                shards, shape, state, batch_size, (seed, epoch)
            )
            log.info("%s, epoch %d: loss %.6f", name, epoch + 1, losses[:, epoch].min())
            if epoch + 1 == min(TRIAL_EPOCHS, epochs):
                best = [
                    np.nanargmin(
                        _compute_full_batch_gradient(shards, shape, state.networks)[0]
                    )
                ]
                state, losses = state.restack(itemgetter(best)), losses[best]

    model = Autoencoder(name, _as_layers(shape, state.networks[0]), scaler)
    return _build_calibrated_run(
        model, matrix, dict(enumerate(losses[0].tolist(), start=1))
    )


@scratch_scope()
def fine_tune(
    history: DataFrame,
    model: Autoencoder,
    name: str,
    updates: int = EPOCHS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> TrainingRun:
    """Continue training ``model`` on ``history`` with full-batch Adam updates.

    There is no random shuffling or mini-batching, so the result does not depend on partitioning.
    The scaler and threshold are refitted. ``losses[n]`` is the loss after ``n`` updates.
    """
    matrix, scaler = _prepare_training_matrix(history, model.features)
    shape = Architecture(
        widths=(len(model.features), *(len(layer.bias) for layer in model.layers)),
        rectified=tuple(layer.activation == "relu" for layer in model.layers),
    )
    parameters = [np.ravel([*layer.weights, layer.bias]) for layer in model.layers]
    state = Adam.start(np.concatenate(parameters))

    losses = {}
    with cached(_build_shards(matrix, scaler, rows_per_shard)) as shards:
        for step in range(updates + 1):
            loss, gradient = _compute_full_batch_gradient(shards, shape, state.networks)
            losses[step] = loss.item()
            log.info("%s, after %d updates: loss %.6f", name, step, losses[step])
            if step < updates:
                state = state.update(gradient)
    tuned_model = Autoencoder(name, _as_layers(shape, state.networks), scaler)
    return _build_calibrated_run(tuned_model, matrix, losses)


def build_loss_table(spark: SparkSession, losses: dict[int, float]) -> DataFrame:
    """Return the losses of a ``TrainingRun`` as a DataFrame."""
    return create_local_df(spark, losses.items(), "epoch int, loss double").coalesce(1)


def _prepare_training_matrix(
    history: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> tuple[DataFrame, Scaler]:
    hashed = history.withColumn(
        "draw", F.xxhash64(*keys or [F.monotonically_increasing_id()])
    )
    matrix, scaler = prepare_training_input(hashed, features, keep=["draw"])
    if not scaler.training_rows:
        raise EmptyHistoryError(
            "there is no history to train on; check the source and run time"
        )
    return matrix, scaler


def _build_calibrated_run(
    model: Autoencoder, matrix: DataFrame, losses: dict[int, float]
) -> TrainingRun:
    calibration = calibrate(matrix, model)
    return TrainingRun(
        replace(model, threshold=calibration.threshold), calibration, losses
    )


def _build_shards(matrix: DataFrame, scaler: Scaler, rows_per_shard: int) -> DataFrame:
    num_shards = math.ceil(scaler.training_rows / rows_per_shard)
    shards = standardize(
        matrix.repartition(num_shards, "draw").sortWithinPartitions("draw"), scaler
    )
    return shards.select(*[f"z_{feature}" for feature in scaler.features])


def _run_epoch(
    shards: DataFrame,
    shape: Architecture,
    start: Adam,
    batch_size: int,
    seed: tuple[int, ...],
) -> tuple[np.ndarray, Adam]:
    def train_on_shard(rows: np.ndarray) -> list:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        shuffled = rng.permutation(rows).T.copy()
        state, loss_sum = start, 0.0
        for offset in range(0, len(rows), batch_size):
            batch = shuffled[:, offset : offset + batch_size]
            loss, gradient = shape.loss_and_gradient(state.networks, batch)
            state = state.update(gradient)
            loss_sum = loss_sum + loss * batch.shape[-1]
        return [loss_sum / len(rows), *state]

    loss, *state_arrays, steps = _mean_over_shards(shards, train_on_shard)
    mean_state = Adam(
        *(arr.reshape(start.networks.shape) for arr in state_arrays), steps.item()
    )
    return loss, mean_state.restack(
        lambda arr: np.where(abs(arr) < _NEGLIGIBLE, 0.0, arr)
    )


def _compute_full_batch_gradient(
    shards: DataFrame, shape: Architecture, networks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compute_shard_gradient(rows: np.ndarray) -> list:
        blocks = np.array_split(rows, math.ceil(len(rows) / _GRADIENT_BLOCK_ROWS))
        results = [shape.loss_and_gradient(networks, block.T) for block in blocks]
        block_sizes = [len(block) for block in blocks]
        return [
            np.average(values, axis=0, weights=block_sizes) for values in zip(*results)
        ]

    loss, gradient = _mean_over_shards(shards, compute_shard_gradient)
    return loss, gradient.reshape(networks.shape)


def _mean_over_shards(
    shards: DataFrame, work: Callable[[np.ndarray], list]
) -> list[np.ndarray]:
    """Run ``work`` on each shard and average its flattened output arrays, weighted by row count."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = [np.column_stack(batch.columns) for batch in batches if batch.num_rows]
        if not blocks:
            return
        rows = np.concatenate(blocks)
        for array_id, values in enumerate(map(np.ravel, work(rows))):
            yield pa.record_batch(
                {
                    "part": np.full(len(values), array_id),
                    "place": np.arange(len(values)),
                    "value": values.astype(float),
                    "rows": np.full(len(values), len(rows)),
                }
            )

    means = (
        shards.mapInArrow(
            process_partition, "part bigint, place bigint, value double, rows bigint"
        )
        .groupBy("part", "place")
        .agg(F.sum(F.col("value") * F.col("rows")) / F.sum("rows"))
    )
    array_ids, _, values = np.array(sorted(map(tuple, means.collect()))).T
    return [values[array_ids == array_id] for array_id in np.unique(array_ids)]


def _as_layers(shape: Architecture, network: np.ndarray) -> tuple[Layer, ...]:
    return tuple(
        Layer(
            weights=tuple(map(tuple, weights.tolist())),
            bias=tuple(bias.ravel().tolist()),
            activation="relu" if uses_relu else "linear",
        )
        for (weights, bias), uses_relu in zip(shape.layers(network), shape.rectified)
    )
