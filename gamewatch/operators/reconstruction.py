"""Autoencoder forward pass and reconstruction error as native column expressions.

Each layer is one projection with the weights as literals. Scoring therefore runs in generated JVM
code without a shuffle, a broadcast or a Python worker, in both batch and streaming queries.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.functions.sql_text import sql_double, sql_name
from gamewatch.functions.structs import explode_rows, pushdown_barrier
from gamewatch.models import Autoencoder, Layer, Scaler
from gamewatch.operators.quantiles import quantiles
from gamewatch.operators.scaling import build_feature_matrix, fit_scaler, standardize
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.scratch import materialize, scratch_scope

# Quantile of the training errors used as the calibrated threshold.
THRESHOLD_QUANTILE = 0.99


class Calibration(NamedTuple):
    """Error statistics on the training history. All but the count are None if it is empty."""

    history_rows: int
    mean_mse: float | None
    max_mse: float | None
    threshold: float | None


def reconstruct(df: DataFrame, model: Autoencoder) -> DataFrame:
    """Add the network's input ``z_<feature>`` and its output ``reconstructed_<feature>``.

    Null and NaN features are filled with 0 first, as in training.
    """
    standardized = standardize(df.fillna(0, list(model.features)), model.scaler)
    activations, unit_columns = standardized, [
        sql_name(f"z_{feature}") for feature in model.features
    ]
    for layer_number, layer in enumerate(model.layers, start=1):
        width = len(layer.bias)
        unit_exprs = {
            f"_unit_{layer_number}_{j}": _unit_sql(layer, j, unit_columns)
            for j in range(width)
        }
        activations = activations.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in unit_exprs.items()]
        )
        unit_columns = list(unit_exprs)
    output_columns = {
        f"reconstructed_{f}": F.col(unit)
        for f, unit in zip(model.features, unit_columns)
    }
    return activations.select(*standardized.columns, pushdown_barrier(output_columns))


def squared_error(feature: str) -> Column:
    """Return one feature's squared error. Requires the columns added by ``reconstruct``."""
    difference = F.col(f"z_{feature}") - F.col(f"reconstructed_{feature}")
    return difference * difference


def mean_squared_error(features: Sequence[str]) -> Column:
    """Return the MSE across ``features``. Requires the columns added by ``reconstruct``."""
    return reduce(add, map(squared_error, features)) / len(features)


def add_reconstruction_error(
    df: DataFrame, model: Autoencoder, column: str = "mse"
) -> DataFrame:
    """Fill missing features with 0 and add each row's mean squared reconstruction error."""
    error = mean_squared_error(model.features).alias(column)
    return reconstruct(df, model).select(*df.columns, error)


def compute_expected_values(
    df: DataFrame, model: Autoencoder, keys: Sequence[str]
) -> DataFrame:
    """Return the observed and expected values, raw and standardised, per row and feature."""
    per_feature = explode_rows(
        {
            "feature": F.lit(feature),
            "observed": F.col(feature).cast("double"),
            "z": F.col(f"z_{feature}"),
            "reconstructed_z": F.col(f"reconstructed_{feature}"),
            "expected": F.col(f"reconstructed_{feature}") * scale + mean,
        }
        for feature, mean, scale in zip(
            model.features, model.scaler.means, model.scaler.scales
        )
    )
    return reconstruct(df, model).select(*keys, per_feature)


def prepare_training_input(
    history: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> tuple[DataFrame, Scaler]:
    """Return the materialised zero-filled features and ``keep`` columns, and a fitted scaler."""
    matrix = materialize(
        build_feature_matrix(history, features).select(*features, *keep)
    )
    return matrix, fit_scaler(matrix, features)


@scratch_scope()
def calibrate(
    history: DataFrame, model: Autoencoder, level: float = THRESHOLD_QUANTILE
) -> Calibration:
    """Summarise the errors on ``history``, using their exact ``level`` quantile as threshold."""
    errors = materialize(add_reconstruction_error(history, model).select("mse"))
    summary = errors.agg(F.count("*"), F.avg("mse"), F.max("mse")).first()
    return Calibration(*summary, *quantiles(errors, "mse", [level]))


@scratch_scope()
def recalibrate(
    history: DataFrame, model: Autoencoder, level: float = THRESHOLD_QUANTILE
) -> tuple[Autoencoder, Calibration]:
    """Refit the model's scaler and threshold on ``history``, unless it is empty."""
    matrix, scaler = prepare_training_input(history, model.features)
    calibration = calibrate(matrix, replace(model, scaler=scaler), level)
    if calibration.history_rows:
        model = replace(model, scaler=scaler, threshold=calibration.threshold)
    return model, calibration


def build_weight_table(spark: SparkSession, model: Autoencoder) -> DataFrame:
    """Return one row per parameter. Layers are 1-based, units 0-based, and input -1 is the bias."""
    rows = [
        (layer_number, input_index, output_index, weight)
        for layer_number, layer in enumerate(model.layers, start=1)
        for input_index, weights in enumerate([layer.bias, *layer.weights], start=-1)
        for output_index, weight in enumerate(weights)
    ]
    return create_local_df(
        spark, rows, "layer int, input_index int, output_index int, weight double"
    )


def _unit_sql(layer: Layer, unit: int, inputs: Sequence[str]) -> str:
    products = (
        f"{name} * {sql_double(row[unit])}" for name, row in zip(inputs, layer.weights)
    )
    total = " + ".join([*products, sql_double(layer.bias[unit])])
    # Exactly equivalent to max(total, 0). Spark's subexpression elimination moves the repeated sum
    # into its own method, so the network does not become one method too large for JVM compilation.
    return f"(({total}) + abs({total})) * 0.5D" if layer.activation == "relu" else total
