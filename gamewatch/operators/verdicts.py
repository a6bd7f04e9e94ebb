"""Classification of behaviour vectors with an autoencoder, and explanations of the anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.functions.numeric import round_half_even
from gamewatch.functions.structs import largest_with_share
from gamewatch.models import Autoencoder
from gamewatch.operators.features import peak_minutes, player_minute_stats
from gamewatch.operators.reconstruction import (
    mean_squared_error,
    reconstruct,
    add_reconstruction_error,
    squared_error,
)
from gamewatch.schema import PLAYER_MINUTE

ANOMALY, NORMAL = "ANOMALY", "NORMAL"

# Columns of the nested record returned to callers for each vector.
VERDICT_COLUMNS = (
    "player_metrics",
    "baseline_metrics",
    "anomaly_score",
    "threshold",
    "verdict",
)


def classify_error(mse_column: str, threshold: float) -> Column:
    """Return ``ANOMALY`` for an error strictly above ``threshold``, otherwise ``NORMAL``."""
    return F.when(F.col(mse_column) > threshold, ANOMALY).otherwise(NORMAL)


def add_verdicts(vectors: DataFrame, model: Autoencoder) -> DataFrame:
    """Classify each vector using the model's scaler and threshold.

    Adds ``VERDICT_COLUMNS``, plus flat columns for tables: ``mse``, ``apm``, ``volume`` and
    ``apm_ratio`` (the rate divided by the baseline). The verdict uses the unrounded score, so a
    rounded score equal to the threshold can have either verdict.
    """

    def build_metrics_struct(apm: Column, volume: Column) -> Column:
        return F.struct(
            apm.cast("double").alias("apm"), volume.cast("double").alias("volume")
        )

    apm = F.col("transaction_count")
    volume = F.col("total_quantity")
    baseline_apm = F.lit(model.scaler.mean_of("transaction_count"))
    baseline_volume = F.lit(model.scaler.mean_of("total_quantity"))
    return add_reconstruction_error(vectors, model).withColumns(
        {
            "apm": apm,
            "volume": volume,
            "apm_ratio": F.try_divide(apm, baseline_apm),
            "player_metrics": build_metrics_struct(apm, volume),
            "baseline_metrics": build_metrics_struct(baseline_apm, baseline_volume),
            "anomaly_score": round_half_even(F.col("mse"), 2),
            "threshold": F.lit(float(model.threshold)),
            "verdict": classify_error("mse", model.threshold),
        }
    )


def investigate_players(
    events: DataFrame, model: Autoencoder, player_id: str | None = None
) -> DataFrame:
    """Classify the busiest minute of ``player_id``, or of every player if it is None."""
    return add_verdicts(peak_minutes(player_minute_stats(events, player_id)), model)


def explain_anomalies(
    vectors: DataFrame, model: Autoencoder, keys: Sequence[str] = PLAYER_MINUTE
) -> DataFrame:
    """Return each anomaly's feature with the largest reconstruction error (the first on ties)."""
    feature_errors = [
        (
            squared_error(f),
            {"name": F.lit(f), "value": F.col(f).cast("double"), "mean": F.lit(m)},
        )
        for f, m in zip(model.features, model.scaler.means)
    ]
    return (
        reconstruct(vectors, model)
        .withColumn("mse", mean_squared_error(model.features))
        .filter(F.col("mse") > model.threshold)
        .withColumn("worst", largest_with_share(feature_errors))
        .select(*keys, "mse", "worst.*")
        .toDF(
            *keys,
            "mse",
            "driver_feature",
            "driver_value",
            "baseline_value",
            "driver_share"
        )
    )
