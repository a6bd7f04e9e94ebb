"""Low-cost approximate queries with bounded error, for routine monitoring of very large logs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gamewatch.operators import sketches
from gamewatch.operators.anomalies import CONTAMINATION, detect_anomalies
from gamewatch.operators.reconstruction import (
    prepare_training_input,
    add_reconstruction_error,
)
from gamewatch.plans.inputs import BEHAVIOR_MODEL, NETWORK, GameData, Source
from gamewatch.schema import CATEGORY_COLUMNS, ITEM_MINUTE


def approx_unique_players(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct players per item, by day and overall (rows with a null day)."""
    return sketches.estimate_distinct_players_per_item(GameData(spark, source).events())


def approx_quantity_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of event quantity for each item."""
    return sketches.estimate_item_quantity_quartiles(GameData(spark, source).events())


def approx_frequent_values(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find frequent players, items and event types (heavy hitters) in the event log."""
    return sketches.find_frequent_values(
        GameData(spark, source).events(), CATEGORY_COLUMNS, share
    )


def approx_error_thresholds(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    as_of: datetime | None = None,
    percents: tuple[int, ...] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate reconstruction error percentiles on item history as candidate thresholds."""
    data = GameData(spark, source)
    network = data.network(model)
    features_df, scaler = prepare_training_input(
        data.item_history(as_of), network.features
    )
    errors_df = add_reconstruction_error(features_df, replace(network, scaler=scaler))
    percentiles_df = sketches.estimate_percentiles(errors_df, "mse", percents)
    return percentiles_df.withColumnsRenamed(
        {"row_count": "history_rows", "estimate": "threshold"}
    )


def approx_distance_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Return the item-minutes farthest from their centroid, using an approximate cutoff."""
    data = GameData(spark, source)
    features_df = data.item_minutes()
    scored_df = detect_anomalies(
        features_df, data.cluster_model(model), contamination, exact=False
    )
    anomalies_df = scored_df.filter("is_anomaly")
    return anomalies_df.select(
        *ITEM_MINUTE, "centroid_id", "normalized_distance", "cutoff"
    )
