"""Feature store jobs that compute, publish, persist and update behaviour features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.operators.explore import player_item_volumes
from gamewatch.operators.features import (
    game_minute_stats,
    item_stats_by_grain,
    peak_minutes,
    player_minute_stats,
)
from gamewatch.operators.rates import BAN_THRESHOLD
from gamewatch.plans.inputs import EVENT_LOG, LATE_DELIVERY, GameData, Source
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import FEATURES, ITEM_MINUTE
from gamewatch.sources.catalog import register_view
from gamewatch.sources.json_records import read_json_records, write_json_records
from gamewatch.sources.sql_objects import create_feature_view
from gamewatch.stores.backfill import DAYS_PER_STEP, DailyFeatureTable
from gamewatch.stores.incremental import (
    FeatureStore,
    PlayerPeakStore,
    PurgedFeatureStore,
)

FEATURE_VIEW = "item_minute_features"


def item_minute_feature_store(
    spark: SparkSession, source: Source, *, view: str = FEATURE_VIEW
) -> DataFrame:
    """Register a view of features per item, location and minute, the input to both models.

    An unqualified name creates a temporary view. A ``schema.view`` name persists in the catalog.
    """
    data = GameData(spark, source)
    if "." in view:
        return create_feature_view(spark, view, data.location(EVENT_LOG))
    return register_view(data.item_minutes(), view)


def item_features_by_grain(
    spark: SparkSession, source: Source, *, grains: tuple[str, ...] = ("hour", "day")
) -> DataFrame:
    """Compute item features at coarser grains to expose exploits too slow to detect per minute."""
    return item_stats_by_grain(GameData(spark, source).events(), grains)


def minute_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute game-wide volume, active players and mean price per minute, ordered by time."""
    return game_minute_stats(GameData(spark, source).events()).orderBy("minute_window")


def player_minute_features(
    spark: SparkSession, source: Source, *, player_id: str | None = None
) -> DataFrame:
    """Compute features per player and active minute, optionally filtered to one player."""
    return player_minute_stats(GameData(spark, source).events(), player_id)


def player_peak_minutes(
    spark: SparkSession, source: Source, *, player_id: str | None = None
) -> DataFrame:
    """Return features for each player's all-time peak minute, optionally filtered to one player."""
    return peak_minutes(player_minute_features(spark, source, player_id=player_id))


def player_item_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum quantity per player and item over the full event log."""
    return player_item_volumes(GameData(spark, source).events())


def feature_json_export(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Export item features as JSON Lines and return the records read back from the export."""
    features_df = GameData(spark, source).item_minutes()
    path = Workspace(spark, output_dir).path("exports", FEATURE_VIEW)
    write_json_records(features_df, path)
    return read_json_records(spark, path, features_df.schema)


def feature_store_backfill(
    spark: SparkSession,
    source: Source,
    *,
    rebuild: tuple[date, ...] = (),
    days_per_step: int = DAYS_PER_STEP,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill item features for days not marked complete, and summarise each stored day.

    Each day is reconciled against the event log before it is marked complete.
    """
    table = DailyFeatureTable(
        spark, Workspace(spark, output_dir).path("daily_features")
    )
    table.backfill(GameData(spark, source).events(), rebuild, days_per_step)
    grouped_by_day = table.read().groupBy("feature_day")
    return grouped_by_day.agg(
        F.count("*").alias("feature_rows"),
        F.sum("transaction_count").alias("event_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.max("unique_players").alias("max_unique_players"),
        F.count_if(F.isnull("avg_price")).alias("unpriced_rows"),
    )


def feature_store_late_merge(
    spark: SparkSession,
    source: Source,
    *,
    deliveries: tuple[str, ...] = (EVENT_LOG, LATE_DELIVERY),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge event batches into the item feature store, keeping distinct counts exact.

    Returns the full table with each row's merge status for the last batch.
    """
    data = GameData(spark, source)
    store = FeatureStore(spark, Workspace(spark, output_dir).path("merged_features"))
    for batch_name in deliveries:
        store.apply(batch_name, data.delivery(batch_name))
    return store.read()


def feature_store_ban_purge(
    spark: SparkSession,
    source: Source,
    *,
    deliveries: tuple[str, ...] = (EVENT_LOG,),
    threshold: int = BAN_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge banned players' events from the item feature store so models train on normal play.

    Returns all item-minutes, including deleted ones, with their removed event count and status.
    """
    data = GameData(spark, source)
    store = PurgedFeatureStore(
        spark, Workspace(spark, output_dir).path("purged_features")
    )
    for batch_name in deliveries:
        store.apply(batch_name, data.delivery(batch_name))
        store.purge_offenders(f"rates above {threshold} after {batch_name}", threshold)
    purge_status = F.when(F.isnull("transaction_count"), "deleted").otherwise(
        F.when(F.isnull("removed_events"), "unchanged").otherwise("updated")
    )
    combined_df = store.read().unionByName(
        store.removed_events(), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*ITEM_MINUTE)
        .agg(*[F.max(name).alias(name) for name in (*FEATURES, "removed_events")])
        .withColumn("purge_status", purge_status)
        .fillna(0, ["transaction_count", "unique_players", "removed_events"])
    )


def player_peak_late_upsert(
    spark: SparkSession,
    source: Source,
    *,
    deliveries: tuple[str, ...] = (EVENT_LOG, LATE_DELIVERY),
    output_dir: str | None = None,
) -> DataFrame:
    """Apply event batches and upsert each player's peak minute.

    Returns the full table with each row's merge status for the last batch.
    """
    data = GameData(spark, source)
    store = PlayerPeakStore(spark, Workspace(spark, output_dir).path("player_peaks"))
    for batch_name in deliveries:
        store.apply(batch_name, data.delivery(batch_name))
    return store.read().drop("unique_players")
