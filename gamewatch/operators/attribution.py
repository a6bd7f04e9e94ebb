"""Attribute item-minute clusters and anomalies to the underlying players and events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.models import Autoencoder, Cluster, ClusterModel
from gamewatch.operators.anomalies import CONTAMINATION, detect_anomalies
from gamewatch.operators.clustering import (
    assign_clusters,
    cluster_members,
    measure_clusters,
)
from gamewatch.operators.features import (
    item_player_aggregates,
    market_features,
    merge_aggregates,
    peak_minutes,
    player_minutes_with_top_rate,
    aggregate_events,
    with_minute_window,
)
from gamewatch.operators.joins import join_lookup
from gamewatch.operators.rates import BAN_THRESHOLD
from gamewatch.operators.verdicts import ANOMALY, add_verdicts
from gamewatch.schema import ITEM_MINUTE, RATE_KEY
from gamewatch.sources.scratch import materialize


def highest_volume_cluster(
    assigned_df: DataFrame, model: ClusterModel
) -> Cluster | None:
    """Return the cluster with the largest centroid volume among those in ``assigned_df``."""
    measured_model = measure_clusters(assigned_df, model)
    return measured_model.volume_outlier(among=measured_model.occupied)


def cluster_events(
    events: DataFrame,
    members_df: DataFrame,
    on: Sequence[str] = ("minute_window",),
    grain: str = "minute",
) -> DataFrame:
    """Filter events to those matching ``members_df``. Events with a null timestamp never match."""
    windowed_df = with_minute_window(
        events.filter(F.isnotnull("event_timestamp")), grain
    )
    return join_lookup(windowed_df, members_df.select(*on), on, "left_semi").select(
        *events.columns
    )


def anomalous_players(
    events: DataFrame, model: ClusterModel, contamination: float = CONTAMINATION
) -> DataFrame:
    """Aggregate activity per non-null player over the item-minutes flagged by ``model``."""
    aggregates_df = materialize(item_player_aggregates(events))
    scored_df = detect_anomalies(
        market_features(aggregates_df, ITEM_MINUTE), model, contamination
    )
    return (
        _participant_tallies(
            aggregates_df, scored_df.filter("is_anomaly"), "normalized_distance"
        )
        .groupBy("player_id")
        .agg(
            F.count("*").alias("flagged_item_minutes"),
            F.count_if(F.col("unique_players") == 1).alias("solo_item_minutes"),
            F.sum("transaction_count").alias("flagged_events"),
            F.max("normalized_distance").alias("max_normalized_distance"),
        )
    )


def bot_like_players(events: DataFrame, model: ClusterModel) -> DataFrame:
    """Aggregate activity per non-null player in the bot-like cluster; empty if there is none."""
    return _bot_like_players(materialize(item_player_aggregates(events)), model)


def event_type_mix(events: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the distribution of event types within each cluster."""
    aggregates_df = materialize(
        aggregate_events(
            with_minute_window(events), [*ITEM_MINUTE, "player_id", "event_type"]
        )
    )
    features_df = market_features(
        merge_aggregates(aggregates_df, [*ITEM_MINUTE, "player_id"]), ITEM_MINUTE
    )
    assigned_df = assign_clusters(features_df, model).select(
        *ITEM_MINUTE, "centroid_id", F.col("transaction_count").alias("market_events")
    )
    by_type_df = merge_aggregates(aggregates_df, [*ITEM_MINUTE, "event_type"])
    distribution_df = materialize(
        join_lookup(
            by_type_df, materialize(assigned_df), ITEM_MINUTE, row_count="market_events"
        )
        .groupBy("centroid_id", "event_type")
        .agg(
            F.sum("transaction_count").alias("event_count"),
            F.sum("total_quantity").alias("total_quantity"),
        )
    )
    # Event type cardinality is unbounded, so join the per-cluster totals instead of using a window.
    totals_df = distribution_df.groupBy("centroid_id").agg(
        F.sum("event_count").alias("cluster_events")
    )
    share = (F.col("event_count") / F.col("cluster_events")).alias("cluster_share")
    return distribution_df.join(F.broadcast(totals_df), "centroid_id").select(
        *distribution_df.columns, share
    )


def player_risk_summary(
    events: DataFrame,
    cluster_model: ClusterModel,
    autoencoder: Autoencoder,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Return the rule, cluster and autoencoder flags per non-null player, scanning events once."""
    aggregates_df = materialize(item_player_aggregates(events))
    by_item_df = merge_aggregates(
        aggregates_df.filter(F.isnotnull("player_id")), RATE_KEY
    )
    players_df = peak_minutes(
        player_minutes_with_top_rate(by_item_df),
        F.sum("transaction_count").alias("event_count"),
        F.max("top_rate").alias("top_rate"),
    )
    bots_df = _bot_like_players(aggregates_df, cluster_model).select(
        "player_id", "item_minutes"
    )
    detections_df = add_verdicts(players_df, autoencoder).join(
        bots_df, "player_id", "left"
    )
    flags = {
        "rule_flag": F.col("top_rate") > threshold,
        "cluster_flag": F.isnotnull("item_minutes"),
        "network_flag": F.col("verdict") == ANOMALY,
    }
    flag_count = sum(flag.cast("int") for flag in flags.values()).alias("flag_count")
    return detections_df.withColumns(flags).select(
        "player_id", "event_count", *flags, flag_count
    )


def _bot_like_players(aggregates_df: DataFrame, model: ClusterModel) -> DataFrame:
    assigned_df = materialize(
        assign_clusters(market_features(aggregates_df, ITEM_MINUTE), model)
    )
    members_df = cluster_members(
        assigned_df, measure_clusters(assigned_df, model).bot_like_cluster()
    )
    return (
        _participant_tallies(aggregates_df, members_df)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("item_minutes"),
            F.sum("transaction_count").alias("event_count"),
            F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("total_quantity"),
        )
    )


def _participant_tallies(
    aggregates_df: DataFrame, item_minutes_df: DataFrame, *columns: str
) -> DataFrame:
    """Join non-null players' aggregates to item-minutes, adding ``unique_players`` and ``columns``."""
    markets_df = item_minutes_df.select(*ITEM_MINUTE, "unique_players", *columns)
    known_players_df = aggregates_df.filter(F.isnotnull("player_id"))
    return join_lookup(known_players_df, markets_df, ITEM_MINUTE)
