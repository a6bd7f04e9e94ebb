"""Streaming detection jobs for events, messages and scoring requests.

Without an ``interval``, a job processes all available data and returns its output table. With a
trigger interval such as ``"10 seconds"``, it runs until stopped. In both cases, a later run with
the same ``output_dir`` resumes from the checkpoint.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gamewatch.models import ClusterModel
from gamewatch.operators.anomalies import CONTAMINATION, calibrate_cutoff, flag_new_rows
from gamewatch.operators.cluster_profiles import centroid_shifts
from gamewatch.operators.messages import LATENESS_SECONDS
from gamewatch.operators.rates import BAN_THRESHOLD, RATE_COLUMN
from gamewatch.plans.inputs import BEHAVIOR_MODEL, EVENT_LOG, NETWORK, GameData, Source
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import PLAYER_MINUTE, RATE_KEY
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.manifest import DeliveryId
from gamewatch.sources.tables import BATCH_BYTES
from gamewatch.stores.enforcement import BlockStore
from gamewatch.stores.feed import FeedSeriesStore, LiveDetectionStore, ResponseStore
from gamewatch.stores.incremental import BanListStore, ClusterScoreStore, LivePeakStore
from gamewatch.streaming.centroids import HALF_LIFE, AdaptiveClusters
from gamewatch.streaming.sinks import (
    await_termination,
    read_parquet_sink,
    start_parquet_sink,
    start_foreach_batch,
)
from gamewatch.streaming.windows import (
    stream_item_stats,
    stream_verdicts,
    stream_violations,
)


def stream_item_features(
    spark: SparkSession,
    source: Source,
    *,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each item's feature vector to a feature table when its minute window closes."""
    features_df = stream_item_stats(
        GameData(spark, source).event_stream(), lateness_seconds
    )
    return _StreamOutput(spark, output_dir, "live_features", interval).append(
        features_df
    )


def stream_player_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each player-minute with a saved autoencoder when its window closes."""
    data = GameData(spark, source)
    scored_df = stream_verdicts(
        data.event_stream(), data.network(model), lateness_seconds
    )
    verdicts_df = scored_df.select(
        *PLAYER_MINUTE, "apm", "volume", "anomaly_score", "verdict"
    )
    return _StreamOutput(spark, output_dir, "live_verdicts", interval).append(
        verdicts_df
    )


def stream_rate_alerts(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = BAN_THRESHOLD,
    lateness_seconds: int | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert as soon as an action rate exceeds the threshold, and keep its count updated.

    By default, all late events are counted. Setting ``lateness_seconds`` drops events behind the
    watermark, but keeps the counts in streaming state so each micro-batch reads only its own events.
    """
    if lateness_seconds is None:
        output = _StreamOutput(spark, output_dir, "live_alerts", interval)
        alert_store = BanListStore(spark, output.path, threshold)
        output.deliver(_read_timestamped_events(spark, source), alert_store.apply)
    else:
        output = _StreamOutput(spark, output_dir, "live_recent_alerts", interval)
        # Read the backlog in one micro-batch, or its later files would fall behind the watermark.
        events_df = GameData(spark, source).event_stream()
        violations_df = stream_violations(events_df, threshold, lateness_seconds)
        alert_store = DeliveryTable(
            spark, output.path, violations_df.schema.toNullable(), key=RATE_KEY
        )
        output.deliver(violations_df, alert_store.commit, "update")
    return alert_store.read().select(*RATE_KEY, RATE_COLUMN)


def stream_ban_enforcement(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = BAN_THRESHOLD,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Block players as soon as they exceed the rate limit and quarantine their later events."""
    output = _StreamOutput(spark, output_dir, "live_blocks", interval)
    store = BlockStore(spark, output.path, threshold)
    output.deliver(_read_timestamped_events(spark, source), store.apply)
    return store.read()


def live_feed_detection(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    threshold: int = BAN_THRESHOLD,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end streaming pipeline that produces features, bans and verdicts.

    Backfills once from the event log, then consumes the message feed. Returns each player's counts
    and the verdict for their peak minute.
    """
    data = GameData(spark, source)
    output = _StreamOutput(spark, output_dir, "live_detection", interval)
    store = LiveDetectionStore(spark, output.path, data.network(model), threshold)
    store.load(EVENT_LOG, data.delivery(EVENT_LOG))
    output.deliver(data.message_stream(), store.apply)
    return (
        store.players.read()
        .drop("merge_status")
        .withColumnRenamed("transaction_count", "apm")
    )


def stream_cluster_scoring(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each item-minute's cluster assignment, rescoring it as new events arrive."""
    output = _StreamOutput(spark, output_dir, "live_cluster_scores", interval)
    store = ClusterScoreStore(
        spark, output.path, GameData(spark, source).cluster_model(model)
    )
    output.deliver(_read_timestamped_events(spark, source), store.apply)
    return store.read().drop("merge_status")


def stream_distance_alerts(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    contamination: float = CONTAMINATION,
    as_of: datetime | None = None,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each closed item-minute window that is unusually far from its centroid.

    A model without a cutoff is first calibrated on history and saved as ``calibrated_behavior``.
    Later runs with the same ``output_dir`` reuse that calibration, even if the event log has grown.
    """
    data = GameData(spark, source)
    workspace = Workspace(spark, output_dir)
    cluster_model = data.cluster_model(model)
    if cluster_model.cutoff is None:
        cluster_model = (
            workspace.saved_model("calibrated_behavior", ClusterModel) or cluster_model
        )
    if cluster_model.cutoff is None:
        history_df = data.item_history(as_of)
        calibrated_model = calibrate_cutoff(history_df, cluster_model, contamination)
        cluster_model = workspace.save_model(calibrated_model, "calibrated_behavior")
    flagged_df = flag_new_rows(
        stream_item_stats(data.event_stream(), lateness_seconds), cluster_model
    )
    alerts_df = flagged_df.filter("is_anomaly").drop("distance", "is_anomaly")
    return _StreamOutput(
        spark, workspace.root, "live_distance_alerts", interval
    ).append(alerts_df)


def stream_player_peaks(
    spark: SparkSession,
    source: Source,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each player's peak minute so that lookups avoid scanning the event log."""
    output = _StreamOutput(spark, output_dir, "live_player_peaks", interval)
    store = LivePeakStore(spark, output.path)
    output.deliver(_read_timestamped_events(spark, source), store.apply)
    return store.read().drop("unique_players", "merge_status")


def stream_request_scoring(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a stream of requests, deduplicating retries so that each request gets one response.

    If ``model`` is a serving address, each micro-batch uses the currently deployed version.
    """
    data = GameData(spark, source)
    output = _StreamOutput(spark, output_dir, "live_responses", interval)
    store = ResponseStore(spark, output.path, data.current_network(model))
    output.deliver(data.request_stream(), store.apply)
    return store.responses.read().select(
        "request_id", "requested_at", "anomaly_score", "verdict"
    )


def stream_feed_minute_totals(
    spark: SparkSession,
    source: Source,
    *,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the feed into game-wide per-minute totals, counting late messages separately."""
    output = _StreamOutput(spark, output_dir, "live_minute_totals", interval)
    store = FeedSeriesStore(spark, output.path, lateness_seconds)
    output.deliver(GameData(spark, source).message_stream(), store.apply)
    return store.series.read().drop("merge_status")


def stream_centroid_updates(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    half_life_days: float = HALF_LIFE.days,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update a saved behaviour model's centroids as minute windows close.

    Returns each current centroid, its count of assigned item-minutes and how far it has shifted.
    """
    data = GameData(spark, source)
    initial_model = data.cluster_model(model)
    output = _StreamOutput(spark, output_dir, "live_clusters", interval)
    clusters = AdaptiveClusters(
        spark, output.path, initial_model, timedelta(days=half_life_days)
    )
    output.deliver(
        stream_item_stats(data.event_stream(), lateness_seconds), clusters.apply
    )
    return centroid_shifts(spark, initial_model, clusters.current())


class _StreamOutput:
    """Holds a query's output and checkpoint paths and runs it with a Parquet or foreachBatch sink."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        interval: str | None,
    ) -> None:
        workspace = Workspace(spark, output_dir)
        self.path = workspace.path(name)
        self._checkpoint = workspace.checkpoint(name)
        self._interval = interval

    def append(self, stream_df: DataFrame) -> DataFrame:
        await_termination(
            start_parquet_sink(stream_df, self.path, self._checkpoint, self._interval)
        )
        return read_parquet_sink(stream_df.sparkSession, self.path, stream_df.schema)

    def deliver(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DeliveryId, DataFrame], object],
        mode: str = "append",
    ) -> None:
        await_termination(
            start_foreach_batch(
                stream_df, process_batch, self._checkpoint, self._interval, mode
            )
        )


def _read_timestamped_events(spark: SparkSession, source: Source) -> DataFrame:
    return (
        GameData(spark, source)
        .event_stream(BATCH_BYTES)
        .filter("event_timestamp IS NOT NULL")
    )
