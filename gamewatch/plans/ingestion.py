"""Jobs that ingest events from the broker feed and file batches, and profile the data."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gamewatch.functions.time import in_time_range
from gamewatch.operators.explore import profile_columns
from gamewatch.operators.messages import (
    LATENESS_SECONDS,
    compute_daily_publish_delays,
    get_rejected_messages,
)
from gamewatch.plans.inputs import (
    EVENT_LOG,
    LATE_DELIVERY,
    MESSAGE_FEED,
    GameData,
    Source,
)
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import EVENT_COLUMNS
from gamewatch.sources.catalog import list_columns
from gamewatch.stores.event_log import EventLog
from gamewatch.stores.feed import MessageStore
from gamewatch.streaming.ingest import ingest_events


def ingest_event_messages(
    spark: SparkSession,
    source: Source,
    *,
    interval: str | None = None,
    checkpoint_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the broker's JSON feed into a typed event table, deduplicating messages.

    Invalid messages are quarantined with their payload and rejection reason. Returns the event
    table.
    """
    workspace = Workspace(spark, output_dir)
    feed = GameData(spark, source).location(MESSAGE_FEED)
    sink = workspace.path("ingested")
    checkpoint_path = checkpoint_dir or workspace.checkpoint("ingested")
    ingest_events(spark, feed, sink, checkpoint_path, interval).awaitTermination()
    return MessageStore(spark, sink).events.read().select("message_id", *EVENT_COLUMNS)


def message_quarantine(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write invalid messages to a quarantine table so their producers can be fixed."""
    rejected_df = get_rejected_messages(GameData(spark, source).messages())
    return Workspace(spark, output_dir).save_table(rejected_df, "message_quarantine")


def ingest_delay_report(
    spark: SparkSession, source: Source, *, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Report daily event-to-publish delays to help set the allowed lateness for streaming jobs."""
    return compute_daily_publish_delays(
        GameData(spark, source).messages(), lateness_seconds
    )


def event_log_load(
    spark: SparkSession,
    source: Source,
    *,
    deliveries: tuple[str, ...] = (EVENT_LOG, LATE_DELIVERY, LATE_DELIVERY),
    output_dir: str | None = None,
) -> DataFrame:
    """Load event batches into a table partitioned by day and return a daily summary.

    The load is idempotent: already loaded batches are skipped when they are resent (as in the
    default list) or the job restarts. Other jobs can use the table as their event log.
    """
    data = GameData(spark, source)
    event_log = EventLog(spark, Workspace(spark, output_dir).path("event_log"))
    for batch_name in deliveries:
        event_log.apply(batch_name, data.delivery(batch_name))
    return event_log.daily_summary()


def event_schema_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the data type, null count and distinct count of each event log column."""
    data = GameData(spark, source)
    ordinals = dict(
        list_columns(spark, data.location(EVENT_LOG)).drop("data_type").collect()
    )
    return profile_columns(
        data.events().select(*sorted(EVENT_COLUMNS, key=ordinals.get))
    )


def event_window_extract(
    spark: SparkSession,
    source: Source,
    *,
    minutes: int = 1000,
    end: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save events from the last ``minutes`` full minutes before ``end`` (or now) for analysis."""
    end = (end or datetime.now(UTC)).replace(second=0, microsecond=0)
    start = end - timedelta(minutes=minutes)
    events_df = (
        GameData(spark, source)
        .events()
        .filter(in_time_range("event_timestamp", start, end))
    )
    return Workspace(spark, output_dir).save_table(events_df, "event_extract")
