"""Tables fed by at-least-once sources: the message broker feed and scoring requests.

Duplicates can arrive at any time, so IDs are deduplicated against the target table rather than
streaming state that a watermark would have to expire. Each table is committed independently, and a
delivery interrupted between two commits is completed by applying it again.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamewatch.functions.time import seconds_between, utc_floor
from gamewatch.models import Autoencoder
from gamewatch.operators.joins import bloom_prefilter
from gamewatch.operators.messages import LATENESS_SECONDS, parse_messages
from gamewatch.operators.rates import BAN_THRESHOLD
from gamewatch.operators.verdicts import add_verdicts
from gamewatch.schema import EVENT_SCHEMA, MESSAGE_SCHEMA
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.files import join_path
from gamewatch.sources.manifest import DeliveryId
from gamewatch.sources.scratch import cached
from gamewatch.stores.event_log import EventLog
from gamewatch.stores.incremental import (
    BanListStore,
    FeatureStore,
    MinuteSeriesStore,
    PlayerStatusStore,
)

_EVENT_MESSAGE = StructType(
    [MESSAGE_SCHEMA["message_id"], MESSAGE_SCHEMA["publish_time"], *EVENT_SCHEMA]
)
_REJECTED_MESSAGE = "message_id bigint, publish_time timestamp, reason string, field_name string, payload string"


def commit_new_rows(
    table: DeliveryTable, delivery_id: DeliveryId, df: DataFrame, id_column: str
) -> None:
    """Deduplicate ``df`` and commit the rows whose ID is not yet in a day-partitioned table.

    Rows with the same ID must be exact duplicates. They then share a timestamp, so only the minutes
    covered by ``df`` are scanned, however late a duplicate arrives. ``df`` is read more than once.
    """
    new_rows = df.select(*table.schema.names).distinct()
    if table.manifest().commits:
        existing_ids = table.read_around(df).select(id_column)
        new_rows = new_rows.join(
            bloom_prefilter(existing_ids, df, [id_column]), id_column, "left_anti"
        )
    table.commit(delivery_id, new_rows)


class MessageStore:
    """Stores each message exactly once: parsed in ``events`` or with a reason in ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.events = DeliveryTable(
            spark, join_path(path, "events"), _EVENT_MESSAGE, dated_by="event_timestamp"
        )
        self.quarantine = DeliveryTable(
            spark,
            join_path(path, "quarantine"),
            _REJECTED_MESSAGE,
            dated_by="publish_time",
            day_column="publish_day",
        )

    def apply(self, delivery_id: DeliveryId, messages: DataFrame) -> None:
        """Validate, deduplicate and store a delivery of messages."""
        is_valid = F.isnull("reason")
        parsed = parse_messages(messages).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
        with cached(parsed):
            commit_new_rows(
                self.events, delivery_id, parsed.filter(is_valid), "message_id"
            )
            commit_new_rows(
                self.quarantine, delivery_id, parsed.filter(~is_valid), "message_id"
            )


class FeedSeriesStore:
    """Builds the game-wide per-minute ``series`` from messages and routes late ones to ``late``.

    A message is late if it was published more than ``lateness_seconds`` after its minute window
    ended. Lateness depends only on the message, so replaying the feed produces the same series.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness_seconds: int = LATENESS_SECONDS
    ) -> None:
        self.messages = MessageStore(spark, path)
        self.late = DeliveryTable(spark, join_path(path, "late"), _EVENT_MESSAGE)
        self.series = MinuteSeriesStore(spark, join_path(path, "series"))
        self._lateness_seconds = lateness_seconds

    def apply(self, delivery_id: DeliveryId, messages: DataFrame) -> None:
        """Store a delivery of messages and merge its new, timestamped events into the series."""
        self.messages.apply(delivery_id, messages)
        delay_seconds = (
            seconds_between(utc_floor("event_timestamp"), "publish_time") - 60
        )
        events = (
            self.messages.events.read_delivery(delivery_id)
            .filter(F.isnotnull("event_timestamp"))
            .withColumn("is_late", delay_seconds > self._lateness_seconds)
        )
        self.late.commit(delivery_id, events.filter("is_late"))
        self.series.apply(delivery_id, events)


class LiveDetectionStore:
    """Maintains the event ``log`` and the derived ``features``, ``bans`` and ``players`` stores.

    Events are aggregated once, for the features. The ban and player stores reuse those aggregates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Autoencoder,
        threshold: int = BAN_THRESHOLD,
    ) -> None:
        self.messages = MessageStore(spark, join_path(path, "messages"))
        self.log = EventLog(spark, join_path(path, "event_log"), sorted_by_time=False)
        self.features = FeatureStore(spark, join_path(path, "features"))
        aggregates = self.features.tallies
        self.bans = BanListStore(spark, join_path(path, "bans"), threshold, aggregates)
        self.players = PlayerStatusStore(
            spark, join_path(path, "players"), model, threshold, aggregates
        )

    def load(
        self, delivery_id: DeliveryId, events: DataFrame, from_feed: bool = False
    ) -> None:
        """Append a delivery of events to the log and update all derived stores."""
        self.log.apply(delivery_id, events)
        self.bans.apply(delivery_id, events)
        self.players.apply(delivery_id, events, from_feed)
        self.features.apply(delivery_id, events)

    def apply(self, delivery_id: DeliveryId, messages: DataFrame) -> None:
        """Store a delivery of messages and load the events from its new, valid messages."""
        self.messages.apply(delivery_id, messages)
        self.load(
            delivery_id, self.messages.events.read_delivery(delivery_id), from_feed=True
        )


class ResponseStore:
    """Stores one verdict per scoring request in ``responses``, deduplicating retries.

    ``model_provider`` is called for each delivery, so a running scorer picks up new deployments.
    """

    def __init__(
        self, spark: SparkSession, path: str, model_provider: Callable[[], Autoencoder]
    ) -> None:
        self.responses = DeliveryTable(
            spark,
            path,
            "request_id bigint, requested_at timestamp, model_name string, mse double, "
            "anomaly_score double, verdict string",
            dated_by="requested_at",
            day_column="request_day",
        )
        self._current_model = model_provider

    def apply(self, delivery_id: DeliveryId, requests: DataFrame) -> None:
        """Score a delivery of requests and commit responses for new request IDs."""
        model = self._current_model()
        responses = add_verdicts(requests, model).withColumn(
            "model_name", F.lit(model.name)
        )
        commit_new_rows(self.responses, delivery_id, responses, "request_id")
