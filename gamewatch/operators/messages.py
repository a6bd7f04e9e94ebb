"""Parse the broker's JSON messages into events and measure publish delays.

Rows with the same ``message_id`` are redeliveries of one message and identical in every column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gamewatch.functions.payload import (
    is_blank,
    is_present,
    parse_iso_timestamp,
    parse_json_fields,
    strict_cast_variant,
)
from gamewatch.functions.structs import pushdown_barrier
from gamewatch.functions.time import seconds_between, utc_date
from gamewatch.operators.quantiles import compute_grouped_quantiles
from gamewatch.schema import EVENT_COLUMNS, EVENT_SCHEMA
from gamewatch.sources.scratch import materialize

# Allowed event lateness for live detection.
LATENESS_SECONDS = 120


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the seven event columns, plus ``reason`` and ``field_name`` for rejected messages.

    The reason is null for a valid message, and otherwise the first that applies: ``empty``,
    ``malformed`` (not exactly one JSON object) or ``bad_field`` (an event field has the wrong type;
    ``field_name`` is the first such field). Missing, null and unknown fields are allowed. Invalid
    payloads never raise an error.
    """
    fields = F.col("_fields")
    values = {
        f.name: strict_cast_variant(fields[f.name], f.dataType) for f in EVENT_SCHEMA
    }
    values["event_timestamp"] = parse_iso_timestamp(F.col("_time"))
    bad_field = F.coalesce(
        *[F.when(F.isnull(c) & is_present(fields[c]), c) for c in EVENT_COLUMNS]
    )
    parse_error = F.when(is_blank(F.col("payload")), "empty").otherwise("malformed")
    reason = F.when(fields.isNull(), parse_error).when(
        bad_field.isNotNull(), "bad_field"
    )
    return (
        messages.withColumn(
            "_fields", parse_json_fields(F.col("payload"), EVENT_COLUMNS)
        )
        .withColumn(
            "_time", strict_cast_variant(fields["event_timestamp"], StringType())
        )
        .select("*", pushdown_barrier(values))
        .withColumns({"reason": reason, "field_name": bad_field})
        .drop("_fields", "_time")
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return one row per invalid message with its rejection reason, payload and delivery count."""
    return (
        parse_messages(messages)
        .filter(F.isnotnull("reason"))
        .groupBy("message_id", "publish_time", "reason", "field_name", "payload")
        .agg(F.count("*").alias("deliveries"))
    )


def compute_daily_publish_delays(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Summarise the event-to-publish delay of valid messages, in seconds, per UTC publish day."""
    delay = F.when(
        F.isnull("reason"), seconds_between("event_timestamp", "publish_time")
    )
    # Parsing first keeps the payloads out of the shuffle that deduplicates redeliveries.
    delays = materialize(
        parse_messages(messages)
        .groupBy(
            "message_id",
            utc_date("publish_time").alias("publish_day"),
            delay.alias("delay"),
        )
        .agg(F.count("*").alias("deliveries"))
        .drop("message_id")
    )
    daily_stats = delays.groupBy("publish_day").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count("delay").alias("timed_messages"),
        F.count_if(F.col("delay") > lateness_seconds).alias("late_messages"),
        F.max("delay").alias("max_delay"),
    )
    levels = {"median_delay": 0.5, "p99_delay": 0.99}
    delay_quantiles = compute_grouped_quantiles(
        delays, ["publish_day"], "delay", levels
    )
    return daily_stats.join(delay_quantiles, "publish_day", "left").select(
        *daily_stats.drop("max_delay").columns, *levels, "max_delay"
    )
