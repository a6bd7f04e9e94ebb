"""Input table schemas, and the keys and features shared by all derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from gamewatch.errors import SourceError

EVENT_SCHEMA = (
    StructType()
    .add("event_timestamp", TimestampType())
    .add("player_id", StringType())
    .add("item_id", LongType())
    .add("location_id", LongType())
    .add("event_type", StringType())
    .add("quantity", LongType())
    .add("price_per_item", DoubleType())
)

MESSAGE_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("publish_time", TimestampType())
    .add("payload", StringType())
)

REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("requested_at", TimestampType())
    .add("transaction_count", DoubleType())
    .add("total_quantity", DoubleType())
    .add("unique_players", DoubleType())
    .add("avg_price", DoubleType())
)

LOOKUP_SCHEMA = (
    StructType()
    .add("lookup_id", LongType())
    .add("requested_at", TimestampType())
    .add("player_id", StringType())
)

ITEM_MINUTE_SCHEMA = (
    StructType()
    .add("item_id", LongType())
    .add("location_id", LongType())
    .add("minute_window", TimestampType())
    .add("transaction_count", LongType())
    .add("total_quantity", LongType())
    .add("unique_players", LongType())
    .add("avg_price", DoubleType())
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Categorical event columns used for value counts.
CATEGORY_COLUMNS = ("player_id", "item_id", "event_type")

# The behaviour feature vector. Network inputs are positional, so models depend on this order.
FEATURES = ("transaction_count", "total_quantity", "unique_players", "avg_price")

# Features used to cluster game-wide activity per minute.
ACTIVITY_FEATURES = ("total_quantity", "unique_players")

ITEM_MINUTE = ("item_id", "location_id", "minute_window")
PLAYER_MINUTE = ("player_id", "minute_window")
RATE_KEY = ("player_id", "item_id", "minute_window")


def check_schema(
    df: DataFrame, schema: StructType, name: str = "the input"
) -> DataFrame:
    """Select the ``schema`` columns from ``df``, or raise a ``SourceError`` listing all mismatches.

    Columns are never cast: a type mismatch means the producer changed, and a silent cast would
    hide that schema drift.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]} instead of {expected_type}"
            )
    if errors:
        raise SourceError(
            f"{name} does not have the expected columns: {'; '.join(errors)}"
        )
    return df.select(*schema.names)
