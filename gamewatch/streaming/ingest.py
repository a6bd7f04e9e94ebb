"""First pipeline stage: ingest the broker's raw feed into the typed event table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamewatch.schema import MESSAGE_SCHEMA
from gamewatch.sources.tables import read_stream
from gamewatch.stores.feed import MessageStore
from gamewatch.streaming.sinks import start_foreach_batch


def ingest_events(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream messages from ``source`` into the ``MessageStore`` at ``sink``."""
    messages = read_stream(spark, source, MESSAGE_SCHEMA)
    return start_foreach_batch(
        messages, MessageStore(spark, sink).apply, checkpoint, interval
    )
