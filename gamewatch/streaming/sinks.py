"""Streaming sinks that can be restarted without losing or duplicating rows.

With a trigger ``interval`` such as ``"10 seconds"``, a query runs until stopped. Without one, it
processes the available data and terminates, and the next run resumes from the same checkpoint.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gamewatch.sources.files import Folder
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.manifest import BatchId, DeliveryId

log = logging.getLogger(__name__)

# Applied unless the session overrides them. Catching up on a backlog passes all of it through the
# state store, and the default provider would have to hold it on the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DeliveryId, DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler`` with a delivery id that is stable across replays.

    ``batch_handler`` returns False if it skips an already processed delivery without reading it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with each new checkpoint, so the query id is needed to keep them unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if batch_handler(BatchId(query_id, batch_id), batch_df) is False:
            # Streaming state is committed only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    with _configure_writer(stream, checkpoint, interval) as writer:
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def start_parquet_sink(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row of ``stream`` to the Parquet table at ``path`` exactly once."""
    with _configure_writer(stream, checkpoint, interval) as writer:
        return writer.format("parquet").start(path)


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and warn if recent micro-batches dropped late rows."""
    query.awaitTermination()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    if num_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
        log.warning(
            "dropped %d tallies of events that came after their minute had closed",
            num_dropped,
        )


def read_parquet_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows that ``start_parquet_sink`` has committed to ``path`` so far."""
    if Folder(spark, path).is_empty():
        return create_local_df(spark, [], schema.toNullable().toDDL())
    return spark.read.schema(schema).parquet(path)


@contextmanager
def _configure_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> Iterator[DataStreamWriter]:
    """Yield a writer with ``STREAM_DEFAULTS`` temporarily applied to the session.

    Start the query inside the block: it keeps the configuration it was started with.
    """
    conf = stream.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _start_lock, ExitStack() as stack:
        for key, value in STREAM_DEFAULTS.items():
            if conf.get(key, None) is None:
                conf.set(key, value)
                stack.callback(conf.unset, key)
        yield stream.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )
