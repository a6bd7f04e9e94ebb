"""Score a stream of requests with the model version currently deployed under a serving name."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamewatch.schema import REQUEST_SCHEMA
from gamewatch.sources.model_store import load_autoencoder
from gamewatch.sources.tables import read_stream
from gamewatch.stores.feed import ResponseStore
from gamewatch.streaming.sinks import start_foreach_batch


def serve_requests(
    spark: SparkSession,
    source: str,
    model_path: str,
    sink: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests from ``source`` and write the responses to the ``ResponseStore`` at ``sink``.

    ``model_path`` comes from ``ModelRegistry.deploy``. New deployments take effect without a
    restart and do not change existing responses.
    """
    store = ResponseStore(spark, sink, partial(load_autoencoder, spark, model_path))
    requests = read_stream(spark, source, REQUEST_SCHEMA)
    return start_foreach_batch(requests, store.apply, checkpoint, interval)
