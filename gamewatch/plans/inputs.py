"""Input table locations and loaders for input data and saved models."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gamewatch.functions.time import utc_midnight, in_time_range
from gamewatch.models import Autoencoder, ClusterModel
from gamewatch.operators.features import item_minute_stats
from gamewatch.operators.history import training_cutoff
from gamewatch.schema import (
    EVENT_SCHEMA,
    ITEM_MINUTE_SCHEMA,
    LOOKUP_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)
from gamewatch.sources import model_tables
from gamewatch.sources.files import join_path
from gamewatch.sources.model_store import load_autoencoder, load_model
from gamewatch.sources.tables import is_path, read_events, read_stream, read_table

EVENT_LOG = "game_events"
LATE_DELIVERY = "late_events"
MESSAGE_FEED = "event_messages"
REQUESTS = "score_requests"
LOOKUPS = "player_lookups"

# Precomputed features. If a location is configured, jobs read them instead of the event log.
ITEM_MINUTES = "item_minutes"

# Default models for scoring jobs.
BEHAVIOR_MODEL = "item_behavior"
ACTIVITY_MODEL = "minute_activity"
NETWORK = "autoencoder_v1"
CANDIDATE_NETWORK = "autoencoder_v2"


@dataclass(frozen=True)
class Tables:
    """Input table locations: ``<folder>/<name>.parquet`` unless overridden in ``elsewhere``.

    A location is a Parquet path, a catalog table or view, or another job's output table. Setting
    ``since`` or ``before`` limits batch reads of the event log to that UTC date range and excludes
    events with a null timestamp.
    """

    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    since: date | None = None
    before: date | None = None


# A job's input: a data directory, or ``Tables`` if some tables are stored outside it.
Source = str | Tables


class GameData:
    """Reader for a source's tables that validates each table's schema on read."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = spark
        self._tables = source if isinstance(source, Tables) else Tables(source)
        self._period = [
            day and utc_midnight(day)
            for day in (self._tables.since, self._tables.before)
        ]

    def location(self, table: str) -> str:
        """Resolve a table name to its location."""
        default_path = join_path(self._tables.folder, f"{table}.parquet")
        return self._tables.elsewhere.get(table, default_path)

    def events(self) -> DataFrame:
        """Read the event log for the configured date range."""
        return read_events(self._spark, self.location(EVENT_LOG), *self._period)

    def delivery(self, table: str) -> DataFrame:
        """Read an event batch in full, ignoring the date range because it is ingested only once."""
        return read_events(self._spark, self.location(table))

    def event_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the event log. Set ``batch_bytes`` only if the job never drops late events."""
        return read_stream(
            self._spark, self.location(EVENT_LOG), EVENT_SCHEMA, batch_bytes
        )

    def item_minutes(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read precomputed item features if configured, or compute them from the event log.

        The optional ``start`` and ``end`` bounds must be aligned to minute boundaries.
        """
        if ITEM_MINUTES not in self._tables.elsewhere:
            return item_minute_stats(
                self.events().filter(in_time_range("event_timestamp", start, end))
            )
        features_df = read_table(
            self._spark, self.location(ITEM_MINUTES), ITEM_MINUTE_SCHEMA
        )
        in_period = in_time_range("minute_window", *self._period)
        return features_df.filter(
            in_period & in_time_range("minute_window", start, end)
        )

    def item_history(self, as_of: datetime | None = None) -> DataFrame:
        """Return item features before the training cutoff for ``as_of`` (default: now)."""
        return self.item_minutes(end=training_cutoff(as_of))

    def messages(self) -> DataFrame:
        """Read raw broker messages, including redeliveries."""
        return read_table(self._spark, self.location(MESSAGE_FEED), MESSAGE_SCHEMA)

    def message_stream(self) -> DataFrame:
        """Stream raw broker messages."""
        return read_stream(self._spark, self.location(MESSAGE_FEED), MESSAGE_SCHEMA)

    def requests(self) -> DataFrame:
        """Read and deduplicate scoring requests. Retries are exact duplicate rows."""
        return read_table(
            self._spark, self.location(REQUESTS), REQUEST_SCHEMA
        ).distinct()

    def request_stream(self) -> DataFrame:
        """Stream scoring requests, including retries."""
        return read_stream(self._spark, self.location(REQUESTS), REQUEST_SCHEMA)

    def lookups(self) -> DataFrame:
        """Read player lookups exactly as game masters entered them."""
        return read_table(self._spark, self.location(LOOKUPS), LOOKUP_SCHEMA)

    def cluster_model(self, model: str) -> ClusterModel:
        """Load a cluster model by its name in the model tables or by its directory path."""
        if is_path(model):
            return load_model(self._spark, model, ClusterModel)
        return model_tables.cluster_model_from_tables(
            self._model_table("model_scalers", model_tables.SCALER_COLUMNS),
            self._model_table("model_centroids", model_tables.CENTROID_COLUMNS),
            model,
        )

    def network(self, model: str) -> Autoencoder:
        """Load an autoencoder by its name in the model tables, directory or serving address."""
        if is_path(model):
            return load_autoencoder(self._spark, model)
        layers_df = self._model_table("model_layers", model_tables.LAYER_COLUMNS)
        return model_tables.autoencoder_from_table(layers_df, model)

    def current_network(self, model: str) -> Callable[[], Autoencoder]:
        """Return a loader for the current autoencoder. Only path-based models are reloaded."""
        cached_model = self.network(model)
        return lambda: self.network(model) if is_path(model) else cached_model

    def _model_table(self, table: str, columns: str) -> DataFrame:
        return read_table(
            self._spark, self.location(table), StructType.fromDDL(columns)
        )
