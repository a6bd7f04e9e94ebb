"""Batch and streaming readers that validate input tables against their declared schema.

A table's *location* is a Parquet file or folder, the folder of a delivery table, or the name of
a table or view in the catalog.
"""

import re
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamewatch.errors import SourceError
from gamewatch.functions.time import as_utc, in_time_range
from gamewatch.schema import EVENT_SCHEMA, check_schema
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.files import Folder

# Micro-batch size for processing a backlog; limits the work lost if a stream is interrupted.
BATCH_BYTES = 256 * 1024**3


def is_path(location: str) -> bool:
    """Return whether ``location`` is a file system path rather than a catalog name."""
    return "/" in location or location.endswith(".parquet")


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a table without validating its schema."""
    try:
        if not is_path(location):
            return spark.table(location)
        delivery_table = DeliveryTable.find(spark, location)
        if delivery_table:
            return delivery_table.read()
        return spark.read.parquet(location)
    except AnalysisException as error:
        raise SourceError(f"cannot read {location}: {error.getMessage()}") from error


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table, validate it against ``schema`` and select the schema's columns."""
    return check_schema(open_table(spark, location), schema, location)


def read_events(
    spark: SparkSession,
    location: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the seven event columns, optionally filtered to the time range ``[start, end)``.

    For delivery tables, day partitions outside the range are pruned.
    """
    events = open_table(spark, location)
    if {"delivery_id", "event_day"} <= set(events.columns):
        day_col = F.col("event_day")
        events = events.filter(day_col >= as_utc(start).date()) if start else events
        events = events.filter(day_col <= as_utc(end).date()) if end else events
    return check_schema(events, EVENT_SCHEMA, location).filter(
        in_time_range("event_timestamp", start, end)
    )


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream, first validating the schema of any existing files.

    If ``batch_bytes`` is None, each micro-batch includes all available files, so a delivery is
    never split and its rows cannot be late relative to each other.
    """
    # By default a file that arrives with a week-old modification time would be skipped.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if not is_path(location):
        read_table(spark, location, schema)
        return reader.table(location).select(*schema.names)

    folder = Folder(spark, location)
    if not (folder.exists() and folder.is_empty()):
        read_table(spark, location, schema)
    source_path = resolve_parquet_path(spark, location)
    if not folder.exists():
        # The file source rejects a single file path, but accepts a glob matching only that file.
        source_path = re.sub(r"[^/]+$", r"{\g<0>}", source_path)
    return reader.schema(schema).parquet(source_path).select(*schema.names)


def resolve_parquet_path(spark: SparkSession, path: str) -> str:
    """Return an absolute path or glob that plain Parquet readers can use to read a table."""
    delivery_table = DeliveryTable.find(spark, path)
    return (
        delivery_table.appended_folders()
        if delivery_table
        else Folder(spark, path).uri()
    )
