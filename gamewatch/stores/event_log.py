"""The event log: a single table partitioned by day and loaded from file deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.functions.time import utc_date
from gamewatch.schema import EVENT_SCHEMA
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.manifest import DeliveryId

log = logging.getLogger(__name__)

# Writing up to this many files per task is preferable to shuffling every event.
MAX_DAYS_PER_TASK = 20


class EventLog:
    """Stores all events in ``table``. Events have no ID, so deduplication is per delivery."""

    def __init__(
        self, spark: SparkSession, path: str, sorted_by_time: bool = True
    ) -> None:
        self.table = DeliveryTable(
            spark,
            path,
            EVENT_SCHEMA,
            dated_by="event_timestamp",
            sorted_by_time=sorted_by_time,
        )

    def apply(self, delivery_id: DeliveryId, events: DataFrame) -> bool:
        """Append a delivery unchanged. Returns False if it was already loaded.

        Events in arrival order are written without a shuffle. A delivery is repartitioned by day
        only if its input partitions span many days, which would produce many small files.
        """
        if self.table.manifest().has(delivery_id):
            log.info("skipped %s, which is loaded already", delivery_id)
            return False
        needs_shuffle = _estimate_days_per_task(events) > MAX_DAYS_PER_TASK
        return self.table.commit(delivery_id, events, gather_days=needs_shuffle)

    def daily_summary(self) -> DataFrame:
        """Return each day's event count, unique players, total quantity and event time range."""
        by_day = self.table.read().groupBy("event_day")
        return by_day.agg(
            F.count("*").alias("event_count"),
            F.count_distinct("player_id").alias("unique_players"),
            F.sum("quantity").alias("total_quantity"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )


def _estimate_days_per_task(events: DataFrame) -> float:
    task_days = events.select(
        F.spark_partition_id().alias("task"), utc_date("event_timestamp")
    )
    [avg_days] = (
        task_days.distinct()
        .agg(F.try_divide(F.count("*"), F.count_distinct("task")))
        .first()
    )
    return avg_days or 0
