"""Resumable backfill of the historical feature table, with progress checkpointed by day."""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.errors import ReconciliationError
from gamewatch.functions.time import utc_midnight, utc_date, in_time_range
from gamewatch.operators.features import item_minute_stats
from gamewatch.sources.daily import rebalance_by_day
from gamewatch.sources.documents import Document
from gamewatch.sources.files import join_path
from gamewatch.sources.literals import create_local_df

log = logging.getLogger(__name__)

# Number of days per write. Limits both the shuffle size and the work lost on interruption.
DAYS_PER_STEP = 31

_COLUMNS = (
    "item_id bigint, location_id bigint, minute_window timestamp, transaction_count bigint, "
    "total_quantity bigint, unique_players bigint, avg_price double, feature_day date"
)

Day = date | None


class DailyFeatureTable:
    """Item-minute features under ``path``, partitioned by ``feature_day``.

    A day is finished once its stored transaction counts reconcile with its event count in the log.
    That count is checkpointed, so a day becomes pending again if more events arrive for it. Events
    with a null timestamp are grouped under the day ``None``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._features_path = join_path(path, "features")
        self._progress = Document(spark, join_path(path, "finished_days"))

    def finished_days(self) -> dict[Day, int]:
        """Return a mapping from each finished day to the number of events it was built from."""
        entries = self._progress.read() or []
        return {e["day"] and date.fromisoformat(e["day"]): e["events"] for e in entries}

    def read(self) -> DataFrame:
        """Read the features for all finished days."""
        return self._read_days(self.finished_days())

    def backfill(
        self,
        events: DataFrame,
        rebuild: Collection[Day] = (),
        days_per_step: int = DAYS_PER_STEP,
    ) -> list[Day]:
        """Build features for pending days and those in ``rebuild``, and return the days built."""
        source_counts = dict(
            events.groupBy(utc_date("event_timestamp")).count().collect()
        )
        finished = self.finished_days()
        pending_days = sorted(
            (
                day
                for day, count in source_counts.items()
                if finished.get(day) != count or day in rebuild
            ),
            key=lambda day: day or date.max,
        )
        for offset in range(0, len(pending_days), days_per_step):
            batch = {
                day: source_counts[day]
                for day in pending_days[offset : offset + days_per_step]
            }
            if batch.keys() & finished.keys():
                # Unmark these days first so that an interrupted overwrite leaves them pending.
                finished = {
                    day: count for day, count in finished.items() if day not in batch
                }
                self._record(finished)
            self._build(events, batch)
            self._reconcile(batch)
            finished |= batch
            self._record(finished)
            log.info(
                "finished %d of %d pending days", offset + len(batch), len(pending_days)
            )
        return pending_days

    def _build(self, events: DataFrame, days: Collection[Day]) -> None:
        features = item_minute_stats(events.filter(_build_event_day_filter(days)))
        features_with_day = features.withColumn(
            "feature_day", utc_date("minute_window")
        )
        (
            rebalance_by_day(features_with_day, "feature_day")
            .write.partitionBy("feature_day")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._features_path)
        )

    def _reconcile(self, source_counts: dict[Day, int]) -> None:
        by_day = self._read_days(source_counts).groupBy("feature_day")
        target_counts = dict(by_day.sum("transaction_count").collect())
        for day, count in source_counts.items():
            if target_counts.get(day) != count:
                raise ReconciliationError(
                    f"the features of {day} cover {target_counts.get(day, 0)} events, the log has {count}"
                )

    def _record(self, finished: dict[Day, int]) -> None:
        entries = [
            {"day": day and day.isoformat(), "events": n} for day, n in finished.items()
        ]
        self._progress.write(entries)

    def _read_days(self, days: Collection[Day]) -> DataFrame:
        if not days:
            return create_local_df(self._spark, [], _COLUMNS)
        features = self._spark.read.schema(_COLUMNS).parquet(self._features_path)
        return features.filter(_isin_null_safe(F.col("feature_day"), days))


def _isin_null_safe(day: Column, days: Collection[Day]) -> Column:
    is_in_days = day.isin([value for value in days if value is not None])
    return is_in_days | day.isNull() if None in days else is_in_days


def _build_event_day_filter(days: Collection[Day]) -> Column:
    """Build a filter that matches events on ``days``.

    Includes bounds on the raw timestamp, since predicates on its derived date are not pushed down.
    """
    timestamp = F.col("event_timestamp")
    dates = [day for day in days if day is not None]
    in_range = F.lit(False)
    if dates:
        start = utc_midnight(min(dates))
        end = utc_midnight(max(dates)) + timedelta(days=1)
        in_range = in_time_range("event_timestamp", start, end)
    return (in_range | (timestamp.isNull() & (None in days))) & _isin_null_safe(
        utc_date(timestamp), days
    )
