"""Incremental aggregates that stay exact regardless of how late events arrive.

Late events cannot be merged into final results: distinct counts and means are not additive, and
rates below the threshold have no stored row to update. Each store therefore keeps two tables.
``tallies`` holds each delivery's partial aggregates, partitioned by day. ``results`` holds the
final rows. Each delivery upserts only the affected keys, recomputed from the partial aggregates
of the affected minutes.

The partial aggregates replace streaming state. They live on shared storage rather than in executor
memory, so no watermark is needed to bound their size and no late events are dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamewatch.models import Autoencoder, ClusterModel
from gamewatch.operators.clustering import assign_clusters
from gamewatch.operators.features import (
    ADDITIVE_COLUMNS,
    market_features,
    merge_aggregates,
    peak_minutes,
    player_features,
    aggregate_events,
    with_minute_window,
)
from gamewatch.operators.joins import join_lookup, bloom_prefilter
from gamewatch.operators.rates import BAN_THRESHOLD, RATE_COLUMN
from gamewatch.operators.verdicts import add_verdicts
from gamewatch.schema import ITEM_MINUTE, PLAYER_MINUTE, RATE_KEY
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.files import join_path
from gamewatch.sources.manifest import DeliveryId
from gamewatch.sources.scratch import materialize

_ITEM_MINUTE = "item_id bigint, location_id bigint, minute_window timestamp"
_RATE_KEY = "player_id string, item_id bigint, minute_window timestamp"
_PLAYER_MINUTE = "player_id string, minute_window timestamp"
_SUMS = "transaction_count bigint, total_quantity bigint, price_sum double, price_count bigint"
_FEATURES = "transaction_count bigint, total_quantity bigint, unique_players bigint, avg_price double"

# A player's peak minute is the one with the smallest sort key.
_PEAK_SORT_KEY = "struct(-transaction_count AS fewer_actions, isnull(minute_window) AS untimed, minute_window)"


class IncrementalStore(ABC):
    """Base class for a result table at ``path`` that merges each event delivery exactly once.

    Stores that process each delivery together can share the ``tallies`` table with the
    finest-grained key. The first store to receive a delivery aggregates it, and the others reuse
    those aggregates without reading the events.
    """

    tally_columns: str
    """DDL schema of the partial aggregates: the grouping key and the sums the results need."""

    touched_key: tuple[str, ...]
    """Key columns used to find the existing partial aggregates that a new event affects."""

    result_columns: str
    result_key: tuple[str, ...]
    results_by_day = False

    best_result: str | None = None
    summed_results: tuple[str, ...] = ()
    deleted_result: str | None = None
    """Per-key merge rules that override the last-write-wins default; see ``DeliveryTable``."""

    def __init__(
        self, spark: SparkSession, path: str, tallies: DeliveryTable | None = None
    ) -> None:
        self.tallies = tallies or DeliveryTable(
            spark,
            join_path(path, "tallies"),
            self.tally_columns,
            dated_by="minute_window",
        )
        self._results = DeliveryTable(
            spark,
            join_path(path, "results"),
            f"{self.result_columns}, merge_status string",
            key=self.result_key,
            best=self.best_result,
            summed=self.summed_results,
            deleted_if=self.deleted_result,
            dated_by="minute_window" if self.results_by_day else None,
        )
        required_columns = StructType.fromDDL(self.tally_columns).names
        self._sums = [name for name in required_columns if name in ADDITIVE_COLUMNS]
        self._tally_key = [
            name for name in required_columns if name not in ADDITIVE_COLUMNS
        ]
        self._stored_key = [
            name for name in self.tallies.schema.names if name not in ADDITIVE_COLUMNS
        ]

    def apply(self, delivery_id: DeliveryId, events: DataFrame) -> bool:
        """Merge a delivery or resume an interrupted merge. Return False if already merged."""
        return self._merge(delivery_id, self._tally(events))

    def read(self) -> DataFrame:
        """Return the current rows, with ``merge_status`` relative to the latest delivery."""
        latest_id = self._results.manifest().newest_delivery
        status = F.when(F.col("delivery_id") == latest_id, F.col("merge_status"))
        results = self._results.read().withColumn(
            "merge_status", status.otherwise("unchanged")
        )
        return results.select(*self._results.schema.names)

    def compact(self) -> None:
        """Compact all committed deliveries into one to speed up reads and later merges."""
        self.tallies.compact()
        self._results.compact()

    @abstractmethod
    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        """Compute rows to upsert, with ``merge_status``, from totals and new partial aggregates."""

    def _tally(self, events: DataFrame) -> DataFrame:
        return aggregate_events(with_minute_window(events), self._stored_key)

    def _merge(
        self, delivery_id: DeliveryId, partials: DataFrame, **extra_columns: Column
    ) -> bool:
        """Commit partial aggregates and their upserts, adding ``extra_columns`` to the totals."""
        if self._results.manifest().has(delivery_id):
            return False
        self.tallies.commit(delivery_id, partials)
        new_partials = self.tallies.read_delivery(delivery_id)
        changes = self._changes(
            self._totals(delivery_id, new_partials).withColumns(extra_columns),
            new_partials,
        )
        return self._results.commit(delivery_id, changes)

    def _totals(self, delivery_id: DeliveryId, new_partials: DataFrame) -> DataFrame:
        """Sum the partial aggregates of all deliveries for at least the affected keys.

        The ``added`` column holds this delivery's event count.
        """
        count = F.col("transaction_count")
        if self.tallies.manifest().delivery_count == 1:
            initial = new_partials.select(
                *self._tally_key, *self._sums, count.alias("added")
            )
            return (
                initial
                if self._tally_key == self._stored_key
                else self._add_up(initial)
            )
        candidates = self.tallies.read_around(new_partials)
        added = F.when(F.col("delivery_id") == str(delivery_id), count).otherwise(0)
        return self._add_up(
            bloom_prefilter(candidates, new_partials, self.touched_key).withColumn(
                "added", added
            )
        )

    def _add_up(self, partials: DataFrame) -> DataFrame:
        return merge_aggregates(partials, self._tally_key, [*self._sums, "added"])


class FeatureStore(IncrementalStore):
    """Store of feature vectors per item, location and minute."""

    tally_columns = f"{_ITEM_MINUTE}, player_id string, {_SUMS}"
    touched_key = result_key = ITEM_MINUTE
    result_columns = f"{_ITEM_MINUTE}, {_FEATURES}"
    results_by_day = True

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        status = _merge_status(F.sum("added"), F.sum("transaction_count"))
        return market_features(totals, ITEM_MINUTE, status).dropna(
            subset="merge_status"
        )


class PurgedFeatureStore(FeatureStore):
    """Feature store that supports retracting a player's events."""

    deleted_result = "transaction_count = 0"

    def purge_offenders(self, purge_id: str, threshold: int = BAN_THRESHOLD) -> bool:
        """Retract all remaining events of players who have ever exceeded ``threshold``.

        A purge is a delivery of negated partial aggregates, so it is also idempotent and resumable.
        """
        partials = self.tallies.read().dropna(subset="player_id")
        count = F.col("transaction_count")
        rates = merge_aggregates(
            partials.filter(count > 0), RATE_KEY, ["transaction_count"]
        )
        banned_players = materialize(
            rates.filter(count > threshold).select("player_id").distinct()
        )
        banned_partials = join_lookup(
            partials, banned_players, ["player_id"], "left_semi"
        )
        remaining = merge_aggregates(banned_partials, self._tally_key).filter(count > 0)
        return self._merge(
            purge_id, remaining.withColumns({c: -F.col(c) for c in self._sums})
        )

    def removed_events(self) -> DataFrame:
        """Return the ``removed_events`` count for each item-minute affected by a purge."""
        retractions = self.tallies.read().filter(F.col("transaction_count") < 0)
        return retractions.groupBy(*ITEM_MINUTE).agg(
            (-F.sum("transaction_count")).alias("removed_events")
        )

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        # A purged player's sums are 0. Null them out so they count as neither a player nor volume.
        has_events = F.col("transaction_count") > 0
        changed_count = F.sum(F.abs("added"))
        columns_to_mask = ("player_id", "total_quantity", "price_sum")
        masked_columns = {
            name: F.when(has_events, F.col(name)) for name in columns_to_mask
        }
        count_before_purge = F.sum(
            F.col("transaction_count") - F.least("added", F.lit(0))
        )
        status = _merge_status(changed_count, count_before_purge)
        features = market_features(
            totals.withColumns(masked_columns), ITEM_MINUTE, status
        )
        return features.dropna(subset="merge_status")


class ClusterScoreStore(FeatureStore):
    """Store of feature vectors per item, location and minute, with their nearest cluster."""

    result_columns = (
        f"{FeatureStore.result_columns}, centroid_id bigint, distance double"
    )

    def __init__(self, spark: SparkSession, path: str, model: ClusterModel) -> None:
        super().__init__(spark, path)
        self._model = model

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        return assign_clusters(super()._changes(totals, new_partials), self._model)


class BanListStore(IncrementalStore):
    """Store of action rates above a threshold, with their values before the latest delivery."""

    tally_columns = f"{_RATE_KEY}, transaction_count bigint"
    touched_key = result_key = RATE_KEY
    result_columns = f"{_RATE_KEY}, {RATE_COLUMN} bigint, previous_actions bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = BAN_THRESHOLD,
        tallies: DeliveryTable | None = None,
    ) -> None:
        super().__init__(spark, path, tallies)
        self._threshold = threshold

    def read(self) -> DataFrame:
        """Return the ban list. For unchanged rows, ``previous_actions`` equals the current rate."""
        unchanged_rate = F.when(
            F.col("merge_status") == "unchanged", F.col(RATE_COLUMN)
        )
        return (
            super()
            .read()
            .withColumn(
                "previous_actions", F.coalesce(unchanged_rate, "previous_actions")
            )
        )

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        rate = F.col("transaction_count")
        previous_rate = rate - F.col("added")
        status = F.when(previous_rate > self._threshold, "updated").otherwise(
            "inserted"
        )
        return totals.filter(
            (rate > self._threshold) & (rate > previous_rate)
        ).withColumns(
            {
                RATE_COLUMN: rate,
                "previous_actions": previous_rate,
                "merge_status": status,
            }
        )


class LivePeakStore(IncrementalStore):
    """Store of the peak minute per non-null player, updated without reading the stored peaks."""

    tally_columns = f"{_PLAYER_MINUTE}, {_SUMS}"
    touched_key = PLAYER_MINUTE
    result_columns = f"{_PLAYER_MINUTE}, {_FEATURES}"
    result_key = ("player_id",)
    best_result = _PEAK_SORT_KEY

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        # Counts only increase, so the new peak is either the stored peak or a just-updated minute.
        updated = totals.filter(F.isnotnull("player_id") & (F.col("added") > 0))
        return peak_minutes(
            player_features(updated), F.lit("updated").alias("merge_status")
        )


class PlayerPeakStore(LivePeakStore):
    """Peak store that compares new and stored peaks, marking a change of minute as ``moved``."""

    best_result = None

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        sort_key, candidates = F.expr(_PEAK_SORT_KEY), super()._changes(
            totals, new_partials
        )
        stored_peaks = self._results.read().select(
            "player_id", sort_key.alias("stored")
        )
        status = (
            F.when(F.isnull("stored"), "inserted")
            .when(
                F.col("minute_window").eqNullSafe(F.col("stored.minute_window")),
                "updated",
            )
            .otherwise("moved")
        )
        return (
            candidates.join(
                bloom_prefilter(stored_peaks, new_partials, ["player_id"]),
                "player_id",
                "left",
            )
            .filter(F.isnull("stored") | (sort_key < F.col("stored")))
            .withColumn("merge_status", status)
        )


class PlayerStatusStore(IncrementalStore):
    """Store of event counts, peak minute and its verdict for each non-null player."""

    tally_columns = f"{_RATE_KEY}, {_SUMS}"
    touched_key = PLAYER_MINUTE
    result_columns = (
        "player_id string, event_count bigint, feed_events bigint, violations bigint, "
        "minute_window timestamp, transaction_count bigint, volume bigint, anomaly_score double, "
        "verdict string"
    )
    result_key = ("player_id",)
    best_result = _PEAK_SORT_KEY
    summed_results = ("event_count", "feed_events", "violations")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Autoencoder,
        threshold: int = BAN_THRESHOLD,
        tallies: DeliveryTable | None = None,
    ) -> None:
        super().__init__(spark, path, tallies)
        self._model, self._threshold = model, threshold

    def apply(
        self, delivery_id: DeliveryId, events: DataFrame, from_feed: bool = False
    ) -> bool:
        """Merge a delivery. If ``from_feed`` is set, its events also count as ``feed_events``."""
        return self._merge(delivery_id, self._tally(events), from_feed=F.lit(from_feed))

    def _add_up(self, partials: DataFrame) -> DataFrame:
        # Repartition so that the rate aggregation and the per-minute rollup share one shuffle.
        return super()._add_up(partials.repartition(*PLAYER_MINUTE))

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        added = F.col("added")
        rate = F.col("transaction_count")
        crosses_threshold = (rate > self._threshold) & (rate - added <= self._threshold)
        rates = totals.dropna(subset="player_id").withColumns(
            {
                "event_count": added,
                "feed_events": F.when(F.col("from_feed"), added).otherwise(0),
                "violations": crosses_threshold.cast("long"),
            }
        )
        minute_totals = merge_aggregates(
            rates, PLAYER_MINUTE, [*ADDITIVE_COLUMNS, *self.summed_results]
        )
        peaks = peak_minutes(
            player_features(minute_totals.filter(F.col("event_count") > 0)),
            *[F.sum(name).alias(name) for name in self.summed_results],
            F.lit("updated").alias("merge_status"),
        )
        return add_verdicts(peaks, self._model)


class MinuteSeriesStore(IncrementalStore):
    """Store of game-wide totals per minute.

    Events must have an ``is_late`` column. Late events contribute only to ``late_count``.
    """

    tally_columns = f"{_PLAYER_MINUTE}, is_late boolean, {_SUMS}"
    touched_key = result_key = ("minute_window",)
    result_columns = (
        "minute_window timestamp, event_count bigint, late_count bigint, total_quantity bigint, "
        "unique_players bigint, average_price_per_item double"
    )

    def _changes(self, totals: DataFrame, new_partials: DataFrame) -> DataFrame:
        def null_if_late(column: str) -> Column:
            return F.when(~F.col("is_late"), F.col(column))

        event_count = F.sum(null_if_late("transaction_count").otherwise(0))
        avg_price = F.try_divide(
            F.sum(null_if_late("price_sum")), F.sum(null_if_late("price_count"))
        )
        minute_totals = totals.groupBy("minute_window").agg(
            event_count.alias("event_count"),
            (F.sum("transaction_count") - event_count).alias("late_count"),
            F.sum(null_if_late("total_quantity")).alias("total_quantity"),
            F.count(null_if_late("player_id")).alias("unique_players"),
            avg_price.alias("average_price_per_item"),
            _merge_status(F.sum("added"), F.sum("transaction_count")),
        )
        return minute_totals.dropna(subset="merge_status")


def _merge_status(added: Column, total: Column) -> Column:
    """Derive a key's merge status from its ``added`` and ``total`` counts; null if unchanged."""
    return (
        F.when(added == total, "inserted")
        .when(added > 0, "updated")
        .alias("merge_status")
    )
