"""Block players from the event time at which they exceed the rate limit, even with late data.

A late event can only move a block earlier. Each event is therefore blocked at most once, either on
arrival or when the block is backdated to before it, and is then appended to ``blocked_events``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.operators.features import with_minute_window
from gamewatch.operators.joins import join_lookup, bloom_prefilter
from gamewatch.operators.rates import BAN_THRESHOLD, find_first_violation_times
from gamewatch.schema import EVENT_SCHEMA, RATE_KEY
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.files import join_path
from gamewatch.sources.manifest import DeliveryId
from gamewatch.sources.scratch import materialize, scratch_scope
from gamewatch.stores.event_log import EventLog

_BLOCKED_SUMS = ("blocked_events", "blocked_quantity", "blocked_value")


class BlockStore:
    """Stores active player ``blocks`` and the resulting ``blocked_events``."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = BAN_THRESHOLD
    ) -> None:
        self.blocks = DeliveryTable(
            spark,
            join_path(path, "blocks"),
            "player_id string, blocked_at timestamp, blocked_events bigint, "
            "blocked_quantity bigint, blocked_value double",
            key=["player_id"],
            summed=_BLOCKED_SUMS,
        )
        self.blocked_events = DeliveryTable(
            spark, join_path(path, "blocked_events"), EVENT_SCHEMA
        )
        self._log = EventLog(spark, join_path(path, "events"))
        self._activity = DeliveryTable(
            spark,
            join_path(path, "activity"),
            "player_id string, count bigint",
            key=["player_id"],
            summed=["count"],
        )
        self._threshold = threshold

    @scratch_scope()
    def apply(self, delivery_id: DeliveryId, events: DataFrame) -> bool:
        """Enforce the rate limit on a delivery. Returns False if it was already fully applied.

        Events with a null player ID or timestamp are dropped. Blocks are committed last, so
        retrying an interrupted run completes it with the same result.
        """
        if self.blocks.manifest().has(delivery_id):
            return False
        self._log.apply(
            delivery_id, events.dropna(subset=["player_id", "event_timestamp"])
        )
        new_events = self._log.table.read_delivery(delivery_id)
        blocks = materialize(self._blocks_after(new_events))
        self.blocked_events.commit(
            delivery_id, self._newly_blocked(delivery_id, new_events, blocks)
        )
        self._activity.commit(delivery_id, new_events.groupBy("player_id").count())

        blocked_by_player = self.blocked_events.read_delivery(delivery_id).groupBy(
            "player_id"
        )
        aggs = (
            F.count("*"),
            F.sum("quantity"),
            F.sum(F.col("quantity") * F.col("price_per_item")),
        )
        totals = blocked_by_player.agg(*aggs).toDF("player_id", *_BLOCKED_SUMS)
        updates = blocks.join(totals, "player_id", "left").fillna(0, _BLOCKED_SUMS)
        return self.blocks.commit(
            delivery_id, updates.filter("has_moved OR blocked_events > 0")
        )

    def read(self) -> DataFrame:
        """Return each blocked player's block time, allowed event count and blocked totals."""
        allowed_count = (F.col("count") - F.col("blocked_events")).alias(
            "allowed_events"
        )
        players = self.blocks.read().join(self._activity.read(), "player_id")
        return players.select("player_id", "blocked_at", allowed_count, *_BLOCKED_SUMS)

    def _blocks_after(self, new_events: DataFrame) -> DataFrame:
        """Return all blocks after applying ``new_events``.

        ``before`` is the previous block time, and ``has_moved`` flags new or backdated blocks.
        """
        window_events = with_minute_window(self._log.table.read_around(new_events))
        violations = find_first_violation_times(
            bloom_prefilter(window_events, with_minute_window(new_events), RATE_KEY),
            self._threshold,
        )
        existing_blocks = self.blocks.read().select(
            "player_id", F.col("blocked_at").alias("before")
        )
        earliest = F.least("blocked_at", "before")
        return violations.join(existing_blocks, "player_id", "full").withColumns(
            {"blocked_at": earliest, "has_moved": ~earliest.eqNullSafe(F.col("before"))}
        )

    def _newly_blocked(
        self, delivery_id: DeliveryId, new_events: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        event_time = F.col("event_timestamp")
        is_new = F.col("delivery_id") == str(delivery_id)
        [start_micros] = (
            blocks.filter("has_moved").agg(F.min(F.unix_micros("blocked_at"))).first()
        )
        candidates = new_events
        if start_micros is not None:
            needs_recheck = ~is_new & (
                event_time > F.timestamp_micros(F.lit(start_micros))
            )
            candidates = new_events.unionByName(
                self._log.table.read().filter(needs_recheck)
            )
        not_yet_blocked = is_new | F.isnull("before") | (event_time <= F.col("before"))
        joined = join_lookup(candidates, blocks, ["player_id"])
        return joined.filter((event_time > F.col("blocked_at")) & not_yet_blocked)
