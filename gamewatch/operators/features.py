"""Per-minute behavioural features at market, player and game level.

All features are derived from *partial aggregates*: ``transaction_count``, ``total_quantity``,
``price_sum`` and ``price_count`` per key. These are additive, so batch jobs, streams and late-data
merges share one definition of each feature. Pre-aggregating by player turns the distinct player
count into a plain count, and spreads a hot market over many tasks.

Null keys form their own groups, and rows are not deduplicated. Where an operator takes a
``grain``, the bucket column is called ``minute_window`` regardless of its duration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.functions.time import GRAIN_MICROS, utc_floor
from gamewatch.operators.ranking import max_by_struct
from gamewatch.schema import FEATURES, ITEM_MINUTE, PLAYER_MINUTE

ADDITIVE_COLUMNS = ("transaction_count", "total_quantity", "price_sum", "price_count")


def with_minute_window(events: DataFrame, grain: str = "minute") -> DataFrame:
    """Add ``minute_window``, the start of each event's UTC time bucket."""
    return events.withColumn("minute_window", utc_floor("event_timestamp", grain))


def aggregate_events(
    events: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the partial aggregates and ``extra_aggs`` per key."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("transaction_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("price_per_item").alias("price_sum"),
        F.count("price_per_item").alias("price_count"),
        *extra_aggs,
    )


def merge_aggregates(
    aggregates: DataFrame,
    keys: Sequence[Column | str],
    sum_columns: Sequence[str] = ADDITIVE_COLUMNS,
) -> DataFrame:
    """Sum partial aggregates by ``keys``."""
    return aggregates.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )


def market_features(
    player_aggregates: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the features and ``extra_aggs`` per key, from one row per key and player.

    Volume and price stay null if no event in the group has a value for them.
    """
    return player_aggregates.groupBy(*keys).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.count("player_id").alias("unique_players"),
        F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
        *extra_aggs,
    )


def player_features(aggregates: DataFrame) -> DataFrame:
    """Convert per-player aggregates to features: ``unique_players`` is 1, a missing price is 0."""
    avg_price = F.coalesce(F.try_divide("price_sum", "price_count"), F.lit(0.0))
    features = aggregates.withColumns(
        {"unique_players": F.lit(1).cast("long"), "avg_price": avg_price}
    )
    return features.drop("price_sum", "price_count")


def item_player_aggregates(events: DataFrame, grain: str = "minute") -> DataFrame:
    """Aggregate by item, location, minute and player, the finest level any detector needs."""
    return aggregate_events(
        with_minute_window(events, grain), [*ITEM_MINUTE, "player_id"]
    )


def item_minute_stats(events: DataFrame, grain: str = "minute") -> DataFrame:
    """Compute the features for each item, location and minute with events."""
    return market_features(item_player_aggregates(events, grain), ITEM_MINUTE)


def item_stats_by_grain(
    events: DataFrame, grains: Sequence[str] = ("hour", "day")
) -> DataFrame:
    """Compute item features per ``grain`` and ``window_start`` in one scan of the events."""
    finest_grain = min(grains, key=GRAIN_MICROS.get)
    base_aggregates = item_player_aggregates(events, finest_grain)

    def roll_up(grain: str) -> DataFrame:
        aggregates = base_aggregates
        if grain != finest_grain:
            rebucketed = aggregates.withColumn(
                "minute_window", utc_floor("minute_window", grain)
            )
            aggregates = merge_aggregates(rebucketed, [*ITEM_MINUTE, "player_id"])
        return market_features(aggregates, ITEM_MINUTE).select(
            F.lit(grain).alias("grain"), "*"
        )

    stats = reduce(DataFrame.unionByName, map(roll_up, grains))
    return stats.withColumnRenamed("minute_window", "window_start")


def game_minute_stats(events: DataFrame, grain: str = "minute") -> DataFrame:
    """Compute game-wide volume, active players and mean price for each minute with events."""
    aggregates = aggregate_events(with_minute_window(events, grain), PLAYER_MINUTE)
    return market_features(aggregates, ["minute_window"]).select(
        "minute_window",
        "total_quantity",
        "unique_players",
        F.col("avg_price").alias("average_price_per_item"),
    )


def player_minute_stats(
    events: DataFrame, player_id: str | None = None, grain: str = "minute"
) -> DataFrame:
    """Compute the features per active minute for one player, or for all non-null players."""
    player_col = F.col("player_id")
    player_events = events.filter(
        player_col.isNotNull() if player_id is None else player_col == player_id
    )
    return player_features(
        aggregate_events(with_minute_window(player_events, grain), PLAYER_MINUTE)
    )


def peak_minutes(player_minutes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each player's row with the most actions, plus ``extra_aggs`` over all their rows.

    Ties are broken by earliest minute, nulls last.
    """
    peak = max_by_struct(
        "transaction_count", "minute_window", ["minute_window", *FEATURES]
    )
    player_peaks = player_minutes.groupBy("player_id").agg(
        peak.alias("peak"), *extra_aggs
    )
    return player_peaks.select("player_id", "peak.*", *player_peaks.columns[2:])


def player_minutes_with_top_rate(rate_aggregates: DataFrame) -> DataFrame:
    """Roll up player-item-minute aggregates to player features, with the highest per-item count."""
    player_minutes = rate_aggregates.groupBy(*PLAYER_MINUTE).agg(
        *[F.sum(name).alias(name) for name in ADDITIVE_COLUMNS],
        F.max("transaction_count").alias("top_rate"),
    )
    return player_features(player_minutes)
