"""Rolling 60-second action counts, which catch activity spread across items or clock minutes.

A range window per player would sort a skewed account's entire history in one task. Instead, the
count is a running sum of deltas: +1 at each event and -1 a minute later. Deltas are summed within
each second, and per-second totals within each minute, so no window partition covers more than a
million microseconds or sixty seconds, respectively.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.functions.structs import explode_rows
from gamewatch.functions.time import GRAIN_MICROS, seconds_between, utc_floor
from gamewatch.operators.features import with_minute_window
from gamewatch.operators.joins import join_lookup
from gamewatch.operators.ranking import max_by_struct
from gamewatch.operators.rates import BAN_THRESHOLD, RATE_COLUMN, compute_action_rates
from gamewatch.schema import PLAYER_MINUTE
from gamewatch.sources.scratch import materialize


def find_rolling_rate_peaks(
    events: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return the players with more than ``threshold`` events in any 60-second window.

    ``peak_actions`` is the highest count in ``(t - 60 s, t]`` and ``peak_time`` the earliest
    ``t`` that reaches it. ``rule_peak`` is the highest count under the per-item, per-minute rule.
    """
    events = events.select("player_id", "item_id", "event_timestamp")
    events = events.filter(F.isnotnull("player_id") & F.isnotnull("event_timestamp"))
    candidates = materialize(_find_candidate_minutes(events, threshold))
    candidate_events = join_lookup(
        with_minute_window(events), candidates, PLAYER_MINUTE
    )

    peak = max_by_struct("peak_actions", "peak_time", ["peak_actions", "peak_time"])
    return (
        _compute_peak_per_second(_compute_window_deltas(candidate_events))
        .groupBy("player_id", "rule_peak")
        .agg(peak.alias("peak"))
        .select("player_id", "peak.*", "rule_peak")
        .filter(F.col("peak_actions") > threshold)
        .withColumn("evades_rule", F.col("rule_peak") <= threshold)
    )


def _find_candidate_minutes(events: DataFrame, threshold: int) -> DataFrame:
    """Return player-minutes that may overlap a reportable peak, with the player's ``rule_peak``.

    A 60-second window spans at most two adjacent clock minutes, and the peak is at least the
    busiest minute's count. Only pairs whose total reaches that count and exceeds the threshold
    can therefore contain the peak.
    """
    minute_counts = (
        compute_action_rates(events)
        .groupBy(*PLAYER_MINUTE)
        .agg(F.sum(RATE_COLUMN).alias("actions"), F.max(RATE_COLUMN).alias("top_rate"))
    )
    # Each partition has at most one row per clock minute, regardless of the player's event count.
    player_window = Window.partitionBy("player_id").orderBy("minute_window")
    full_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def adjacent_count(offset: int) -> Column:
        gap = seconds_between(
            "minute_window", F.lead("minute_window", offset).over(player_window)
        )
        return F.when(
            gap == 60 * offset, F.lead("actions", offset).over(player_window)
        ).otherwise(0)

    pair_counts = minute_counts.select(
        *PLAYER_MINUTE,
        "actions",
        F.max("top_rate").over(full_window).alias("rule_peak"),
        F.max("actions").over(full_window).alias("busiest"),
        (F.col("actions") + F.greatest(adjacent_count(-1), adjacent_count(1))).alias(
            "pair"
        ),
    )
    is_candidate = (F.col("pair") > threshold) & (F.col("pair") >= F.col("busiest"))
    return pair_counts.filter(is_candidate).drop("busiest", "pair")


def _compute_window_deltas(events: DataFrame) -> DataFrame:
    """Count the events entering and leaving the 60-second window per player and timestamp."""
    event_time = F.col("event_timestamp")
    expiry_time = F.timestamp_micros(F.unix_micros(event_time) + GRAIN_MICROS["minute"])
    deltas = explode_rows(
        [
            {"time": event_time, "entering": F.lit(1), "leaving": F.lit(0)},
            {"time": expiry_time, "entering": F.lit(0), "leaving": F.lit(1)},
        ]
    )
    return (
        events.select("player_id", "rule_peak", deltas)
        .groupBy("player_id", "rule_peak", "time")
        .agg(F.sum("entering").alias("entering"), F.sum("leaving").alias("leaving"))
    )


def _compute_peak_per_second(deltas: DataFrame) -> DataFrame:
    """Return the peak rolling count at an event, and its earliest time, per player and second."""
    net = F.col("entering") - F.col("leaving")
    second_window = Window.partitionBy("player_id", "rule_peak", "second").orderBy(
        "time"
    )
    peak = max_by_struct("rise", "time", ["rise", "time"], where=F.col("entering") > 0)
    per_second = (
        deltas.withColumn("second", utc_floor("time", "second"))
        .withColumn("rise", F.sum(net).over(second_window))
        .groupBy("player_id", "rule_peak", "second")
        .agg(
            F.sum(net).alias("net"),
            F.sum("leaving").alias("leaving"),
            peak.alias("highest"),
        )
    )

    # The events that expire during a clock minute are exactly those in the window at its start.
    minute_window = Window.partitionBy("player_id", utc_floor("second")).orderBy(
        "second"
    )
    minute_start_count = F.sum("leaving").over(
        minute_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    second_start_count = (
        minute_start_count + F.sum("net").over(minute_window) - F.col("net")
    )
    return per_second.select(
        "player_id",
        "rule_peak",
        (second_start_count + F.col("highest.rise")).alias("peak_actions"),
        F.col("highest.time").alias("peak_time"),
    ).filter(F.isnotnull("peak_actions"))
