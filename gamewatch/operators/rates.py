"""Rate rule: flag players with more than 2000 actions on one item in a minute.

A *rate* is the event count per player, item and clock minute, across all locations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.functions.time import utc_date, utc_floor, format_utc
from gamewatch.operators.features import with_minute_window
from gamewatch.operators.joins import fill_report_grid, join_lookup
from gamewatch.operators.ranking import max_by_struct, descending_order, get_top_n
from gamewatch.schema import EVENT_COLUMNS, RATE_KEY
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.scratch import materialize

# Actions per minute: play counts as skilled from HIGH_SKILL_RATE, impossible above BAN_THRESHOLD.
HIGH_SKILL_RATE = 1000
BAN_THRESHOLD = 2000

RATE_COLUMN = "actions_per_minute"


def compute_action_rates(events: DataFrame, grain: str = "minute") -> DataFrame:
    """Count events per player, item and time bucket. Null keys form their own groups."""
    return (
        with_minute_window(events, grain)
        .groupBy(*RATE_KEY)
        .agg(F.count("*").alias(RATE_COLUMN))
    )


def find_rate_violations(
    events: DataFrame, threshold: int = BAN_THRESHOLD, grain: str = "minute"
) -> DataFrame:
    """Return the rates strictly above ``threshold``."""
    return compute_action_rates(events, grain).filter(F.col(RATE_COLUMN) > threshold)


def classify_rate(
    rate: Column, high_skill_rate: int = HIGH_SKILL_RATE, threshold: int = BAN_THRESHOLD
) -> Column:
    """Classify a rate as ``normal``, ``high_skill`` or ``ban``.

    ``high_skill`` covers ``high_skill_rate`` to ``threshold`` inclusive; higher rates are ``ban``.
    """
    allowed_band = F.when(rate >= high_skill_rate, "high_skill").otherwise("normal")
    return F.when(rate > threshold, "ban").otherwise(allowed_band)


def rank_top_violations(
    events: DataFrame, threshold: int = BAN_THRESHOLD, n: int = 5, grain: str = "minute"
) -> DataFrame:
    """Rank the top ``n`` violations, with the minute as a string. Players are not deduplicated."""
    violations = find_rate_violations(events, threshold, grain)
    return get_top_n(
        violations, n, descending_order(RATE_COLUMN, RATE_KEY), "suspect_rank"
    ).select(
        "suspect_rank",
        "player_id",
        "item_id",
        format_utc("minute_window").alias("time_window"),
        RATE_COLUMN,
    )


def get_violation_events(
    events: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return the events in each violation, with its minute and rate."""
    violations = materialize(find_rate_violations(events, threshold))
    return join_lookup(with_minute_window(events), violations, RATE_KEY)


def find_first_violation_times(
    events: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return each offender with ``blocked_at``, the first timestamp a rate exceeded ``threshold``.

    The search finds the second before the exact timestamp, so no window sorts more than sixty
    seconds or a million microseconds, regardless of the player's rate.
    """

    def find_threshold_crossing(df: DataFrame, time_bucket: Column) -> DataFrame:
        """Find where each running count first exceeds ``allowed``, and the quota left before it."""
        counts = df.groupBy(*RATE_KEY, "allowed", time_bucket.alias("moment")).count()
        running_count = F.sum("count").over(
            Window.partitionBy(*RATE_KEY).orderBy("moment")
        )
        remaining = counts.withColumn(
            "allowed", F.col("allowed") - running_count + F.col("count")
        )
        return remaining.filter(F.col("allowed").between(0, F.col("count") - 1)).drop(
            "count"
        )

    event_times = events.select("player_id", "item_id", "event_timestamp")
    violation_events = get_violation_events(
        event_times.dropna(subset=["player_id", "event_timestamp"]), threshold
    )
    second = utc_floor("event_timestamp", "second")
    crossing_seconds = materialize(
        find_threshold_crossing(
            violation_events.withColumn("allowed", F.lit(threshold)), second
        )
    )
    candidates = join_lookup(
        violation_events.withColumn("moment", second),
        crossing_seconds,
        [*RATE_KEY, "moment"],
    )
    crossing_times = find_threshold_crossing(candidates, F.col("event_timestamp"))
    return crossing_times.groupBy("player_id").agg(F.min("moment").alias("blocked_at"))


def audit_duplicate_events(
    events: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Recount each violation after removing exact duplicate events.

    The log is filtered to violation events first, so only those are deduplicated.
    """
    distinct_events = get_violation_events(
        events.select(*EVENT_COLUMNS), threshold
    ).distinct()
    distinct_count = F.count("*")
    return distinct_events.groupBy(*RATE_KEY, RATE_COLUMN).agg(
        distinct_count.alias("distinct_actions"),
        (F.col(RATE_COLUMN) - distinct_count).alias("repeated_actions"),
        (distinct_count > threshold).alias("still_banned"),
    )


def summarize_offenders(rates: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Summarise violation count, peak rate and time range per non-null player with a violation."""

    def when_violating(column: str) -> Column:
        return F.when(F.col(RATE_COLUMN) > threshold, F.col(column))

    rates_by_player = rates.dropna(subset="player_id").groupBy("player_id")
    return (
        rates_by_player.agg(
            F.count(when_violating(RATE_COLUMN)).alias("violations"),
            F.count_distinct(when_violating("item_id")).alias("item_count"),
            F.min(when_violating("minute_window")).alias("first_minute"),
            F.max(when_violating("minute_window")).alias("last_minute"),
            F.max(RATE_COLUMN).alias("peak_apm"),
            F.sum(when_violating(RATE_COLUMN)).alias("violating_events"),
            F.sum(RATE_COLUMN).alias("total_events"),
        )
        .filter(F.col("violations") > 0)
        .withColumn(
            "violating_share", F.col("violating_events") / F.col("total_events")
        )
    )


def sweep_thresholds(rates: DataFrame, step: int = 100, steps: int = 50) -> DataFrame:
    """Count flagged rates, players and events at ``step``, ``2 * step``, ... ``steps * step``.

    Each rate is exploded into one row per threshold it exceeds. Every such row requires ``step``
    events, so the exploded data is always far smaller than the log.
    """
    upper_bound = F.least(F.col(RATE_COLUMN) - 1, F.lit(step * steps)).cast("int")
    exceeded_threshold = F.explode(F.sequence(F.lit(step), upper_bound, F.lit(step)))
    flagged = (
        rates.filter(F.col(RATE_COLUMN) > step)
        .withColumn("threshold", exceeded_threshold)
        .groupBy("threshold")
        .agg(
            F.count("*").alias("flagged_rates"),
            F.count_distinct("player_id").alias("flagged_players"),
            F.sum(RATE_COLUMN).alias("flagged_events"),
        )
    )
    thresholds = [(step * multiple,) for multiple in range(1, steps + 1)]
    grid = create_local_df(rates.sparkSession, thresholds, "threshold int")
    return fill_report_grid(
        grid, flagged, ["flagged_rates", "flagged_players", "flagged_events"]
    )


def summarize_daily_detections(
    rates: DataFrame,
    high_skill_rate: int = HIGH_SKILL_RATE,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Summarise activity, detections, first-time offenders and the top offender per UTC day."""
    band = classify_rate(F.col(RATE_COLUMN), high_skill_rate, threshold)
    player_days = (
        rates.dropna(subset="minute_window")
        .groupBy(utc_date("minute_window").alias("event_day"), "player_id")
        .agg(
            F.sum(RATE_COLUMN).alias("event_count"),
            F.count_if(band == "high_skill").alias("high_skill_rates"),
            F.count_if(band == "ban").alias("ban_rates"),
            F.max(RATE_COLUMN).alias("top_apm"),
        )
    )
    # Collapse non-offenders into one row per day, so only offenders are tracked individually.
    offender = F.when(F.col("ban_rates") > 0, F.col("player_id")).alias("offender")
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("event_count", "high_skill_rates", "ban_rates")
    ]
    offender_days = player_days.groupBy("event_day", offender).agg(
        *sum_aggs,
        F.count("player_id").alias("players"),
        F.max("top_apm").alias("top_apm"),
    )

    is_offender = F.isnotnull("offender")
    is_first_day = F.col("event_day") == F.min("event_day").over(
        Window.partitionBy("offender")
    )
    top_offender = max_by_struct(
        "top_apm", "offender", ["offender", "top_apm"], where=is_offender
    )
    event_count, *band_counts = sum_aggs
    return (
        offender_days.withColumn("is_new", is_offender & is_first_day)
        .groupBy("event_day")
        .agg(
            event_count,
            F.sum("players").alias("active_players"),
            *band_counts,
            F.count("offender").alias("banned_players"),
            F.count_if("is_new").alias("first_time_players"),
            top_offender["offender"].alias("top_player_id"),
            top_offender["top_apm"].alias("top_apm"),
        )
    )
