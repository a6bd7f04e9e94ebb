"""SQL equivalents of the streaming jobs' final output when the input arrives as a single batch."""

from gamewatch.plans.ingestion_sql import INGEST_EVENT_MESSAGES_SQL, PARSED_MESSAGES
from gamewatch.plans.rate_rule_sql import BAN_LIST_SQL
from gamewatch.plans.shared_sql import (
    ASSIGNED_ITEM_MINUTES,
    DISTINCT_REQUESTS,
    IS_HISTORY,
    MINUTE,
    distance_flags,
    item_minutes,
    with_verdict,
    peaks,
    player_minutes,
    rates,
)

_IS_CLOSED = "minute_window + INTERVAL 3 MINUTE <= (SELECT max(event_timestamp) FROM game_events)"

STREAM_ITEM_FEATURES_SQL = f"SELECT * FROM {item_minutes()} WHERE {_IS_CLOSED}"

STREAM_PLAYER_VERDICTS_SQL = f"""
    SELECT player_id, minute_window, apm, volume, anomaly_score, verdict
    FROM {with_verdict(player_minutes())} WHERE {_IS_CLOSED}"""

STREAM_RATE_ALERTS_SQL = (
    f"SELECT * FROM ({BAN_LIST_SQL}) WHERE minute_window IS NOT NULL"
)

STREAM_CLUSTER_SCORING_SQL = f"""
    SELECT * FROM {ASSIGNED_ITEM_MINUTES} WHERE minute_window IS NOT NULL"""

STREAM_DISTANCE_ALERTS_SQL = f"""
    WITH assigned AS MATERIALIZED {ASSIGNED_ITEM_MINUTES}
    SELECT * EXCLUDE (distance, is_anomaly) FROM {distance_flags("assigned", IS_HISTORY)}
    WHERE is_anomaly AND {_IS_CLOSED}"""

STREAM_PLAYER_PEAKS_SQL = f"""
    SELECT * EXCLUDE (unique_players)
    FROM {peaks("(FROM game_events WHERE event_timestamp IS NOT NULL)")}"""

STREAM_REQUEST_SCORING_SQL = f"""
    SELECT request_id, requested_at, anomaly_score, verdict FROM {with_verdict(DISTINCT_REQUESTS)}"""

STREAM_FEED_MINUTE_TOTALS_SQL = f"""
    SELECT minute_window, count(*) FILTER (on_time) AS event_count,
           count(*) FILTER (NOT on_time) AS late_count,
           (sum(quantity) FILTER (on_time))::BIGINT AS total_quantity,
           count(DISTINCT player_id) FILTER (on_time) AS unique_players,
           avg(price_per_item) FILTER (on_time) AS average_price_per_item
    FROM (
        SELECT *, {MINUTE} AS minute_window,
               publish_time <= minute_window + INTERVAL 3 MINUTE AS on_time
        FROM {PARSED_MESSAGES} WHERE reason IS NULL AND event_timestamp IS NOT NULL)
    GROUP BY ALL"""

STREAM_BAN_ENFORCEMENT_SQL = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (
            PARTITION BY player_id, item_id, {MINUTE} ORDER BY event_timestamp) AS so_far
        FROM game_events WHERE player_id IS NOT NULL AND event_timestamp IS NOT NULL),
    marked AS (
        SELECT *, min(event_timestamp) FILTER (so_far > 2000) OVER (PARTITION BY player_id)
                      AS blocked_at,
               event_timestamp > blocked_at AS is_blocked
        FROM counted)
    SELECT player_id, blocked_at, count(*) FILTER (NOT is_blocked) AS allowed_events,
           count(*) FILTER (is_blocked) AS blocked_events,
           coalesce(sum(quantity) FILTER (is_blocked), 0)::BIGINT AS blocked_quantity,
           coalesce(sum(quantity * price_per_item) FILTER (is_blocked), 0) AS blocked_value
    FROM marked WHERE blocked_at IS NOT NULL GROUP BY ALL"""

LIVE_FEED_DETECTION_SQL = f"""
    WITH all_events AS MATERIALIZED (
        FROM game_events UNION ALL BY NAME FROM ({INGEST_EVENT_MESSAGES_SQL}))
    SELECT player_id, event_count, feed_events, violations, minute_window, apm, volume,
           anomaly_score, verdict
    FROM {with_verdict(peaks("all_events"))}
    JOIN (SELECT player_id, count(*) AS event_count, count(message_id) AS feed_events
          FROM all_events GROUP BY ALL) USING (player_id)
    JOIN (SELECT player_id, count(*) FILTER (actions_per_minute > 2000) AS violations
          FROM {rates("all_events")} GROUP BY ALL) USING (player_id)"""
