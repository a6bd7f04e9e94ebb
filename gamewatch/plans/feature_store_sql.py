"""Reference SQL for the feature store jobs."""

from gamewatch.plans.shared_sql import (
    EVENTS_WITH_LATE_ARRIVALS,
    MINUTE,
    item_minutes,
    peaks,
    player_minutes,
    rates,
    same,
)

ITEM_MINUTE_FEATURE_STORE_SQL = f"SELECT * FROM {item_minutes()}"

ITEM_FEATURES_BY_GRAIN_SQL = f"""
    SELECT 'hour' AS grain, * RENAME (minute_window AS window_start)
    FROM {item_minutes(grain="hour")}
    UNION ALL
    SELECT 'day', * FROM {item_minutes(grain="day")}"""

MINUTE_TOTALS_SQL = f"""
    SELECT {MINUTE} AS minute_window, sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT player_id) AS unique_players,
           avg(price_per_item) AS average_price_per_item
    FROM game_events GROUP BY ALL"""

PLAYER_MINUTE_FEATURES_SQL = f"SELECT * FROM {player_minutes()}"

PLAYER_PEAK_MINUTES_SQL = f"SELECT * FROM {peaks()}"

PLAYER_ITEM_TOTALS_SQL = """
    SELECT player_id, item_id, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           count(event_timestamp) AS event_count
    FROM game_events WHERE player_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""

FEATURE_STORE_BACKFILL_SQL = f"""
    SELECT minute_window::DATE AS feature_day, count(*) AS feature_rows,
           sum(transaction_count)::BIGINT AS event_count,
           sum(total_quantity)::BIGINT AS total_quantity, max(unique_players) AS max_unique_players,
           count(*) - count(avg_price) AS unpriced_rows
    FROM {item_minutes()} GROUP BY ALL"""

FEATURE_STORE_LATE_MERGE_SQL = f"""
    SELECT merged.*,
           CASE WHEN logged.transaction_count IS NULL THEN 'inserted'
                WHEN logged.transaction_count < merged.transaction_count THEN 'updated'
                ELSE 'unchanged' END AS merge_status
    FROM {item_minutes(EVENTS_WITH_LATE_ARRIVALS)} merged
    LEFT JOIN {item_minutes()} logged
      ON {same("merged", "logged", "item_id, location_id, minute_window")}"""

PLAYER_PEAK_LATE_UPSERT_SQL = f"""
    SELECT merged.* EXCLUDE (unique_players),
           CASE WHEN logged.player_id IS NULL THEN 'inserted'
                WHEN logged.minute_window IS DISTINCT FROM merged.minute_window THEN 'moved'
                WHEN logged.transaction_count < merged.transaction_count THEN 'updated'
                ELSE 'unchanged' END AS merge_status
    FROM {peaks(EVENTS_WITH_LATE_ARRIVALS)} merged
    LEFT JOIN {peaks()} logged ON merged.player_id = logged.player_id"""

FEATURE_STORE_BAN_PURGE_SQL = f"""
    WITH clean AS (
        FROM game_events
        ANTI JOIN (FROM {rates()} WHERE actions_per_minute > 2000) USING (player_id))
    SELECT old.item_id, old.location_id, old.minute_window,
           coalesce(new.transaction_count, 0) AS transaction_count, new.total_quantity,
           coalesce(new.unique_players, 0) AS unique_players, new.avg_price,
           old.transaction_count - coalesce(new.transaction_count, 0) AS removed_events,
           CASE removed_events WHEN 0 THEN 'unchanged' WHEN old.transaction_count THEN 'deleted'
                ELSE 'updated' END AS purge_status
    FROM {item_minutes()} old LEFT JOIN {item_minutes("clean")} new
      ON {same("old", "new", "item_id, location_id, minute_window")}"""
