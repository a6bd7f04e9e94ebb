"""Reference SQL for the results of the rate rule jobs."""

from gamewatch.plans.shared_sql import EVENTS_WITH_LATE_ARRIVALS, MINUTE, rates, same

_RATE_KEY = "player_id, item_id, minute_window"

BAN_LIST_SQL = f"SELECT * FROM {rates()} WHERE actions_per_minute > 2000"

BAN_LIST_LATE_UPSERT_SQL = f"""
    SELECT merged.*, coalesce(logged.actions_per_minute, 0) AS previous_actions,
           CASE WHEN previous_actions <= 2000 THEN 'inserted'
                WHEN previous_actions < merged.actions_per_minute THEN 'updated'
                ELSE 'unchanged' END AS merge_status
    FROM {rates(EVENTS_WITH_LATE_ARRIVALS)} merged
    LEFT JOIN {rates()} logged ON {same("merged", "logged", _RATE_KEY)}
    WHERE merged.actions_per_minute > 2000"""

RATE_BANDS_SQL = f"""
    SELECT *, CASE WHEN actions_per_minute < 1000 THEN 'normal'
                   WHEN actions_per_minute <= 2000 THEN 'high_skill' ELSE 'ban' END AS band
    FROM {rates()}"""

BAN_EVIDENCE_EVENTS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY {_RATE_KEY}) AS actions_per_minute
    FROM (SELECT *, {MINUTE} AS minute_window FROM game_events)
    QUALIFY actions_per_minute > 2000"""

BANNED_PLAYER_SUMMARY_SQL = f"""
    SELECT *, violating_events / total_events AS violating_share
    FROM (
        SELECT player_id, count(*) AS violations, count(DISTINCT item_id) AS item_count,
               min(minute_window) AS first_minute, max(minute_window) AS last_minute,
               max(actions_per_minute) AS peak_apm,
               sum(actions_per_minute)::BIGINT AS violating_events
        FROM ({BAN_LIST_SQL}) GROUP BY ALL)
    JOIN (SELECT player_id, count(*) AS total_events FROM game_events GROUP BY ALL)
    USING (player_id)"""

BAN_REPEAT_AUDIT_SQL = f"""
    SELECT banned.*, once.actions_per_minute AS distinct_actions,
           banned.actions_per_minute - distinct_actions AS repeated_actions,
           distinct_actions > 2000 AS still_banned
    FROM ({BAN_LIST_SQL}) banned
    JOIN {rates("(SELECT DISTINCT * FROM game_events)")} once
      ON {same("banned", "once", _RATE_KEY)}"""

RATE_THRESHOLD_SWEEP_SQL = f"""
    SELECT threshold::INT AS threshold, count(actions_per_minute) AS flagged_rates,
           count(DISTINCT player_id) AS flagged_players,
           coalesce(sum(actions_per_minute), 0)::BIGINT AS flagged_events
    FROM generate_series(100, 5000, 100) candidates(threshold)
    LEFT JOIN {rates()} ON actions_per_minute > threshold
    GROUP BY ALL"""

ROLLING_RATE_EVASION_SQL = f"""
    WITH timed AS (FROM game_events WHERE player_id IS NOT NULL AND event_timestamp IS NOT NULL),
    rolling AS (
        SELECT player_id, event_timestamp, count(*) OVER (
            PARTITION BY player_id ORDER BY epoch_us(event_timestamp)
            RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS actions
        FROM timed),
    by_rule AS (
        SELECT player_id, max(actions_per_minute) AS rule_peak FROM {rates("timed")} GROUP BY ALL)
    SELECT player_id, actions AS peak_actions, event_timestamp AS peak_time, rule_peak,
           rule_peak <= 2000 AS evades_rule
    FROM rolling JOIN by_rule USING (player_id)
    WHERE actions > 2000
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY actions DESC, event_timestamp) = 1"""

DAILY_DETECTION_REPORT_SQL = f"""
    WITH daily AS (
        SELECT *, minute_window::DATE AS event_day
        FROM ({RATE_BANDS_SQL}) WHERE minute_window IS NOT NULL),
    first_bans AS (
        SELECT player_id, min(event_day) AS first_day FROM daily WHERE band = 'ban' GROUP BY ALL)
    SELECT event_day, sum(actions_per_minute)::BIGINT AS event_count,
           count(DISTINCT player_id) AS active_players,
           count(*) FILTER (band = 'high_skill') AS high_skill_rates,
           count(*) FILTER (band = 'ban') AS ban_rates,
           count(DISTINCT player_id) FILTER (band = 'ban') AS banned_players,
           count(DISTINCT player_id) FILTER (first_day = event_day) AS first_time_players,
           first(player_id ORDER BY actions_per_minute DESC, player_id)
               FILTER (band = 'ban' AND player_id IS NOT NULL) AS top_player_id,
           max(actions_per_minute) FILTER (band = 'ban' AND player_id IS NOT NULL) AS top_apm
    FROM daily LEFT JOIN first_bans USING (player_id)
    GROUP BY event_day"""
