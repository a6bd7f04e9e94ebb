"""Reference SQL for the exploit detection jobs."""

from gamewatch.plans.shared_sql import MINUTE

BOT_FARM_RUNS_SQL = f"""
    WITH solo AS (
        SELECT item_id, location_id, {MINUTE} AS minute_window, min(player_id) AS player,
               count(*) AS events, sum(quantity) AS volume
        FROM game_events
        WHERE item_id IS NOT NULL AND location_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT player_id) = 1 AND count(*) > 27.8),
    starts AS (
        SELECT *, lag(minute_window + INTERVAL 1 MINUTE) OVER (
            PARTITION BY item_id, location_id, player ORDER BY minute_window
        ) IS DISTINCT FROM minute_window AS starts_run
        FROM solo),
    runs AS (
        SELECT *, sum(starts_run::INT) OVER (
            PARTITION BY item_id, location_id ORDER BY minute_window) AS run
        FROM starts)
    SELECT item_id, location_id, min(minute_window) AS first_minute,
           max(minute_window) AS last_minute, player AS player_id, count(*) AS run_minutes,
           sum(events)::BIGINT AS event_count, sum(volume)::BIGINT AS total_quantity,
           max(events) AS peak_apm
    FROM runs GROUP BY item_id, location_id, player, run HAVING count(*) >= 3"""

STEADY_CADENCE_PLAYERS_SQL = f"""
    WITH minutes AS (
        SELECT player_id, {MINUTE} AS minute_window, count(*) AS actions,
               list(second(event_timestamp) // 5) AS slots
        FROM game_events WHERE player_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY ALL HAVING count(*) > 27.8),
    counted AS (
        SELECT *, [len([s FOR s IN slots IF s = slot])
                   FOR slot IN range(list_min(slots) + 1, list_max(slots))] AS counts,
               if(list_sum(counts) > 0 AND len(counts) > 1, len(counts) - 1, NULL) AS freedom
        FROM minutes)
    SELECT player_id, count(*) AS busy_minutes, sum(actions)::BIGINT AS event_count,
           max(actions) AS peak_apm,
           sum(freedom * list_var_samp(counts) / list_avg(counts)) / sum(freedom) AS dispersion
    FROM counted GROUP BY ALL
    HAVING busy_minutes >= 3 AND sum(freedom) >= 21 AND dispersion < 0.3"""

VOLUME_SPIKES_SQL = f"""
    WITH by_player AS (
        SELECT item_id, location_id, {MINUTE} AS minute_window, player_id,
               sum(quantity)::BIGINT AS volume
        FROM game_events
        WHERE item_id IS NOT NULL AND event_timestamp IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL),
    totals AS (
        SELECT item_id, location_id, minute_window, sum(volume)::BIGINT AS total_quantity,
               first(player_id ORDER BY volume DESC, player_id) FILTER (player_id IS NOT NULL)
                   AS top_player_id,
               max(volume) FILTER (player_id IS NOT NULL) AS top_player_quantity
        FROM by_player GROUP BY ALL)
    SELECT item_id, location_id, minute_window, total_quantity, median_quantity,
           total_quantity / median_quantity AS volume_ratio, top_player_id, top_player_quantity
    FROM totals
    JOIN (SELECT item_id, median(total_quantity) AS median_quantity FROM totals GROUP BY ALL)
    USING (item_id)
    WHERE median_quantity > 0 AND total_quantity > 100 * median_quantity"""

DUPLICATION_DAMAGE_SQL = f"""
    SELECT top_player_id AS player_id, item_id, count(*) AS spike_count,
           min(minute_window) AS first_minute, max(minute_window) AS last_minute,
           sum(least(total_quantity - median_quantity, top_player_quantity)) AS excess_quantity,
           median_price, excess_quantity * median_price AS excess_value
    FROM ({VOLUME_SPIKES_SQL})
    JOIN (SELECT item_id, median(price_per_item) AS median_price FROM game_events GROUP BY ALL)
    USING (item_id)
    WHERE top_player_quantity > 0 GROUP BY top_player_id, item_id, median_price"""

ITEM_SUPPLY_BALANCE_SQL = """
    WITH days AS (
        SELECT item_id, event_timestamp::DATE AS event_day,
               sum(CASE WHEN event_type = 'destroy' THEN 0 ELSE quantity END)::BIGINT AS created,
               sum(CASE WHEN event_type = 'destroy' THEN quantity ELSE 0 END)::BIGINT AS destroyed
        FROM game_events
        WHERE event_type IN ('mine', 'loot', 'craft', 'destroy')
          AND item_id IS NOT NULL AND event_timestamp IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL),
    carried AS (
        SELECT *, (SELECT coalesce(sum(created - destroyed), 0) FROM days earlier
                   WHERE earlier.item_id = days.item_id AND earlier.event_day < days.event_day)
                  AS opening
        FROM days)
    SELECT * EXCLUDE (opening), (opening + created - destroyed)::BIGINT AS supply,
           CASE WHEN opening > 0 THEN (created - destroyed) / opening END AS supply_growth
    FROM carried"""

PRICE_DUMPS_SQL = """
    SELECT player_id, item_id, count(*) AS dump_events,
           sum(coalesce(quantity, 0))::BIGINT AS dumped_quantity, median_price,
           sum(coalesce(quantity, 0) * (median_price - price_per_item)) AS value_given
    FROM game_events
    JOIN (SELECT item_id, median(price_per_item) AS median_price FROM game_events GROUP BY ALL)
    USING (item_id)
    WHERE price_per_item <= 1 AND median_price > 1 AND player_id IS NOT NULL
    GROUP BY ALL"""

MARKET_CONCENTRATION_SQL = f"""
    WITH known AS (
        FROM game_events
        WHERE item_id IS NOT NULL AND location_id IS NOT NULL AND player_id IS NOT NULL),
    by_player AS (
        SELECT item_id, location_id, player_id, count(*) AS events FROM known GROUP BY ALL),
    by_minute AS (
        SELECT item_id, location_id, {MINUTE} AS minute_window, count(DISTINCT player_id) AS players
        FROM known GROUP BY ALL)
    SELECT item_id, location_id, event_count, unique_players, active_minutes, solo_minutes,
           top_player_id, top_events / event_count AS top_player_share
    FROM (
        SELECT item_id, location_id, sum(events)::BIGINT AS event_count, count(*) AS unique_players,
               first(player_id ORDER BY events DESC, player_id) AS top_player_id,
               max(events) AS top_events
        FROM by_player GROUP BY ALL)
    JOIN (
        SELECT item_id, location_id, count(minute_window) AS active_minutes,
               count(minute_window) FILTER (players = 1) AS solo_minutes
        FROM by_minute GROUP BY ALL)
    USING (item_id, location_id)"""
