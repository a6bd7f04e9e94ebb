"""Reference SQL for the jobs that score with the stored behaviour model."""

from gamewatch.plans.rate_rule_sql import BAN_LIST_SQL
from gamewatch.plans.shared_sql import (
    ASSIGNED_ITEM_MINUTES,
    FEATURE_LIST,
    FEATURE_NAMES,
    MINUTE,
    distance_flags,
    same,
    with_vector,
)

_CLUSTERS_CTE = f"""
    WITH assigned AS MATERIALIZED {ASSIGNED_ITEM_MINUTES},
    clusters AS (
        SELECT *, (SELECT count(*) FROM assigned a WHERE a.centroid_id = c.centroid_id) AS members
        FROM (
            SELECT centroid_id,
                   max(numerical_value) FILTER (feature = 'transaction_count') AS rate,
                   max(numerical_value) FILTER (feature = 'total_quantity') AS volume,
                   max(numerical_value) FILTER (feature = 'unique_players') AS players,
                   max(numerical_value) FILTER (feature = 'avg_price') AS price
            FROM model_centroids WHERE model_name = 'item_behavior' GROUP BY ALL) c),
    normal AS (FROM clusters ORDER BY members DESC, centroid_id LIMIT 1),
    bot_like AS (
        FROM clusters WHERE players <= 1.5 AND rate > (SELECT rate FROM normal)
        ORDER BY rate DESC, centroid_id LIMIT 1),
    flagged AS (SELECT * EXCLUDE (cutoff) FROM {distance_flags("assigned")}),
    clustered_events AS (
        SELECT e.*, f.unique_players, f.centroid_id, f.normalized_distance, f.is_anomaly
        FROM (SELECT *, {MINUTE} AS minute_window FROM game_events) e
        JOIN flagged f ON {same("e", "f", "item_id, location_id, minute_window")})"""

_ITEM_MINUTE_COUNT = "count(DISTINCT (item_id, location_id, minute_window))"

ANALYST_BRIEFING_SQL = f"""{_CLUSTERS_CTE}
    SELECT row_number() OVER (ORDER BY actions_per_minute DESC, player_id NULLS LAST,
                              item_id NULLS LAST, minute_window NULLS LAST)::INT AS suspect_rank,
           player_id, item_id, strftime(minute_window, '%Y-%m-%d %H:%M:%S') AS time_window,
           actions_per_minute, (SELECT centroid_id FROM normal) AS normal_centroid_id,
           (SELECT rate FROM normal) AS normal_apm,
           actions_per_minute / (SELECT nullif(rate, 0) FROM normal) AS apm_ratio
    FROM ({BAN_LIST_SQL}) QUALIFY suspect_rank <= 5"""

CENTROID_PROFILE_ROLES_SQL = f"""{_CLUSTERS_CTE}
    SELECT centroid_id, members AS member_count, round(rate, 1) AS avg_transactions_per_min,
           round(players, 1) AS avg_unique_players, round(volume) AS avg_quantity,
           round(price, 2) AS avg_price,
           centroid_id IN (SELECT centroid_id FROM normal) AS is_normal,
           row_number() OVER (ORDER BY volume DESC, centroid_id) = 1 AS is_volume_outlier,
           centroid_id IN (SELECT centroid_id FROM bot_like) AS is_bot_like
    FROM clusters"""

DISTANCE_ANOMALIES_SQL = f"{_CLUSTERS_CTE} SELECT * FROM flagged"

TOP_ANOMALIES_SQL = f"""{_CLUSTERS_CTE}
    SELECT row_number() OVER (ORDER BY normalized_distance DESC, item_id NULLS LAST,
                              location_id NULLS LAST, minute_window NULLS LAST)::INT
               AS anomaly_rank,
           * EXCLUDE (distance, is_anomaly)
    FROM flagged QUALIFY anomaly_rank <= 20"""

DISTANCE_ANOMALY_REASONS_SQL = f"""{_CLUSTERS_CTE}
    SELECT item_id, location_id, minute_window, centroid_id, normalized_distance, feature,
           coalesce(raw, mean) AS value, numerical_value AS centroid_value,
           pow((value - centroid_value) / std / distance, 2) AS share
    FROM (
        SELECT *, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_LIST}]::DOUBLE[]) AS raw
        FROM flagged WHERE is_anomaly)
    JOIN (FROM model_centroids JOIN model_scalers USING (model_name, feature)
          WHERE model_name = 'item_behavior') USING (centroid_id, feature)
    QUALIFY row_number() OVER (
        PARTITION BY item_id, location_id, minute_window
        ORDER BY share DESC, list_position({FEATURE_NAMES}, feature)) = 1"""

NORMAL_CLUSTER_BASELINE_SQL = f"""{_CLUSTERS_CTE}
    SELECT feature, centroid_id, count(*) AS member_count, avg(value) AS mean,
           coalesce(nullif(stddev_pop(value), 0), 1) AS std
    FROM (
        SELECT centroid_id, unnest({FEATURE_NAMES}) AS feature, unnest(x) AS value
        FROM {with_vector("assigned")} WHERE centroid_id IN (SELECT centroid_id FROM normal))
    GROUP BY ALL"""

DAILY_CLUSTER_DRIFT_SQL = f"""{_CLUSTERS_CTE},
    dated AS (
        SELECT *, minute_window::DATE AS event_day FROM assigned WHERE minute_window IS NOT NULL)
    SELECT event_day, id AS centroid_id, count(*) FILTER (dated.centroid_id = id) AS member_count,
           member_count / count(*) AS day_share,
           (SELECT avg((d.centroid_id = id)::INT) FROM dated d) AS overall_share,
           avg(distance * distance) FILTER (dated.centroid_id = id) AS mean_squared_distance
    FROM (SELECT *, unnest((SELECT list(centroid_id) FROM clusters)) AS id FROM dated) dated
    GROUP BY event_day, id"""

BOT_CLUSTER_PLAYERS_SQL = f"""{_CLUSTERS_CTE}
    SELECT player_id, {_ITEM_MINUTE_COUNT} AS item_minutes, count(*) AS event_count,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM clustered_events
    WHERE player_id IS NOT NULL AND centroid_id IN (SELECT centroid_id FROM bot_like)
    GROUP BY ALL"""

ANOMALY_PLAYER_ATTRIBUTION_SQL = f"""{_CLUSTERS_CTE}
    SELECT player_id, {_ITEM_MINUTE_COUNT} AS flagged_item_minutes,
           {_ITEM_MINUTE_COUNT} FILTER (unique_players = 1) AS solo_item_minutes,
           count(*) AS flagged_events, max(normalized_distance) AS max_normalized_distance
    FROM clustered_events WHERE player_id IS NOT NULL AND is_anomaly GROUP BY ALL"""

CLUSTER_EVENT_TYPE_MIX_SQL = f"""{_CLUSTERS_CTE}
    SELECT centroid_id, event_type, count(*) AS event_count,
           sum(quantity)::BIGINT AS total_quantity,
           count(*) / sum(count(*)) OVER (PARTITION BY centroid_id) AS cluster_share
    FROM clustered_events GROUP BY centroid_id, event_type"""
