"""SQL equivalents of the autoencoder scoring jobs."""

from gamewatch.plans.behavior_clusters_sql import BOT_CLUSTER_PLAYERS_SQL
from gamewatch.plans.network_training_sql import HISTORY_ERRORS
from gamewatch.plans.rate_rule_sql import BAN_LIST_SQL, RATE_BANDS_SQL
from gamewatch.plans.shared_sql import (
    ASSIGNED_ITEM_MINUTES,
    DISTINCT_REQUESTS,
    FEATURE_NAMES,
    IS_HISTORY,
    SERVING_MEANS,
    SERVING_STDS,
    distance_flags,
    with_verdict,
    peaks,
    player_minutes,
    same,
    with_vector,
)

ALL_PLAYER_VERDICTS_SQL = f"""
    SELECT player_id, minute_window, apm, volume, apm_ratio, anomaly_score, verdict
    FROM {with_verdict(peaks())}"""

PLAYER_LOOKUP_VERDICTS_SQL = f"""
    SELECT lookup_id, player_id, minute_window, apm, volume, apm_ratio, anomaly_score,
           coalesce(verdict, 'NOT_FOUND') AS verdict
    FROM player_lookups LEFT JOIN ({ALL_PLAYER_VERDICTS_SQL}) USING (player_id)"""

PLAYER_LOOKUP_LATEST_VERDICTS_SQL = f"""
    SELECT lookup_id, requested_at, asked.player_id, minute_window, apm, volume, apm_ratio,
           anomaly_score, coalesce(verdict, 'NOT_FOUND') AS verdict
    FROM player_lookups asked
    LEFT JOIN {with_verdict(player_minutes())} played
      ON asked.player_id = played.player_id AND minute_window + INTERVAL 1 MINUTE <= requested_at
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY minute_window DESC) = 1"""

REQUEST_VERDICTS_SQL = f"""
    SELECT request_id, x[1] AS apm, x[2] AS volume, 27.8::DOUBLE AS baseline_apm,
           50000::DOUBLE AS baseline_volume, anomaly_score, 10::DOUBLE AS threshold, verdict
    FROM {with_verdict(DISTINCT_REQUESTS)}"""

REQUEST_RECONSTRUCTION_SQL = f"""
    SELECT request_id, unnest({FEATURE_NAMES}) AS feature, unnest(x) AS observed, unnest(z) AS z,
           unnest(output) AS reconstructed_z,
           unnest(output) * (unnest({SERVING_STDS}) + 1e-6) + unnest({SERVING_MEANS}) AS expected
    FROM {with_verdict(DISTINCT_REQUESTS)}"""

ANOMALY_DRIVER_FEATURES_SQL = f"""
    SELECT player_id, minute_window, mse, {FEATURE_NAMES}[worst] AS driver_feature,
           x[worst] AS driver_value, {SERVING_MEANS}[worst] AS baseline_value,
           squares[worst] / list_sum(squares) AS driver_share
    FROM (
        SELECT *, list_position(squares, list_max(squares)) AS worst
        FROM {with_verdict(player_minutes())})
    WHERE mse > 10"""

MODEL_VERSION_COMPARISON_SQL = f"""
    SELECT verdict_v1, verdict_v2, count(player_id) AS player_minutes,
           count(DISTINCT player_id) AS players, avg(mse_v1) AS mean_mse_v1,
           avg(mse_v2) AS mean_mse_v2
    FROM (VALUES ('NORMAL', 'NORMAL'), ('NORMAL', 'ANOMALY'), ('ANOMALY', 'NORMAL'),
                 ('ANOMALY', 'ANOMALY')) pairs(verdict_v1, verdict_v2)
    LEFT JOIN (
        SELECT a.player_id, a.verdict AS verdict_v1, b.verdict AS verdict_v2, a.mse AS mse_v1,
               b.mse AS mse_v2
        FROM {with_verdict(player_minutes())} a JOIN {with_verdict(player_minutes(), "autoencoder_v2")} b
          ON {same("a", "b", "player_id, minute_window")}
    ) USING (verdict_v1, verdict_v2)
    GROUP BY ALL"""

SERVING_SCALER_DRIFT_SQL = f"""
    SELECT event_day, {FEATURE_NAMES}[i] AS feature, count(*) AS player_minutes, avg(x[i]) AS mean,
           stddev_pop(x[i]) AS std, (mean - {SERVING_MEANS}[i]) / {SERVING_STDS}[i] AS mean_shift,
           std / {SERVING_STDS}[i] AS std_ratio
    FROM (
        SELECT minute_window::DATE AS event_day, x, unnest([1, 2, 3, 4]) AS i
        FROM {with_vector(player_minutes())} WHERE minute_window IS NOT NULL)
    GROUP BY event_day, i"""

RULE_MODEL_AGREEMENT_SQL = f"""
    SELECT band, verdict, count(player_id) AS player_minutes, count(DISTINCT player_id) AS players
    FROM (SELECT band, unnest(['NORMAL', 'ANOMALY']) AS verdict
          FROM (VALUES ('normal'), ('high_skill'), ('ban')) bands(band))
    LEFT JOIN (
        SELECT a.player_id, band, verdict
        FROM {with_verdict(player_minutes())} a
        JOIN (SELECT player_id, minute_window, arg_max(band, actions_per_minute) AS band
              FROM ({RATE_BANDS_SQL}) GROUP BY ALL) b
          ON {same("a", "b", "player_id, minute_window")}
    ) USING (band, verdict)
    GROUP BY ALL"""

CLUSTER_NETWORK_AGREEMENT_SQL = f"""
    WITH assigned AS MATERIALIZED (FROM {ASSIGNED_ITEM_MINUTES} WHERE {IS_HISTORY}),
    by_network AS (SELECT *, mse > quantile_cont(mse, 0.99) OVER () AS odd FROM ({HISTORY_ERRORS}))
    SELECT centroid_id, count(*) AS member_count, count(*) FILTER (is_anomaly) AS distance_flags,
           count(*) FILTER (odd) AS network_flags,
           count(*) FILTER (is_anomaly AND odd) AS shared_flags
    FROM {distance_flags("assigned")} a
    JOIN by_network b ON {same("a", "b", "item_id, location_id, minute_window")}
    GROUP BY ALL"""

PLAYER_RISK_BOARD_SQL = f"""
    SELECT *, rule_flag::INT + cluster_flag::INT + network_flag::INT AS flag_count
    FROM (
        SELECT player_id, count(*) AS event_count,
               coalesce(player_id IN (SELECT player_id FROM ({BAN_LIST_SQL})), false) AS rule_flag,
               player_id IN (SELECT player_id FROM ({BOT_CLUSTER_PLAYERS_SQL})) AS cluster_flag,
               player_id IN (SELECT player_id FROM ({ALL_PLAYER_VERDICTS_SQL})
                             WHERE verdict = 'ANOMALY') AS network_flag
        FROM game_events WHERE player_id IS NOT NULL GROUP BY player_id)"""
