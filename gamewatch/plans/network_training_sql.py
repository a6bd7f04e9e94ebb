"""SQL equivalents of the training data preparation and autoencoder calibration jobs."""

from gamewatch.plans.shared_sql import (
    FEATURE_NAMES,
    HISTORY_END,
    IS_HISTORY,
    item_minutes,
    with_reconstruction,
    with_vector,
)

_HISTORY_CTE = f"""
    WITH vectors AS MATERIALIZED {with_vector(item_minutes())},
    scaler AS (
        SELECT feature, ordinal, avg(value) AS mean,
               coalesce(nullif(stddev_pop(value), 0), 1) AS std, count(*) AS training_rows
        FROM (
            SELECT unnest({FEATURE_NAMES}) AS feature, unnest([1, 2, 3, 4]) AS ordinal,
                   unnest(x) AS value
            FROM vectors WHERE {IS_HISTORY})
        GROUP BY ALL),
    scaled AS (
        SELECT vectors.*, [(x[i] - means[i]) / stds[i] FOR i IN [1, 2, 3, 4]] AS z
        FROM vectors
        JOIN (SELECT list(mean ORDER BY ordinal) AS means, list(std ORDER BY ordinal) AS stds
              FROM scaler) ON means IS NOT NULL),
    errors AS {with_reconstruction("scaled")},
    history_errors AS (FROM errors WHERE {IS_HISTORY})"""

FEATURE_SCALER_SQL = f"{_HISTORY_CTE} SELECT * FROM scaler"

TRAINING_MATRIX_SQL = f"""{_HISTORY_CTE}
    SELECT item_id, location_id, minute_window, z[1] AS z_transaction_count,
           z[2] AS z_total_quantity, z[3] AS z_unique_players, z[4] AS z_avg_price
    FROM scaled WHERE {IS_HISTORY}"""

HISTORY_ERRORS = f"""{_HISTORY_CTE}
    SELECT item_id, location_id, minute_window, mse FROM history_errors"""

ERROR_THRESHOLD_SQL = f"""{_HISTORY_CTE}
    SELECT count(*) AS history_rows, avg(mse) AS mean_mse, max(mse) AS max_mse,
           quantile_cont(mse, 0.99) AS threshold
    FROM history_errors"""

HOLDOUT_ANOMALIES_SQL = f"""{_HISTORY_CTE}
    SELECT *, mse > threshold AS is_anomaly
    FROM (
        SELECT item_id, location_id, minute_window, mse,
               (SELECT quantile_cont(mse, 0.99) FROM history_errors) AS threshold
        FROM errors WHERE minute_window >= {HISTORY_END})"""

NIGHTLY_RECALIBRATION_SQL = f"""
    WITH vectors AS MATERIALIZED (
        SELECT x, minute_window::DATE AS day FROM {with_vector(item_minutes())}),
    in_runs AS MATERIALIZED (
        SELECT x, run_day, day < run_day AS is_history
        FROM vectors JOIN (SELECT DISTINCT day AS run_day FROM vectors) ON day <= run_day),
    scalers AS (
        SELECT run_day, list(mean ORDER BY ordinal) AS means, list(std ORDER BY ordinal) AS stds
        FROM (
            SELECT run_day, ordinal, avg(value) AS mean,
                   coalesce(nullif(stddev_pop(value), 0), 1) AS std
            FROM (SELECT run_day, unnest([1, 2, 3, 4]) AS ordinal, unnest(x) AS value
                  FROM in_runs WHERE is_history)
            GROUP BY ALL)
        GROUP BY ALL),
    scaled AS (
        SELECT run_day, is_history, [(x[i] - means[i]) / stds[i] FOR i IN [1, 2, 3, 4]] AS z
        FROM in_runs JOIN scalers USING (run_day)),
    errors AS MATERIALIZED (SELECT run_day, is_history, mse FROM {with_reconstruction("scaled")})
    SELECT run_day, history_rows, threshold, count(*) AS scored_rows, avg(mse) AS mean_mse,
           count(*) FILTER (mse > threshold) AS anomaly_rows
    FROM errors
    JOIN (SELECT run_day, count(*) AS history_rows, quantile_cont(mse, 0.99) AS threshold
          FROM errors WHERE is_history GROUP BY ALL) USING (run_day)
    WHERE NOT is_history GROUP BY ALL"""
