"""Shared fragments of the reference SQL used to verify job results.

The queries target DuckDB with the time zone set to UTC and each input table registered under its
name. They assume the jobs' default options and a run time of 2025-03-17. They favour the most
direct formulation over speed, so that they stay independent of the Spark code they verify.
"""

MINUTE = "date_trunc('minute', event_timestamp)"
HISTORY_END = "TIMESTAMPTZ '2025-03-16 00:00:00+00'"
IS_HISTORY = f"minute_window < {HISTORY_END}"
FEATURE_LIST = "transaction_count, total_quantity, unique_players, avg_price"
FEATURE_NAMES = "['transaction_count', 'total_quantity', 'unique_players', 'avg_price']"

# Per-feature mean and standard deviation of the serving preset.
SERVING_MEANS = "([27.8, 50000, 1, 100000]::DOUBLE[])"
SERVING_STDS = "([10, 20000, 1, 50000]::DOUBLE[])"

EVENTS_WITH_LATE_ARRIVALS = "(FROM game_events UNION ALL FROM late_events)"


def same(left: str, right: str, keys: str) -> str:
    """Build a null-safe join condition on the comma-separated ``keys``."""
    return " AND ".join(
        f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in keys.split(", ")
    )


def item_minutes(events: str = "game_events", grain: str = "minute") -> str:
    """Build a subquery that aggregates features by item, location and time ``grain``."""
    return f"""(
        SELECT item_id, location_id, date_trunc('{grain}', event_timestamp) AS minute_window,
               count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
               count(DISTINCT player_id) AS unique_players, avg(price_per_item) AS avg_price
        FROM {events} GROUP BY ALL)"""


def player_minutes(events: str = "game_events") -> str:
    """Build a subquery that aggregates features by non-null player and minute."""
    return f"""(
        SELECT player_id, {MINUTE} AS minute_window,
               count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
               count(DISTINCT player_id) AS unique_players,
               coalesce(avg(price_per_item), 0) AS avg_price
        FROM {events} WHERE player_id IS NOT NULL GROUP BY ALL)"""


def peaks(events: str = "game_events") -> str:
    """Build a subquery that selects each non-null player's peak minute by transaction count."""
    return f"""(
        FROM {player_minutes(events)}
        QUALIFY row_number() OVER (
            PARTITION BY player_id ORDER BY transaction_count DESC, minute_window NULLS LAST
        ) = 1)"""


def rates(events: str = "game_events") -> str:
    """Build a subquery that counts events by player, item and minute."""
    return f"""(
        SELECT player_id, item_id, {MINUTE} AS minute_window, count(*) AS actions_per_minute
        FROM {events} GROUP BY ALL)"""


def nearest_centroid(relation: str, model_name: str, features: str) -> str:
    """Add each row's nearest ``centroid_id`` in a stored cluster model and its ``distance``."""
    cases = " ".join(
        f"WHEN '{feature}' THEN n.{feature}" for feature in features.split(", ")
    )
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {relation}),
        distances AS (
            SELECT row_id, centroid_id, sqrt(sum(pow(
                (coalesce(CASE feature {cases} END, mean) - mean) / std
                - (numerical_value - mean) / std, 2) ORDER BY feature)) AS distance
            FROM numbered n
            JOIN (FROM model_centroids JOIN model_scalers USING (model_name, feature))
              ON model_name = '{model_name}'
            GROUP BY ALL)
        SELECT * EXCLUDE (row_id) FROM numbered JOIN distances USING (row_id)
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, centroid_id) = 1)"""


def distance_flags(assignments: str, calibration_filter: str = "true") -> str:
    """Add anomaly scores, using the radii and cutoff of rows matching ``calibration_filter``."""
    return f"""(
        WITH radii AS (
            SELECT centroid_id, sqrt(avg(distance * distance)) AS radius
            FROM {assignments} WHERE {calibration_filter} GROUP BY ALL),
        normalized AS MATERIALIZED (
            SELECT * EXCLUDE (radius),
                   distance / if(radius >= 1e-12, radius, 1) AS normalized_distance
            FROM {assignments} LEFT JOIN radii USING (centroid_id))
        SELECT *, normalized_distance > cutoff AS is_anomaly
        FROM (
            SELECT *, (SELECT quantile_cont(normalized_distance, 0.95)
                       FROM normalized WHERE {calibration_filter}) AS cutoff
            FROM normalized))"""


def with_vector(relation: str) -> str:
    """Add the feature vector ``x``, replacing null and NaN with 0."""
    return f"""(
        SELECT *, [CASE WHEN NOT isnan(v) THEN v ELSE 0 END
                   FOR v IN [{FEATURE_LIST}]::DOUBLE[]] AS x
        FROM {relation})"""


def with_serving_scaling(relation: str) -> str:
    """Add the feature vector ``x`` and its standardised form ``z``, using the serving preset."""
    return f"""(
        SELECT *, [(x[i] - {SERVING_MEANS}[i]) / ({SERVING_STDS}[i] + 1e-6)
                   FOR i IN [1, 2, 3, 4]] AS z
        FROM {with_vector(relation)})"""


def with_reconstruction(
    scaled_relation: str, model_name: str = "autoencoder_v1"
) -> str:
    """Add a stored autoencoder's reconstruction of ``z`` as ``output`` and its error as ``mse``."""
    query = f"(SELECT *, z AS output FROM {scaled_relation})"
    for layer in range(1, 7):
        query = f"""(
            SELECT r.* REPLACE (list_transform(
                list_transform(bias, lambda b, j:
                    b + list_sum(list_transform(output, lambda v, i: v * weights[i][j]))),
                lambda v: CASE WHEN activation = 'relu' AND v < 0 THEN 0 ELSE v END) AS output)
            FROM {query} r JOIN model_layers ON model_name = '{model_name}' AND layer = {layer})"""
    return f"""(
        SELECT *, [pow(z[i] - output[i], 2) FOR i IN [1, 2, 3, 4]] AS squares,
               list_sum(squares) / 4 AS mse
        FROM {query})"""


def with_verdict(relation: str, model_name: str = "autoencoder_v1") -> str:
    """Add a stored autoencoder's anomaly score and verdict, using the serving preset."""
    return f"""(
        SELECT *, transaction_count AS apm, coalesce(total_quantity, 0) AS volume,
               x[1] / 27.8 AS apm_ratio, round_even(mse * 100, 0) / 100 AS anomaly_score,
               CASE WHEN mse > 10 THEN 'ANOMALY' ELSE 'NORMAL' END AS verdict
        FROM {with_reconstruction(with_serving_scaling(relation), model_name)})"""


ASSIGNED_ITEM_MINUTES = nearest_centroid(item_minutes(), "item_behavior", FEATURE_LIST)

DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM score_requests)"
