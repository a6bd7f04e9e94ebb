"""Reference SQL for the jobs that score with deployed models."""

from gamewatch.plans.shared_sql import (
    ASSIGNED_ITEM_MINUTES,
    DISTINCT_REQUESTS,
    distance_flags,
    with_verdict,
)

MODEL_DEPLOYMENT_SQL = f"""
    SELECT request_id, 'autoencoder_v2' AS model_name, mse, verdict
    FROM {with_verdict(DISTINCT_REQUESTS, "autoencoder_v2")}"""

SQL_ANOMALY_RANKING_SQL = f"""
    WITH assigned AS MATERIALIZED {ASSIGNED_ITEM_MINUTES}
    SELECT * EXCLUDE (distance, cutoff), row_number() OVER (
        ORDER BY normalized_distance DESC, item_id NULLS LAST, location_id NULLS LAST,
                 minute_window NULLS LAST) AS anomaly_rank
    FROM {distance_flags("assigned")}"""
