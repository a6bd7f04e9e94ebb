"""Reference SQL queries for the per-minute activity jobs."""

from gamewatch.plans.feature_store_sql import MINUTE_TOTALS_SQL
from gamewatch.plans.shared_sql import MINUTE, nearest_centroid

_MINUTES = (
    f"(SELECT minute_window, total_quantity, unique_players FROM ({MINUTE_TOTALS_SQL}))"
)

_CLUSTERS_CTE = f"""
    WITH assigned AS MATERIALIZED
        {nearest_centroid(_MINUTES, "minute_activity", "total_quantity, unique_players")},
    coordinates AS (
        FROM model_centroids JOIN model_scalers USING (model_name, feature)
        WHERE model_name = 'minute_activity' AND centroid_id IN (SELECT centroid_id FROM assigned)),
    outlier AS (
        SELECT centroid_id FROM coordinates WHERE feature = 'total_quantity'
        ORDER BY numerical_value DESC, centroid_id LIMIT 1),
    outlier_events AS (
        FROM game_events
        WHERE {MINUTE} IN (SELECT minute_window FROM assigned JOIN outlier USING (centroid_id)))"""


def _bin_sql(column: str) -> str:
    low = f"(min({column}) OVER ())::HUGEINT"
    high = f"max({column}) OVER ()"
    bin_index = f"least(50 * ({column} - {low}) // ({high} - {low}), 49)"
    return f"(CASE WHEN {low} = {high} THEN 25 ELSE {bin_index} END)::INT"


MINUTE_QUANTITY_HISTOGRAM_SQL = f"""
    WITH binned AS (
        SELECT total_quantity AS x, {_bin_sql("total_quantity")} AS bin
        FROM {_MINUTES} WHERE total_quantity IS NOT NULL),
    bins AS (
        SELECT unnest(range(50))::INT AS bin,
               CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END::DOUBLE AS low,
               greatest(max(x) - min(x), 1) / 50 AS width
        FROM binned HAVING count(*) > 0)
    SELECT bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge,
           count(x) AS minute_count
    FROM bins LEFT JOIN binned USING (bin) GROUP BY ALL"""

MINUTE_CLUSTER_PREDICTIONS_SQL = f"{_CLUSTERS_CTE} SELECT * FROM assigned"

CLUSTER_EVALUATION_SQL = f"""{_CLUSTERS_CTE},
    spread AS (
        FROM coordinates
        JOIN (SELECT centroid_id, avg(distance) AS s FROM assigned GROUP BY ALL)
        USING (centroid_id)),
    pairs AS (
        SELECT a.centroid_id AS id, b.centroid_id AS other, any_value(a.s + b.s)
               / sqrt(sum(pow((a.numerical_value - b.numerical_value) / a.std, 2))) AS overlap
        FROM spread a JOIN spread b ON a.feature = b.feature AND a.centroid_id <> b.centroid_id
        GROUP BY ALL)
    SELECT count(*) AS minute_count, count(DISTINCT centroid_id)::INT AS cluster_count,
           (SELECT avg(worst) FROM (SELECT max(overlap) AS worst FROM pairs GROUP BY id))
               AS davies_bouldin_index,
           avg(distance * distance) AS mean_squared_distance
    FROM assigned"""

CLUSTER_SUMMARY_SQL = f"""{_CLUSTERS_CTE}
    SELECT centroid_id, count(*) AS minute_count,
           avg(total_quantity) AS total_quantity_mean,
           median(total_quantity) AS total_quantity_median,
           min(total_quantity) AS total_quantity_min, max(total_quantity) AS total_quantity_max,
           avg(unique_players) AS unique_players_mean,
           median(unique_players) AS unique_players_median,
           min(unique_players) AS unique_players_min, max(unique_players) AS unique_players_max
    FROM assigned GROUP BY ALL"""

CLUSTER_DENSITY_GRID_SQL = f"""{_CLUSTERS_CTE}
    SELECT *, count(*) AS minute_count
    FROM (
        SELECT centroid_id, {_bin_sql("total_quantity")} AS quantity_bin,
               {_bin_sql("unique_players")} AS players_bin
        FROM assigned WHERE total_quantity IS NOT NULL)
    GROUP BY ALL"""

OUTLIER_CLUSTER_EVENTS_SQL = f"{_CLUSTERS_CTE} SELECT * FROM outlier_events"

OUTLIER_VALUE_COUNTS_SQL = f"""{_CLUSTERS_CTE}
    SELECT *, count(*) AS event_count
    FROM (
        SELECT unnest(['player_id', 'item_id', 'event_type']) AS column_name,
               unnest([player_id, item_id::VARCHAR, event_type]) AS column_value
        FROM outlier_events)
    WHERE column_value IS NOT NULL GROUP BY ALL"""

_QUANTITY_SUMMARY = """
    count(quantity) AS quantity_count, avg(quantity) AS quantity_mean,
    stddev_samp(quantity) AS quantity_std, min(quantity) AS quantity_min,
    quantile_cont(quantity, 0.25) AS q25, quantile_cont(quantity, 0.5) AS q50,
    quantile_cont(quantity, 0.75) AS q75, max(quantity) AS quantity_max"""

OUTLIER_QUANTITY_SUMMARY_SQL = f"""{_CLUSTERS_CTE}
    SELECT 'outlier' AS population, {_QUANTITY_SUMMARY} FROM outlier_events
    UNION ALL
    SELECT 'all', {_QUANTITY_SUMMARY} FROM game_events"""

OUTLIER_CLUSTER_DRILLDOWN_SQL = f"""{_CLUSTERS_CTE}
    SELECT row_number() OVER (ORDER BY total_quantity DESC, player_id, item_id)::INT AS pair_rank,
           (SELECT centroid_id FROM outlier) AS centroid_id, *
    FROM (
        SELECT player_id, item_id, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
               count(*) AS event_count
        FROM outlier_events WHERE player_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
    QUALIFY pair_rank <= 5"""
