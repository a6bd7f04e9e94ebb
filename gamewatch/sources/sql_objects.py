"""Expose features and cluster models to analysts as SQL views and functions.

Both are stored in the catalog as plain Spark SQL, so any session can use them without this package.
"""

from pyspark.sql import DataFrame, SparkSession

from gamewatch.functions.sql_text import sql_double, sql_name, quote_qualified_name
from gamewatch.models import Cluster, ClusterModel
from gamewatch.sources.catalog import ensure_parent_schema
from gamewatch.sources.tables import is_path, resolve_parquet_path, read_events

_ITEM_MINUTES = """
    SELECT item_id, location_id, date_trunc('MINUTE', event_timestamp) AS minute_window,
           count(*) AS transaction_count, sum(quantity) AS total_quantity,
           count(DISTINCT player_id) AS unique_players, avg(price_per_item) AS avg_price
    FROM {events} GROUP BY ALL"""


def create_feature_view(
    spark: SparkSession, view_name: str, location: str
) -> DataFrame:
    """Create or replace a view of item-minute features over the event log at ``location``.

    ``view_name`` has the form ``schema.view``. The view is not materialized, so it always reflects
    the current log.
    """
    read_events(spark, location)
    source_table = location
    if is_path(location):
        source_table = f"parquet.{sql_name(resolve_parquet_path(spark, location))}"
    ensure_parent_schema(spark, view_name)
    query = _ITEM_MINUTES.format(events=source_table)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_qualified_name(view_name)} AS {query}")
    return spark.table(view_name)


def create_cluster_function(
    spark: SparkSession, function_name: str, model: ClusterModel
) -> str:
    """Create or replace a SQL UDF, named ``schema.function``, that scores a vector with ``model``.

    The UDF takes the model's features in order and returns a struct of ``distance``,
    ``centroid_id`` and ``normalized_distance`` (null if the model has no radii). If the model has
    a cutoff, the struct also includes ``is_anomaly``. Returns an example SQL call.
    """
    parameters = ", ".join(f"{sql_name(feature)} DOUBLE" for feature in model.features)
    candidates = ", ".join(_candidate_sql(model, cluster) for cluster in model.clusters)
    ensure_parent_schema(spark, function_name)
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {quote_qualified_name(function_name)}({parameters}) "
        f"RETURN array_min(array({candidates}))"
    )
    return f"{function_name}({', '.join(model.features)})"


def _candidate_sql(model: ClusterModel, cluster: Cluster) -> str:
    """Build the SQL struct expression that scores a vector against one cluster.

    Uses the same arithmetic as ``assign_clusters`` so that both agree on scores at the cutoff.
    """
    scaler = model.scaler
    constants = (scaler.means, scaler.scales, scaler.standardize(cluster.centroid))
    squared_diffs = [
        f"pow(coalesce(nanvl(({sql_name(feature)} - {mean}) / {scale}, 0D), 0D) - {center}, 2)"
        for feature, mean, scale, center in zip(
            model.features, *(map(sql_double, values) for values in constants)
        )
    ]
    distance = f"sqrt({' + '.join(squared_diffs)})"
    normalized = (
        f"{distance} / {'NULL' if cluster.radius is None else sql_double(cluster.unit)}"
    )
    fields = dict(
        distance=distance, centroid_id=f"{cluster.id}L", normalized_distance=normalized
    )
    if model.cutoff is not None:
        fields["is_anomaly"] = f"{normalized} > {sql_double(model.cutoff)}"
    return (
        f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in fields.items())})"
    )
