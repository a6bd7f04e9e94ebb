"""Nearest-centroid assignment and cluster model evaluation.

Distances are Euclidean in the model's standardised feature space. Centroids are inlined as
literals, so assignment needs no join or shuffle and supports streaming DataFrames.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gamewatch.functions.sql_text import sql_double, sql_name
from gamewatch.functions.structs import explode_rows
from gamewatch.models import Cluster, ClusterModel
from gamewatch.operators.scaling import standardize
from gamewatch.sources.literals import create_local_df


def assign_clusters(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the nearest ``centroid_id`` (the lowest ID on a tie) and the ``distance`` to it.

    Missing feature values are imputed with the scaler's mean.
    """
    if not model.clusters:
        return df.selectExpr(
            "*", "bigint(NULL) AS centroid_id", "double(NULL) AS distance"
        )
    return assign_clusters_per_model(df, [model]).drop("model_index")


def assign_clusters_per_model(
    df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Assign clusters for models sharing a scaler, emitting each row once per ``model_index``."""
    distance_exprs, nearest_exprs = [], []
    for index, model in enumerate(models):
        names = [
            f"_square_{index}_{cluster_index}"
            for cluster_index in range(len(model.clusters))
        ]
        distance_exprs += [
            f"{_squared_distance_sql(model, c)} AS {name}"
            for c, name in zip(model.clusters, names)
        ]
        min_expr = f"least({', '.join(names)})" if len(names) > 1 else names[0]
        cases = " ".join(
            f"WHEN {name} THEN {id_}L" for name, id_ in zip(names, model.ids)
        )
        nearest_exprs += [
            f"CASE {min_expr} {cases} END AS _id_{index}",
            f"sqrt({min_expr}) AS _gap_{index}",
        ]
    assignments = explode_rows(
        {
            "model_index": F.lit(i),
            "centroid_id": F.col(f"_id_{i}"),
            "distance": F.col(f"_gap_{i}"),
        }
        for i in range(len(models))
    )
    return (
        standardize(df, models[0].scaler, prefix="_z_")
        .selectExpr("*", *distance_exprs)
        .selectExpr("*", *nearest_exprs)
        .select(*df.columns, assignments)
    )


def member_aggregates() -> list[Column]:
    """Return the ``size``, ``spread`` and ``mean_square`` aggregate expressions for assigned rows."""
    distance = F.col("distance")
    return [
        F.count("*").alias("size"),
        F.avg(distance).alias("spread"),
        F.avg(distance * distance).alias("mean_square"),
    ]


def collect_member_statistics(
    assigned_df: DataFrame, *extra_aggs: Column
) -> dict[int, Row]:
    """Collect ``member_aggregates`` and ``extra_aggs`` per non-empty cluster, keyed by its ID."""
    stats_df = assigned_df.groupBy("centroid_id").agg(*member_aggregates(), *extra_aggs)
    return {row.centroid_id: row for row in stats_df.collect()}


def with_statistics(model: ClusterModel, statistics: dict[int, Row]) -> ClusterModel:
    """Return ``model`` with the sizes, radii and spreads from ``collect_member_statistics``."""

    def apply_statistics(cluster: Cluster) -> Cluster:
        if (stats := statistics.get(cluster.id)) is None:
            return replace(cluster, size=0, radius=0.0, spread=0.0)
        radius = math.sqrt(stats.mean_square)
        return replace(cluster, size=stats.size, radius=radius, spread=stats.spread)

    return ClusterModel(model.scaler, tuple(map(apply_statistics, model.clusters)))


def measure_clusters(assigned_df: DataFrame, model: ClusterModel) -> ClusterModel:
    """Return ``model`` with cluster sizes, radii and spreads computed from ``assigned_df``."""
    return with_statistics(model, collect_member_statistics(assigned_df))


def quality_table(spark: SparkSession, measured_model: ClusterModel) -> DataFrame:
    """Return one row of clustering quality metrics for a measured model; lower is better."""
    metrics = (
        measured_model.davies_bouldin_index(),
        measured_model.mean_squared_distance(),
    )
    return create_local_df(
        spark,
        [(measured_model.member_count, len(measured_model.occupied), *metrics)],
        "row_count bigint, cluster_count int, davies_bouldin_index double, "
        "mean_squared_distance double",
    )


def evaluate_clusters(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Evaluate ``model`` on ``df`` and return its ``quality_table``."""
    return quality_table(
        df.sparkSession, measure_clusters(assign_clusters(df, model), model)
    )


def cluster_members(assigned_df: DataFrame, cluster: Cluster | None) -> DataFrame:
    """Return the rows assigned to ``cluster``, or an empty DataFrame if it is ``None``."""
    return assigned_df.filter(
        F.col("centroid_id") == cluster.id if cluster else F.lit(False)
    )


def _squared_distance_sql(model: ClusterModel, cluster: Cluster) -> str:
    diff_exprs = [
        f"({sql_name('_z_' + feature)} - {sql_double(coordinate)})"
        for feature, coordinate in zip(
            model.features, model.scaler.standardize(cluster.centroid)
        )
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diff_exprs)
