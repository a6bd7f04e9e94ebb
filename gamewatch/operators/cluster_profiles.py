"""Reporting tables for profiling clusters and monitoring cluster drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamewatch.functions.numeric import population_std, stable_mean
from gamewatch.functions.sql_text import sql_name
from gamewatch.functions.structs import explode_rows
from gamewatch.functions.time import utc_date
from gamewatch.models import Cluster, ClusterModel
from gamewatch.operators.quantiles import compute_grouped_quantiles
from gamewatch.operators.ranking import descending_order
from gamewatch.operators.rates import RATE_COLUMN
from gamewatch.operators.scaling import build_feature_matrix
from gamewatch.schema import FEATURES
from gamewatch.sources.literals import create_local_df

# Maps each feature to its profile column name and number of decimal places.
PROFILE_COLUMNS = {
    "transaction_count": ("avg_transactions_per_min", 1),
    "unique_players": ("avg_unique_players", 1),
    "total_quantity": ("avg_quantity", 0),
    "avg_price": ("avg_price", 2),
}


def centroids(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Return the unscaled coordinate, scaler statistics and cluster size per cluster and feature."""
    scaler = model.scaler
    rows = [
        (cluster.id, *feature_stats, cluster.size)
        for cluster in model.clusters
        for feature_stats in zip(
            model.features, cluster.centroid, scaler.means, scaler.stds
        )
    ]
    feature_schema = "feature string, numerical_value double, mean double, std double"
    return create_local_df(
        spark, rows, f"centroid_id bigint, {feature_schema}, member_count bigint"
    )


def centroid_table(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Return one row per cluster with its unscaled coordinates, ``member_count`` and ``radius``."""
    rows = [(c.id, *c.centroid, c.size, c.radius) for c in model.clusters]
    return create_local_df(
        spark, rows, f"{_centroid_schema(model.features)}, radius double"
    )


def centroid_shifts(
    spark: SparkSession, old_model: ClusterModel, new_model: ClusterModel
) -> DataFrame:
    """Return each ``new_model`` centroid and its standardised shift from ``old_model``."""
    pairs = zip(old_model.clusters, new_model.clusters, strict=True)
    rows = [
        (new.id, *new.centroid, new.size, new_model.distance(old, new))
        for old, new in pairs
    ]
    return create_local_df(
        spark, rows, f"{_centroid_schema(new_model.features)}, moved_distance double"
    )


def centroid_profile(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Return the centroids rounded for display, in descending order of activity."""
    return _format_profile(centroid_table(spark, model), model.features)


def pivot_centroid_profile(long_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot one model's ``centroids`` output into the ``centroid_profile`` format."""
    by_cluster = long_df.groupBy("centroid_id", "member_count")
    return _format_profile(
        by_cluster.pivot("feature", list(features)).max("numerical_value"), features
    )


def _format_profile(wide_df: DataFrame, features: Sequence[str]) -> DataFrame:
    display_cols = {
        name: F.round(feature, decimals).alias(name)
        for feature, (name, decimals) in PROFILE_COLUMNS.items()
        if feature in features
    }
    profile_df = wide_df.select("centroid_id", "member_count", *display_cols.values())
    return profile_df.coalesce(1).orderBy(
        *descending_order(next(iter(display_cols)), ["centroid_id"])
    )


def cluster_roles(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Return a measured model's profile with normal, volume-outlier and bot-like cluster flags."""

    def is_cluster(cluster: Cluster | None) -> Column:
        return F.col("centroid_id") == cluster.id if cluster else F.lit(False)

    return centroid_profile(spark, model).withColumns(
        {
            "is_normal": is_cluster(model.normal_cluster()),
            "is_volume_outlier": is_cluster(model.volume_outlier()),
            "is_bot_like": is_cluster(model.bot_like_cluster()),
        }
    )


def compare_cluster_counts(
    spark: SparkSession,
    models: Mapping[int, ClusterModel],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return centroids and quality metrics for each model with exactly ``k`` clusters (``k >= 2``).

    ``is_best`` marks the model with the lowest Davies-Bouldin index; ties go to the smallest ``k``.
    """
    valid_models = {
        k: model for k, model in sorted(models.items()) if len(model.clusters) == k > 1
    }
    best_k = min(
        valid_models, key=lambda k: valid_models[k].davies_bouldin_index(), default=None
    )
    rows = []
    for k, model in valid_models.items():
        metrics = (
            model.mean_squared_distance(),
            model.davies_bouldin_index(),
            k == best_k,
        )
        rows += [(k, c.id, *c.centroid, c.size, *metrics) for c in model.clusters]
    return create_local_df(
        spark,
        rows,
        f"k int, {_centroid_schema(features)}, mean_squared_distance double, "
        "davies_bouldin_index double, is_best boolean",
    )


def explain_suspects(suspects_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Compare each suspect's action rate with that of the measured model's normal cluster."""
    normal_cluster = model.normal_cluster()
    normal_apm = F.lit(model.coordinate(normal_cluster, "transaction_count"))
    return suspects_df.withColumns(
        {
            "normal_centroid_id": F.lit(normal_cluster.id).cast("long"),
            "normal_apm": normal_apm,
            "apm_ratio": F.try_divide(RATE_COLUMN, normal_apm),
        }
    )


def summarize_clusters(assigned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``member_count`` and each column's mean, median, min and max per non-empty cluster.

    ``assigned_df`` is scanned twice, so materialise it if it is expensive to compute.
    """
    long_df = assigned_df.unpivot("centroid_id", list(columns), "feature", "value")
    medians_df = (
        compute_grouped_quantiles(
            long_df, ["centroid_id", "feature"], "value", {"median": 0.5}
        )
        .groupBy("centroid_id")
        .agg(
            *[
                F.max(F.when(F.col("feature") == c, F.col("median"))).alias(
                    f"{c}_median"
                )
                for c in columns
            ]
        )
    )
    agg_fns = {"mean": F.avg, "min": F.min, "max": F.max}
    stats_df = assigned_df.groupBy("centroid_id").agg(
        F.count("*").alias("member_count"),
        *[
            agg_fn(c).alias(f"{c}_{name}")
            for c in columns
            for name, agg_fn in agg_fns.items()
        ],
    )
    return stats_df.join(medians_df, "centroid_id", "left").select(
        "centroid_id",
        "member_count",
        *[f"{c}_{name}" for c in columns for name in ("mean", "median", "min", "max")],
    )


def normal_baseline(
    assigned_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute per-feature serving scaler statistics from the largest cluster, treating nulls as 0."""
    largest_cluster_df = (
        build_feature_matrix(assigned_df, features)
        .groupBy("centroid_id")
        .agg(
            F.count("*").alias("member_count"),
            *[stable_mean(f).alias(f"{f}_mean") for f in features],
            *[population_std(f, if_constant=1.0).alias(f"{f}_std") for f in features],
        )
        .orderBy(*descending_order("member_count", ["centroid_id"]))
        .limit(1)
    )
    feature_rows = explode_rows(
        {"feature": F.lit(f), "mean": F.col(f"{f}_mean"), "std": F.col(f"{f}_std")}
        for f in features
    )
    baseline_df = largest_cluster_df.select("centroid_id", "member_count", feature_rows)
    return baseline_df.select("feature", "centroid_id", "member_count", "mean", "std")


def cluster_drift(assigned_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each cluster's row share and mean squared distance per UTC day, plus its overall share."""
    daily_stats_df = (
        assigned_df.dropna(subset="minute_window")
        .groupBy(utc_date("minute_window").alias("event_day"), "centroid_id")
        .agg(
            F.count("*").alias("members"),
            F.avg(F.col("distance") ** 2).alias("mean_square"),
        )
    )
    # Build one map per day (at most one entry per cluster) so empty clusters also get a row.
    map_entry = F.struct("centroid_id", F.struct("members", "mean_square"))
    daily_df = daily_stats_df.groupBy("event_day").agg(
        F.sum("members").alias("day_rows"),
        F.map_from_entries(F.collect_list(map_entry)).alias("clusters"),
    )
    exploded_ids = F.explode(F.lit(list(model.ids)).cast("array<bigint>"))
    cluster_stats = F.try_element_at("clusters", "centroid_id")
    member_count = F.coalesce(cluster_stats["members"], F.lit(0))
    window = Window.partitionBy("centroid_id")
    return daily_df.withColumn("centroid_id", exploded_ids).select(
        "event_day",
        "centroid_id",
        member_count.alias("member_count"),
        (member_count / F.col("day_rows")).alias("day_share"),
        (F.sum(member_count).over(window) / F.sum("day_rows").over(window)).alias(
            "overall_share"
        ),
        cluster_stats["mean_square"].alias("mean_squared_distance"),
    )


def _centroid_schema(features: Sequence[str]) -> str:
    feature_schema = ", ".join(f"{sql_name(feature)} double" for feature in features)
    return f"centroid_id bigint, {feature_schema}, member_count bigint"
