"""Jobs that analyse game-wide activity per minute and drill down into outlier cluster events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.operators import explore
from gamewatch.operators.attribution import cluster_events, highest_volume_cluster
from gamewatch.operators.cluster_profiles import summarize_clusters
from gamewatch.operators.clustering import (
    assign_clusters,
    cluster_members,
    evaluate_clusters,
    quality_table,
)
from gamewatch.operators.features import (
    game_minute_stats,
    aggregate_events,
    with_minute_window,
)
from gamewatch.operators.kmeans import CLUSTER_COUNT, fit_kmeans
from gamewatch.plans.inputs import ACTIVITY_MODEL, GameData, Source
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import ACTIVITY_FEATURES, CATEGORY_COLUMNS
from gamewatch.sources.scratch import materialize


def minute_quantity_histogram(
    spark: SparkSession, source: Source, *, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of the volume per minute."""
    minutes = aggregate_events(
        with_minute_window(GameData(spark, source).events()), ["minute_window"]
    )
    histogram = explore.histogram(minutes, "total_quantity", bins)
    return histogram.withColumnRenamed("row_count", "minute_count")


def activity_cluster_study(
    spark: SparkSession,
    source: Source,
    *,
    k: int = CLUSTER_COUNT,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the minutes by volume and player count, and save the cluster assignments.

    The model is saved, and its quality metrics and cluster summaries are written as reports.
    """
    workspace = Workspace(spark, output_dir)
    minute_features = materialize(
        _compute_minute_features(GameData(spark, source).events())
    )
    fitted_model = fit_kmeans(minute_features, ACTIVITY_FEATURES, k, seed=seed)
    model = workspace.save_model(fitted_model, ACTIVITY_MODEL)
    workspace.report(quality_table(spark, model), "activity_model_quality")
    predictions = workspace.save_table(
        assign_clusters(minute_features, model), "study_predictions"
    )
    workspace.report(
        summarize_clusters(predictions, ACTIVITY_FEATURES), "activity_clusters"
    )
    return predictions


def minute_cluster_predictions(
    spark: SparkSession,
    source: Source,
    *,
    model: str = ACTIVITY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each minute to a cluster using a stored activity model, and save the result."""
    predictions = _assign_minute_clusters(GameData(spark, source), model)
    return Workspace(spark, output_dir).save_table(
        predictions, "minute_cluster_predictions"
    )


def cluster_evaluation(
    spark: SparkSession, source: Source, *, model: str = ACTIVITY_MODEL
) -> DataFrame:
    """Evaluate a stored activity model against the event log."""
    data = GameData(spark, source)
    metrics = evaluate_clusters(
        _compute_minute_features(data.events()), data.cluster_model(model)
    )
    return metrics.withColumnRenamed("row_count", "minute_count")


def cluster_summary(
    spark: SparkSession, source: Source, *, model: str = ACTIVITY_MODEL
) -> DataFrame:
    """Summarise the per-minute volume and player count of each activity cluster."""
    assigned = materialize(_assign_minute_clusters(GameData(spark, source), model))
    summary = summarize_clusters(assigned, ACTIVITY_FEATURES)
    return summary.withColumnRenamed("member_count", "minute_count")


def cluster_density_grid(
    spark: SparkSession, source: Source, *, model: str = ACTIVITY_MODEL, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of volume and player count per activity cluster, for plotting."""
    assigned = _assign_minute_clusters(GameData(spark, source), model)
    grid = explore.density_grid(assigned, *ACTIVITY_FEATURES, bins, by=["centroid_id"])
    return grid.toDF("centroid_id", "quantity_bin", "players_bin", "minute_count")


def outlier_cluster_events(
    spark: SparkSession, source: Source, *, model: str = ACTIVITY_MODEL
) -> DataFrame:
    """Return all raw events from the minutes in the highest-volume activity cluster."""
    data = GameData(spark, source)
    events = data.events()
    cluster_model = data.cluster_model(model)
    assigned = materialize(
        assign_clusters(_compute_minute_features(events), cluster_model)
    )
    outlier_cluster = highest_volume_cluster(assigned, cluster_model)
    return cluster_events(events, cluster_members(assigned, outlier_cluster))


def outlier_value_counts(
    spark: SparkSession, source: Source, *, model: str = ACTIVITY_MODEL
) -> DataFrame:
    """Count the highest-volume cluster's events by player, by item and by event type."""
    events = outlier_cluster_events(spark, source, model=model)
    return explore.value_counts(events, CATEGORY_COLUMNS)


def outlier_quantity_summary(
    spark: SparkSession, source: Source, *, model: str = ACTIVITY_MODEL
) -> DataFrame:
    """Compare quantity statistics between the highest-volume cluster's events and all events."""

    def describe(population: str, events: DataFrame) -> DataFrame:
        return explore.describe_column(events).select(
            F.lit(population).alias("population"), "*"
        )

    outliers = materialize(
        outlier_cluster_events(spark, source, model=model).select("quantity")
    )
    all_events = GameData(spark, source).events()
    return describe("outlier", outliers).unionByName(describe("all", all_events))


def outlier_cluster_drilldown(
    spark: SparkSession,
    source: Source,
    *,
    model: str = ACTIVITY_MODEL,
    top: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top player-item pairs by total quantity in the highest-volume activity cluster.

    The cluster assignments are saved as a table, and the value counts and the quantity summary of
    the cluster's events are written as reports.
    """
    data = GameData(spark, source)
    workspace = Workspace(spark, output_dir)
    all_events = data.events()
    cluster_model = data.cluster_model(model)
    assigned = assign_clusters(_compute_minute_features(all_events), cluster_model)
    predictions = workspace.save_table(assigned, "drilldown_predictions")
    outlier_cluster = highest_volume_cluster(predictions, cluster_model)
    events = materialize(
        cluster_events(all_events, cluster_members(predictions, outlier_cluster))
    )

    workspace.report(
        explore.value_counts(events, CATEGORY_COLUMNS), "outlier_value_counts"
    )
    workspace.report(explore.describe_column(events), "outlier_quantities")
    centroid_id = (
        F.lit(outlier_cluster and outlier_cluster.id).cast("long").alias("centroid_id")
    )
    top_pairs = explore.top_player_items(events, top)
    return top_pairs.select(
        "pair_rank", centroid_id, *top_pairs.drop("pair_rank").columns
    )


def _compute_minute_features(events: DataFrame) -> DataFrame:
    return game_minute_stats(events).select("minute_window", *ACTIVITY_FEATURES)


def _assign_minute_clusters(data: GameData, model: str) -> DataFrame:
    return assign_clusters(
        _compute_minute_features(data.events()), data.cluster_model(model)
    )
