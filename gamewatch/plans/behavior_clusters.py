"""Jobs that score item-minutes with a stored behaviour model and attribute results to players."""

from pyspark.sql import DataFrame, SparkSession

from gamewatch.models import ClusterModel
from gamewatch.operators import anomalies, attribution, cluster_profiles
from gamewatch.operators.anomalies import CONTAMINATION
from gamewatch.operators.clustering import assign_clusters, measure_clusters
from gamewatch.operators.rates import BAN_THRESHOLD, rank_top_violations
from gamewatch.plans.inputs import BEHAVIOR_MODEL, GameData, Source
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import FEATURES
from gamewatch.sources.scratch import materialize


def analyst_briefing(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    threshold: int = BAN_THRESHOLD,
    top: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the top ban-threshold violations alongside the normal cluster's action rate.

    The suspects and the clusters' rates are also written as JSON, for chat and ticketing tools.
    """
    data = GameData(spark, source)
    workspace = Workspace(spark, output_dir)
    cluster_model = _load_model_with_cluster_stats(data, model)
    suspects = materialize(rank_top_violations(data.events(), threshold, top))
    briefing = cluster_profiles.explain_suspects(suspects, cluster_model)
    workspace.report(briefing, "suspects")
    cluster_rates = cluster_profiles.centroid_profile(spark, cluster_model).select(
        "centroid_id", "avg_transactions_per_min", "avg_unique_players"
    )
    workspace.report(cluster_rates, "cluster_rates")
    return briefing


def centroid_profile_roles(
    spark: SparkSession, source: Source, *, model: str = BEHAVIOR_MODEL
) -> DataFrame:
    """Profile clusters, busiest first, and label the normal, bot-like and highest-volume ones."""
    return cluster_profiles.cluster_roles(
        spark, _load_model_with_cluster_stats(GameData(spark, source), model)
    )


def distance_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score item-minutes by centroid distance and flag the top ``contamination`` fraction."""
    data = GameData(spark, source)
    features = data.item_minutes()
    scored = anomalies.detect_anomalies(
        features, data.cluster_model(model), contamination
    )
    return scored.drop("cutoff")


def top_anomalies(
    spark: SparkSession, source: Source, *, model: str = BEHAVIOR_MODEL, top: int = 20
) -> DataFrame:
    """Rank the item-minutes farthest from their centroid, to help detect unknown exploits early."""
    data = GameData(spark, source)
    scored = anomalies.score_distances(data.item_minutes(), data.cluster_model(model))
    return anomalies.top_n_by_distance(scored, top).drop("distance")


def distance_anomaly_reasons(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Identify the feature contributing most to each flagged item-minute's centroid distance."""
    data = GameData(spark, source)
    cluster_model = data.cluster_model(model)
    scored = anomalies.detect_anomalies(
        data.item_minutes(), cluster_model, contamination
    )
    explained = anomalies.explain_distances(scored.filter("is_anomaly"), cluster_model)
    return explained.drop(*FEATURES, "distance", "cutoff", "is_anomaly")


def normal_cluster_baseline(
    spark: SparkSession, source: Source, *, model: str = BEHAVIOR_MODEL
) -> DataFrame:
    """Derive a serving baseline from the normal cluster's members, instead of estimating one."""
    data = GameData(spark, source)
    assigned = assign_clusters(data.item_minutes(), data.cluster_model(model))
    return cluster_profiles.normal_baseline(assigned)


def daily_cluster_drift(
    spark: SparkSession, source: Source, *, model: str = BEHAVIOR_MODEL
) -> DataFrame:
    """Track each cluster's daily share and compactness to show when the model needs retraining."""
    data = GameData(spark, source)
    cluster_model = data.cluster_model(model)
    assigned = assign_clusters(data.item_minutes(), cluster_model)
    return cluster_profiles.cluster_drift(assigned, cluster_model)


def bot_cluster_players(
    spark: SparkSession, source: Source, *, model: str = BEHAVIOR_MODEL
) -> DataFrame:
    """Return the players with events in the bot-like cluster's item-minutes."""
    data = GameData(spark, source)
    return attribution.bot_like_players(data.events(), data.cluster_model(model))


def anomaly_player_attribution(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Return the players with events in item-minutes flagged as anomalies."""
    data = GameData(spark, source)
    return attribution.anomalous_players(
        data.events(), data.cluster_model(model), contamination
    )


def cluster_event_type_mix(
    spark: SparkSession, source: Source, *, model: str = BEHAVIOR_MODEL
) -> DataFrame:
    """Compute each cluster's event type distribution, to help label the clusters."""
    data = GameData(spark, source)
    return attribution.event_type_mix(data.events(), data.cluster_model(model))


def _load_model_with_cluster_stats(data: GameData, model: str) -> ClusterModel:
    cluster_model = data.cluster_model(model)
    assigned = assign_clusters(data.item_minutes(), cluster_model)
    return measure_clusters(assigned, cluster_model)
