"""Jobs that score players and requests with a saved autoencoder and evaluate the verdicts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.operators import comparisons, verdicts
from gamewatch.operators.anomalies import CONTAMINATION
from gamewatch.operators.attribution import player_risk_summary
from gamewatch.operators.features import player_minute_stats
from gamewatch.operators.lookups import get_as_of_verdicts, get_peak_minute_verdicts
from gamewatch.operators.rates import BAN_THRESHOLD
from gamewatch.operators.reconstruction import compute_expected_values
from gamewatch.operators.scaling import compute_scaler_drift
from gamewatch.operators.verdicts import VERDICT_COLUMNS
from gamewatch.plans.inputs import (
    BEHAVIOR_MODEL,
    CANDIDATE_NETWORK,
    NETWORK,
    GameData,
    Source,
)
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import PLAYER_MINUTE
from gamewatch.sources.literals import create_local_df

_PLAYER_VERDICT = (
    *PLAYER_MINUTE,
    "apm",
    "volume",
    "apm_ratio",
    "anomaly_score",
    "verdict",
)


def all_player_verdicts(
    spark: SparkSession, source: Source, *, model: str = NETWORK
) -> DataFrame:
    """Return a verdict for every player by scoring their peak minute."""
    data = GameData(spark, source)
    return verdicts.investigate_players(data.events(), data.network(model)).select(
        *_PLAYER_VERDICT
    )


def player_lookup_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    player_id: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the peak-minute verdict for each game master lookup, or for a single ``player_id``.

    Each result is also written as a nested JSON record with baseline metrics for comparison.
    """
    data = GameData(spark, source)
    autoencoder = data.network(model)
    events_df = data.events()
    if player_id is None:
        lookups_df = data.lookups().select("lookup_id", "player_id")
    else:
        lookups_df = create_local_df(
            spark, [(1, player_id)], "lookup_id bigint, player_id string"
        )
        events_df = events_df.filter(F.col("player_id") == player_id)
    verdicts_df = get_peak_minute_verdicts(lookups_df, events_df, autoencoder)
    report_df = verdicts_df.select("lookup_id", "player_id", *VERDICT_COLUMNS)
    Workspace(spark, output_dir).report(report_df, "lookup_verdicts")
    return verdicts_df.select("lookup_id", *_PLAYER_VERDICT)


def player_lookup_latest_verdicts(
    spark: SparkSession, source: Source, *, model: str = NETWORK
) -> DataFrame:
    """Return the verdict for the player's latest completed minute as of each lookup.

    This detects recent cheating, whereas the peak minute shows whether a player has ever cheated.
    """
    data = GameData(spark, source)
    verdicts_df = get_as_of_verdicts(data.lookups(), data.events(), data.network(model))
    return verdicts_df.select("lookup_id", "requested_at", *_PLAYER_VERDICT)


def request_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every request, save the verdicts as nested records and return them flattened."""
    data = GameData(spark, source)
    scored_df = verdicts.add_verdicts(data.requests(), data.network(model))
    verdicts_df = scored_df.select("request_id", *VERDICT_COLUMNS)
    saved_df = Workspace(spark, output_dir).save_table(verdicts_df, "request_verdicts")
    return saved_df.select(
        "request_id",
        "player_metrics.*",
        F.col("baseline_metrics.apm").alias("baseline_apm"),
        F.col("baseline_metrics.volume").alias("baseline_volume"),
        "anomaly_score",
        "threshold",
        "verdict",
    )


def request_reconstruction(
    spark: SparkSession, source: Source, *, model: str = NETWORK
) -> DataFrame:
    """Return the observed and reconstructed value of each feature for every request."""
    data = GameData(spark, source)
    return compute_expected_values(data.requests(), data.network(model), ["request_id"])


def anomaly_driver_features(
    spark: SparkSession, source: Source, *, model: str = NETWORK
) -> DataFrame:
    """Find the feature with the largest reconstruction error for each anomalous player-minute."""
    data = GameData(spark, source)
    return verdicts.explain_anomalies(
        player_minute_stats(data.events()), data.network(model)
    )


def model_version_comparison(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    candidate: str = CANDIDATE_NETWORK,
) -> DataFrame:
    """Count the player-minute verdicts that deploying a candidate autoencoder would change."""
    data = GameData(spark, source)
    features_df = player_minute_stats(data.events())
    return comparisons.compare_networks(
        features_df, data.network(model), data.network(candidate)
    )


def serving_scaler_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure daily drift in player features relative to the preset serving scaler."""
    drift_df = compute_scaler_drift(
        player_minute_stats(GameData(spark, source).events())
    )
    player_minute_count = F.col("row_count").alias("player_minutes")
    return drift_df.select(
        "event_day",
        "feature",
        player_minute_count,
        "mean",
        "std",
        "mean_shift",
        "std_ratio",
    )


def rule_model_agreement(
    spark: SparkSession, source: Source, *, model: str = NETWORK
) -> DataFrame:
    """Cross-tabulate rate bands and autoencoder verdicts to show what each detector misses."""
    data = GameData(spark, source)
    return comparisons.compare_rule_with_network(data.events(), data.network(model))


def cluster_network_agreement(
    spark: SparkSession,
    source: Source,
    *,
    cluster_model: str = BEHAVIOR_MODEL,
    network: str = NETWORK,
    contamination: float = CONTAMINATION,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count historical item-minutes flagged by k-means, the autoencoder and both, per cluster.

    Low overlap means that the two models detect different anomalies and both are worth running.
    """
    data = GameData(spark, source)
    history_df = data.item_history(as_of)
    models = data.cluster_model(cluster_model), data.network(network)
    return comparisons.compare_clusters_with_network(history_df, *models, contamination)


def player_risk_board(
    spark: SparkSession,
    source: Source,
    *,
    cluster_model: str = BEHAVIOR_MODEL,
    network: str = NETWORK,
    threshold: int = BAN_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a per-player risk summary with the rate rule, cluster and autoencoder flags."""
    data = GameData(spark, source)
    models = data.cluster_model(cluster_model), data.network(network)
    risk_summary_df = player_risk_summary(data.events(), *models, threshold)
    return Workspace(spark, output_dir).save_table(risk_summary_df, "player_risk_board")
