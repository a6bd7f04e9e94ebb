"""Model deployment: autoencoders under a serving name and cluster models as SQL functions."""

import logging
import sys
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.errors import EmptyHistoryError
from gamewatch.functions.sql_text import quote_qualified_name
from gamewatch.models import SERVING_SCALER, SERVING_THRESHOLD
from gamewatch.operators.anomalies import CONTAMINATION, calibrate_cutoff
from gamewatch.operators.training import EPOCHS, fit_autoencoder
from gamewatch.operators.verdicts import investigate_players, add_verdicts
from gamewatch.plans.feature_store import item_minute_feature_store
from gamewatch.plans.inputs import (
    BEHAVIOR_MODEL,
    CANDIDATE_NETWORK,
    NETWORK,
    GameData,
    Source,
)
from gamewatch.plans.network_training import ITEM_AUTOENCODER
from gamewatch.plans.workspace import SCHEMA, Workspace
from gamewatch.schema import ITEM_MINUTE, PLAYER_MINUTE
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.sql_objects import create_cluster_function

log = logging.getLogger(__name__)

SERVING_NAME = "player_screening"

# Ranking takes two SQL statements that an analyst could run. The first range-partitions the
# scores, so the second can number each partition independently and add its row offset.
_FARTHEST_FIRST = "normalized_distance DESC, item_id NULLS LAST, location_id NULLS LAST, minute_window NULLS LAST"
_SCORING = f"""
    SELECT *, spark_partition_id() AS part FROM (
        SELECT * EXCEPT (score), score.centroid_id, score.normalized_distance, score.is_anomaly
        FROM (SELECT *, {{call}} AS score FROM {{view}})
        ORDER BY {_FARTHEST_FIRST})"""
_RANKING = f"""
    WITH parts AS (
        SELECT part, sum(count(*)) OVER (ORDER BY part) - count(*) AS before
        FROM {{scores}} GROUP BY part)
    SELECT /*+ BROADCAST(parts) */ * EXCEPT (part, before),
           before + row_number() OVER (PARTITION BY part ORDER BY {_FARTHEST_FIRST}) AS anomaly_rank
    FROM {{scores}} JOIN parts USING (part)"""


def deploy_model(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    serving_name: str = SERVING_NAME,
    serving_preset: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish an autoencoder as a new registry version and deploy it under a serving name.

    Returns the version ID and the address that scoring jobs accept as ``model``. If
    ``serving_preset`` is set, the fixed player scaler and threshold override the model's own.
    """
    network = GameData(spark, source).network(model)
    if serving_preset:
        network = replace(network, scaler=SERVING_SCALER, threshold=SERVING_THRESHOLD)
    registry = Workspace(spark, output_dir).registry
    version = registry.publish(network)
    address = registry.deploy(serving_name, version)
    log.info("%s now serves %s", address, version)
    return create_local_df(
        spark, [(version, address)], "version string, address string"
    )


def deploy_cluster_function(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    function: str = f"{SCHEMA}.nearest_cluster",
) -> DataFrame:
    """Register a cluster model as a SQL function in the catalog and return its call expression."""
    call_sql = create_cluster_function(
        spark, function, GameData(spark, source).cluster_model(model)
    )
    return create_local_df(spark, [(call_sql,)], "call string")


def sql_anomaly_ranking(
    spark: SparkSession,
    source: Source,
    *,
    model: str = BEHAVIOR_MODEL,
    contamination: float = CONTAMINATION,
    view: str = f"{SCHEMA}.item_minutes",
    function: str = f"{SCHEMA}.behavior_score",
    output_dir: str | None = None,
) -> DataFrame:
    """Register a feature view and a cluster scoring function, then rank all rows by anomaly score.

    If the model has no cutoff, its radii and cutoff are calibrated on the view. Any existing view
    or function with the same name is replaced.
    """
    features_df = item_minute_feature_store(spark, source, view=view)
    cluster_model = GameData(spark, source).cluster_model(model)
    if cluster_model.cutoff is None:
        try:
            cluster_model = calibrate_cutoff(features_df, cluster_model, contamination)
        except EmptyHistoryError:
            cluster_model = replace(cluster_model, cutoff=sys.float_info.max)
    call_sql = create_cluster_function(spark, function, cluster_model)
    scores_df = spark.sql(
        _SCORING.format(view=quote_qualified_name(view), call=call_sql)
    )
    Workspace(spark, output_dir).save_table(scores_df, "item_minute_scores")
    return spark.sql(_RANKING.format(scores=f"{SCHEMA}.item_minute_scores"))


def model_deployment(
    spark: SparkSession,
    source: Source,
    *,
    models: tuple[str, ...] = (NETWORK, CANDIDATE_NETWORK),
    serving_name: str = SERVING_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy the autoencoders in order, then score all requests with the served model."""
    workspace = Workspace(spark, output_dir)
    for model in models:
        deploy_model(
            spark,
            source,
            model=model,
            serving_name=serving_name,
            output_dir=workspace.root,
        )
    served_model = workspace.registry.served_model(serving_name)
    scored_df = add_verdicts(GameData(spark, source).requests(), served_model)
    return scored_df.select(
        "request_id", F.lit(served_model.name).alias("model_name"), "mse", "verdict"
    )


def train_deploy_investigate(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    epochs: int = EPOCHS,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an autoencoder on item history, deploy it and score every player.

    The model is trained on market features but scores players, so it is served with the player
    preset. Stages share artifacts through ``output_dir`` and can also run separately as the jobs
    ``autoencoder_training``, ``deploy_model`` and ``all_player_verdicts``.
    """
    workspace = Workspace(spark, output_dir)
    item_minute_feature_store(spark, source)
    history_df = GameData(spark, source).item_history(as_of)
    run = fit_autoencoder(
        history_df, ITEM_AUTOENCODER, ITEM_MINUTE, epochs=epochs, seed=seed
    )
    workspace.save_training_run(run)

    model_path = workspace.model_path(ITEM_AUTOENCODER)
    deploy_model(
        spark, source, model=model_path, serving_preset=True, output_dir=workspace.root
    )

    served_model = workspace.registry.served_model(SERVING_NAME)
    scored_df = investigate_players(GameData(spark, source).events(), served_model)
    return scored_df.select(
        *PLAYER_MINUTE, "apm", "volume", "avg_price", "mse", "verdict"
    )
