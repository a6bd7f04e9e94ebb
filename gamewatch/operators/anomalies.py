"""Distance-based anomaly detection: flag rows unusually far from their assigned centroid.

``normalized_distance`` is a row's distance divided by its cluster's radius, which makes scores
comparable across clusters with different spreads.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.errors import EmptyHistoryError, ModelError
from gamewatch.functions.structs import largest_with_share
from gamewatch.models import ClusterModel
from gamewatch.operators.clustering import assign_clusters, measure_clusters
from gamewatch.operators.quantiles import quantiles
from gamewatch.operators.ranking import descending_order, get_top_n
from gamewatch.operators.scaling import impute_features
from gamewatch.operators.sketches import approx_quantiles
from gamewatch.schema import ITEM_MINUTE
from gamewatch.sources.scratch import materialize, scratch_scope

# Expected fraction of anomalous rows.
CONTAMINATION = 0.05


def score_distances(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Assign clusters and add ``normalized_distance``. The result is cheap to read repeatedly.

    A fitted model brings the radii of its training rows; any other is measured on ``df``.
    """
    return _score(df, model)[0]


def detect_anomalies(
    df: DataFrame,
    model: ClusterModel,
    contamination: float = CONTAMINATION,
    cutoff: float | None = None,
    exact: bool = True,
) -> DataFrame:
    """Score distances and add ``cutoff`` and ``is_anomaly`` (score strictly above the cutoff).

    The cutoff defaults to the ``1 - contamination`` quantile of the scores.
    With ``exact=False`` the quantile is approximated in a single pass.
    """
    scored_df = score_distances(df, model)
    if cutoff is None:
        quantile_fn = quantiles if exact else approx_quantiles
        [cutoff] = quantile_fn(scored_df, "normalized_distance", [1 - contamination])
    return _flag_anomalies(scored_df, cutoff)


def flag_training_rows(
    training_df: DataFrame, model: ClusterModel, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag anomalies in a fitted model's stored training data without materialising it again."""
    scored_df = _normalize_distances(assign_clusters(training_df, model), model)
    return _flag_anomalies(
        scored_df, *quantiles(scored_df, "normalized_distance", [1 - contamination])
    )


@scratch_scope()
def calibrate_cutoff(
    history: DataFrame, model: ClusterModel, contamination: float = CONTAMINATION
) -> ClusterModel:
    """Return ``model`` with a cutoff that flags a ``contamination`` fraction of ``history``."""
    scored_df, measured_model = _score(history.select(*model.features), model)
    [cutoff] = quantiles(scored_df, "normalized_distance", [1 - contamination])
    if cutoff is None:
        raise EmptyHistoryError(
            "there is no history to set a cutoff on; check source and run time"
        )
    return replace(measured_model, cutoff=cutoff)


def flag_new_rows(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Flag anomalies row by row using a calibrated model's radii and cutoff. Supports streaming."""
    if model.cutoff is None:
        raise ModelError("the model has no cutoff; calibrate it on history first")
    return _flag_anomalies(
        _normalize_distances(assign_clusters(df, model), model), model.cutoff
    )


def top_n_by_distance(
    scored_df: DataFrame, n: int = 20, keys: Sequence[str] = ITEM_MINUTE
) -> DataFrame:
    """Return the top ``n`` rows by normalised distance, flagged or not, ranked from 1."""
    return get_top_n(
        scored_df, n, descending_order("normalized_distance", keys), "anomaly_rank"
    )


def explain_distances(assigned_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the feature that contributes most to each row's distance (the first feature on a tie).

    ``value`` and ``centroid_value`` are unscaled, with missing values imputed with the mean.
    ``share`` is the feature's fraction of the squared distance.
    """

    def feature_contribution(
        index: int, value: Column
    ) -> tuple[Column, dict[str, Column]]:
        centroid_value = F.coalesce(
            *[
                F.when(F.col("centroid_id") == c.id, c.centroid[index])
                for c in model.clusters
            ]
        )
        scaled_diff = (value - centroid_value) / model.scaler.scales[index]
        feature = F.lit(model.features[index])
        return scaled_diff * scaled_diff, {
            "feature": feature,
            "value": value,
            "centroid_value": centroid_value,
        }

    contributions = [
        feature_contribution(index, value)
        for index, value in enumerate(impute_features(model.scaler))
    ]
    explained_df = assigned_df.withColumn("_largest", largest_with_share(contributions))
    return explained_df.select(*assigned_df.columns, "_largest.*")


def _score(df: DataFrame, model: ClusterModel) -> tuple[DataFrame, ClusterModel]:
    assigned_df = materialize(assign_clusters(df, model))
    measured_model = (
        model if model.is_measured else measure_clusters(assigned_df, model)
    )
    return _normalize_distances(assigned_df, measured_model), measured_model


def _normalize_distances(
    assigned_df: DataFrame, measured_model: ClusterModel
) -> DataFrame:
    scale_exprs = [
        F.when(F.col("centroid_id") == c.id, c.unit) for c in measured_model.clusters
    ]
    scale = F.coalesce(*scale_exprs, F.lit(1.0))
    return assigned_df.withColumn("normalized_distance", F.col("distance") / scale)


def _flag_anomalies(scored_df: DataFrame, cutoff: float | None) -> DataFrame:
    cutoff_col = F.lit(cutoff).cast("double")
    return scored_df.withColumns(
        {"cutoff": cutoff_col, "is_anomaly": F.col("normalized_distance") > cutoff_col}
    )
