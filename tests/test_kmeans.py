"""Fitted centroids can vary, so these tests check invariants that any good fit must satisfy."""

from dataclasses import replace

import numpy as np
import pytest
from gamewatch.models import ClusterModel
from gamewatch.operators.scaling import fit_scaler
from gamewatch.plans import activity, deployment
from gamewatch.plans.feature_store_sql import MINUTE_TOTALS_SQL
from gamewatch.plans.inputs import BEHAVIOR_MODEL, GameData
from gamewatch.plans.rate_rule_sql import BAN_LIST_SQL
from gamewatch.plans.shared_sql import item_minutes
from gamewatch.schema import ACTIVITY_FEATURES, FEATURES
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.model_store import load_model
from tests.helpers import (
    assert_same_rows,
    to_matrix,
    read_report,
    records,
    run_sql,
    settings,
)


def table(spark, points):
    return create_local_df(
        spark, np.asarray(points, dtype=float).tolist(), "x double, y double"
    )


def load_item_vectors(data_dir: str) -> np.ndarray:
    return to_matrix(run_sql(data_dir, f"FROM {item_minutes()}"), FEATURES)


def standardize(raw: np.ndarray, reference: np.ndarray) -> np.ndarray:
    stds = np.nanstd(reference, axis=0)
    return np.nan_to_num(
        (raw - np.nanmean(reference, axis=0)) / np.where(stds == 0, 1, stds)
    )


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based index of each point's nearest center and the distance to it."""
    distances = np.linalg.norm(points[:, None] - centers, axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def check_fit(raw: np.ndarray, raw_centers) -> tuple[np.ndarray, np.ndarray]:
    """Assert that the fit converged with no empty clusters, and return labels and distances."""
    points = standardize(raw, raw)
    centers = standardize(np.array(raw_centers), raw)
    labels, distances = nearest(points, centers)
    assert set(labels) == set(range(len(centers)))
    means = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(centers))]
    )
    assert ((points - means[labels]) ** 2).sum() > 0.99 * (distances**2).sum()
    if len(centers) >= 5:
        assert (distances**2).sum() <= 0.75 * (points**2).sum()
    return labels, distances


def check_predictions(rows: list[dict], raw: np.ndarray, model: ClusterModel) -> None:
    labels, distances = check_fit(raw, [cluster.centroid for cluster in model.clusters])
    assert model.ids == (1, 2, 3, 4, 5)
    assert [row["centroid_id"] for row in rows] == (labels + 1).tolist()
    assert [row["distance"] for row in rows] == pytest.approx(
        distances.tolist(), abs=1e-9
    )


def stored(spark, output_dir, name: str) -> ClusterModel:
    return load_model(spark, str(output_dir / "models" / name), ClusterModel)


def test_activity_study_saves_predictions_and_reports(spark, medium_dir, tmp_path):
    rows = records(
        activity.activity_cluster_study(spark, medium_dir, output_dir=str(tmp_path))
    )

    model = stored(spark, tmp_path, "minute_activity")
    check_predictions(rows, to_matrix(rows, ACTIVITY_FEATURES), model)
    assert_same_rows(spark.table("gamewatch.study_predictions"), rows)
    model_path = str(tmp_path / "models" / "minute_activity")
    quality = activity.cluster_evaluation(spark, medium_dir, model=model_path)
    assert_same_rows(read_report(tmp_path, "activity_model_quality"), quality)
    summary = activity.cluster_summary(spark, medium_dir, model=model_path)
    assert_same_rows(read_report(tmp_path, "activity_clusters"), summary)


def test_sql_anomaly_ranking_matches_numpy_across_range_partitions(spark, odd_dir):
    with settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        rows = records(
            deployment.sql_anomaly_ranking(spark, odd_dir).orderBy("anomaly_rank")
        )
    model = GameData(spark, odd_dir).cluster_model(BEHAVIOR_MODEL)
    raw = to_matrix(rows, FEATURES)
    raw = np.where(np.isnan(raw), model.scaler.means, raw)
    diffs = (
        raw[:, None] - [cluster.centroid for cluster in model.clusters]
    ) / model.scaler.stds
    labels = (diffs**2).sum(axis=2).argmin(axis=1)
    sq_dists = (diffs**2).sum(axis=2).min(axis=1)
    scores = np.sqrt(sq_dists / [sq_dists[labels == label].mean() for label in labels])

    assert [row["anomaly_rank"] for row in rows] == list(
        range(1, len(load_item_vectors(odd_dir)) + 1)
    )
    assert [row["normalized_distance"] for row in rows] == pytest.approx(
        sorted(scores)[::-1]
    )
    assert [row["is_anomaly"] for row in rows] == list(
        scores > np.quantile(scores, 0.95)
    )
