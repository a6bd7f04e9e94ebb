"""Tests for scoring with a fixed cluster model, using distances that are easy to check by hand."""

from dataclasses import replace

import pytest

from gamewatch.errors import ModelError
from gamewatch.models import Cluster, ClusterModel, Scaler
from gamewatch.operators import anomalies, cluster_profiles
from gamewatch.operators.clustering import (
    assign_clusters,
    assign_clusters_per_model,
    evaluate_clusters,
)
from gamewatch.plans.behavior_clusters import analyst_briefing
from gamewatch.schema import FEATURES
from gamewatch.sources.literals import create_local_df
from tests.helpers import assert_same_rows, read_report, records, to_tuples

MODEL = ClusterModel(
    Scaler(("x", "y"), means=(0.0, 0.0), stds=(1.0, 1.0)),
    (Cluster(1, (0.0, 0.0)), Cluster(2, (0.0, 20.0)), Cluster(7, (10.0, 0.0))),
)
POINTS = [(-3.0, 0.0), (1.0, 0.0), (2.0, 0.0), (0.0, 20.0), (10.0, -1.0), (10.0, 1.0)]
FIRST_RADIUS = (14 / 3) ** 0.5


def table(spark, points=POINTS):
    return create_local_df(spark, points, "x double, y double")


def test_ties_resolve_to_lowest_cluster_id(spark):
    assert to_tuples(assign_clusters(table(spark, [(5.0, 0.0)]), MODEL)) == [
        (5.0, 0.0, 1, 5.0)
    ]


def test_distances_are_standardized_and_nulls_imputed_with_mean(spark):
    model = replace(
        MODEL, scaler=Scaler(("x", "y"), means=(8.0, 0.0), stds=(4.0, 100.0))
    )
    assigned_df = assign_clusters(table(spark, [(None, 0.0), (10.0, 20.0)]), model)
    assert_same_rows(assigned_df, [(None, 0.0, 7, 0.5), (10.0, 20.0, 7, 0.2)])


def test_multi_model_assignment_matches_single_model_assignment(spark):
    models = [MODEL, replace(MODEL, clusters=MODEL.clusters[2:])]
    combined_df = assign_clusters_per_model(table(spark), models)
    for index, model in enumerate(models):
        model_df = combined_df.filter(combined_df.model_index == index).drop(
            "model_index"
        )
        assert_same_rows(model_df, assign_clusters(table(spark), model))


def test_cluster_evaluation_metrics(spark):
    assert_same_rows(evaluate_clusters(table(spark), MODEL), [(6, 3, 0.7 / 3, 16 / 6)])


def test_anomaly_distance_is_normalized_by_cluster_radius(spark):
    scored_df = anomalies.detect_anomalies(table(spark), MODEL)
    assert_same_rows(
        scored_df.select("x", "y", "normalized_distance", "is_anomaly"),
        [
            (-3.0, 0.0, 3 / FIRST_RADIUS, True),
            (1.0, 0.0, 1 / FIRST_RADIUS, False),
            (2.0, 0.0, 2 / FIRST_RADIUS, False),
            (0.0, 20.0, 0.0, False),
            (10.0, -1.0, 1.0, False),
            (10.0, 1.0, 1.0, False),
        ],
    )


def test_rows_exactly_at_cutoff_are_not_flagged(spark):
    scored_df = anomalies.detect_anomalies(table(spark, [(0.1, 0.7)] * 30), MODEL)
    assert scored_df.filter("is_anomaly").isEmpty()


def test_new_rows_are_scored_with_calibrated_radii_and_cutoff(spark):
    calibrated_model = anomalies.calibrate_cutoff(table(spark), MODEL)
    flagged_df = anomalies.flag_new_rows(
        table(spark, [(2.5, 0.0), (12.5, 0.0)]), calibrated_model
    )

    assert calibrated_model.cutoff == pytest.approx(0.25 + 0.75 * 3 / FIRST_RADIUS)
    assert_same_rows(flagged_df.select("x", "is_anomaly"), [(2.5, False), (12.5, True)])
    with pytest.raises(ModelError, match="no cutoff"):
        anomalies.flag_new_rows(table(spark), MODEL)


def test_explain_distances_reports_top_contributing_feature(spark):
    assigned_df = assign_clusters(table(spark, [(13.0, -4.0)]), MODEL)
    explained_df = anomalies.explain_distances(assigned_df, MODEL).drop(
        *assigned_df.columns
    )
    assert to_tuples(explained_df) == [("y", -4.0, 0.0, 0.64)]


def test_centroid_profile_rounds_half_away_from_zero_and_sorts_by_rate_desc(spark):
    clusters = (
        Cluster(1, (1.25, -2.5, 0.25, 0.125)),
        Cluster(2, (30.0, 2.5, 1.0, 1.0)),
    )
    model = ClusterModel(Scaler(FEATURES, (0.0,) * 4, (1.0,) * 4), clusters)
    assert to_tuples(
        cluster_profiles.centroid_profile(spark, model).drop("member_count")
    ) == [
        (2, 30.0, 1.0, 3.0, 1.0),
        (1, 1.3, 0.3, -3.0, 0.13),
    ]


def test_centroids_in_long_format(spark):
    last_centroid_df = cluster_profiles.centroids(spark, MODEL).filter(
        "centroid_id = 7"
    )
    assert_same_rows(
        last_centroid_df,
        [(7, "x", 10.0, 0.0, 1.0, None), (7, "y", 0.0, 0.0, 1.0, None)],
    )


def test_analyst_briefing_writes_json_reports_preserving_nulls(
    spark, odd_dir, tmp_path
):
    briefing = records(analyst_briefing(spark, odd_dir, output_dir=str(tmp_path)))

    assert read_report(tmp_path, "suspects") == briefing
    assert briefing[0]["player_id"] is None
    rates = [
        row["avg_transactions_per_min"]
        for row in read_report(tmp_path, "cluster_rates")
    ]
    assert len(rates) == 5 and rates == sorted(rates, reverse=True)
