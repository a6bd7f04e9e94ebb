"""Tests that the catalog view and SQL function match the DataFrame operators."""

import pytest

from gamewatch.operators.anomalies import score_distances
from gamewatch.operators.clustering import assign_clusters, measure_clusters
from gamewatch.operators.features import item_minute_stats
from gamewatch.plans.deployment import deploy_cluster_function
from gamewatch.plans.feature_store import item_minute_feature_store
from gamewatch.plans.inputs import BEHAVIOR_MODEL, GameData
from gamewatch.sources.catalog import save_table
from gamewatch.sources.sql_objects import create_cluster_function, create_feature_view
from gamewatch.stores.event_log import EventLog
from tests.helpers import assert_same_rows, event, make_events_df, to_tuples


@pytest.fixture(scope="module")
def view(spark, odd_dir):
    return item_minute_feature_store(spark, odd_dir, view="analysts.item_minutes")


def test_view_persists_in_catalog_and_matches_features(spark, odd_dir, view):
    features = item_minute_stats(GameData(spark, odd_dir).events())
    assert view.dtypes == features.dtypes
    assert_same_rows(spark.newSession().table("analysts.item_minutes"), features)


def test_view_reflects_appended_events(spark, tmp_path):
    log = EventLog(spark, str(tmp_path))
    log.apply("first", make_events_df(spark, [event()]))
    create_feature_view(spark, "analysts.growing", str(tmp_path))
    log.apply("second", make_events_df(spark, [event(player="b")]))
    log.table.compact()
    assert to_tuples(spark.sql("SELECT transaction_count FROM analysts.growing")) == [
        (2,)
    ]


def test_view_supports_catalog_table_source(spark):
    events = save_table(make_events_df(spark, [event()]), "analysts.log")
    feature_view = create_feature_view(spark, "analysts.of_table", "analysts.log")
    assert_same_rows(feature_view, item_minute_stats(events))


def test_sql_function_assigns_clusters_in_new_session(spark, odd_dir, view):
    [(call_expr,)] = to_tuples(
        deploy_cluster_function(spark, odd_dir, function="analysts.nearest")
    )
    scored = spark.newSession().sql(
        f"SELECT *, {call_expr} AS c FROM analysts.item_minutes"
    )

    expected = assign_clusters(
        view, GameData(spark, odd_dir).cluster_model(BEHAVIOR_MODEL)
    )
    assert_same_rows(
        scored.select(*view.columns, "c.centroid_id", "c.distance"), expected
    )
    assert scored.filter("c.normalized_distance IS NOT NULL").isEmpty()


def test_sql_function_normalizes_distance_when_model_has_cluster_stats(
    spark, odd_dir, view
):
    model = GameData(spark, odd_dir).cluster_model(BEHAVIOR_MODEL)
    create_cluster_function(spark, "analysts.score", model)
    model_with_stats = measure_clusters(assign_clusters(view, model), model)
    call_expr = create_cluster_function(spark, "analysts.score", model_with_stats)

    expected = score_distances(view, model_with_stats).drop("centroid_id", "distance")
    assert_same_rows(view.selectExpr("*", f"{call_expr}.normalized_distance"), expected)
