"""Physical plan tests that catch performance regressions not visible on small datasets."""

import re
from unittest.mock import patch

import pytest

from gamewatch.operators.features import item_minute_stats
from gamewatch.operators.rates import get_violation_events
from gamewatch.plans import (
    behavior_clusters,
    deployment,
    feature_store,
    network_scoring,
    rate_rule,
)
from gamewatch.plans.inputs import GameData
from tests.helpers import RUN_TIME, physical_plan, settings


def test_ban_list_uses_column_pruning_and_partial_aggregation(spark, small_dir):
    plan = physical_plan(rate_rule.ban_list(spark, small_dir))
    assert "struct<event_timestamp:timestamp,player_id:string,item_id:bigint>" in plan
    assert "partial_count" in plan


def test_ban_list_filters_and_rebalances_before_range_partition_sampling(
    spark, small_dir
):
    plan = physical_plan(rate_rule.ban_list(spark, small_dir), "simple")
    assert re.search(r"rangepartitioning.*\n.*REBALANCE.*\n.*Filter", plan)


def test_history_cutoff_is_pushed_down(spark, small_dir):
    history = GameData(spark, small_dir).item_history(RUN_TIME)
    assert re.search(
        r"PushedFilters: .*LessThan\(event_timestamp", physical_plan(history)
    )


def test_autoencoder_training_pushes_down_history_cutoff(spark, small_dir):
    with patch.object(
        deployment, "fit_autoencoder", side_effect=InterruptedError
    ) as mock_fit:
        with pytest.raises(InterruptedError):
            deployment.train_deploy_investigate(spark, small_dir)
    plan = physical_plan(mock_fit.call_args.args[0])
    assert re.search(r"PushedFilters: .*LessThan\(event_timestamp", plan)


def test_player_filter_is_pushed_down(spark, small_dir):
    peak = feature_store.player_peak_minutes(spark, small_dir, player_id="ann")
    assert re.search(r"PushedFilters: .*EqualTo\(player_id,ann\)", physical_plan(peak))


def test_item_minute_stats_partitions_by_player_first_to_reduce_skew(spark, small_dir):
    plan = physical_plan(item_minute_stats(GameData(spark, small_dir).events()))
    first_shuffle, second_shuffle = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert "player_id" in first_shuffle and "player_id" not in second_shuffle


def test_peak_minutes_use_partial_aggregation_instead_of_window(spark, small_dir):
    plan = physical_plan(feature_store.player_peak_minutes(spark, small_dir))
    assert "Window" not in plan and "partial_min_by" in plan


def test_top_anomalies_uses_top_k_instead_of_global_sort(spark, small_dir):
    plan = physical_plan(behavior_clusters.top_anomalies(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_violation_events_use_broadcast_join_without_shuffle(spark, small_dir):
    plan = physical_plan(get_violation_events(GameData(spark, small_dir).events()))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        network_scoring.all_player_verdicts,
        network_scoring.anomaly_driver_features,
        network_scoring.cluster_network_agreement,
        network_scoring.model_version_comparison,
        network_scoring.request_reconstruction,
        network_scoring.rule_model_agreement,
        behavior_clusters.daily_cluster_drift,
    ],
)
def test_scoring_scans_once_and_codegen_stays_within_jit_limit(spark, small_dir, job):
    with settings(spark, {"adaptive.enabled": False}):
        result = job(spark, small_dir)
        plan = physical_plan(result, "simple")
        code = physical_plan(result, "codegen")
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000
