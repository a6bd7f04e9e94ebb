"""Check that stored features and date-range reads give the same results as the event log."""

from datetime import date

import pytest

from gamewatch.plans import behavior_clusters, feature_store, network_training
from gamewatch.plans.ingestion import event_log_load
from gamewatch.plans.ingestion_sql import EVENT_LOG_LOAD_SQL
from gamewatch.plans.inputs import EVENT_LOG, ITEM_MINUTES, GameData, Tables
from gamewatch.plans.live import stream_item_features
from gamewatch.plans.shared_sql import EVENTS_WITH_LATE_ARRIVALS, item_minutes
from gamewatch.schema import EVENT_SCHEMA
from gamewatch.sources.tables import read_stream
from gamewatch.streaming.sinks import start_foreach_batch
from tests.helpers import (
    assert_same_rows,
    make_event_burst,
    physical_plan,
    run_sql,
    run_time_options,
    get_reference_sql,
    write_parquet,
)

ONE_DAY = {"since": date(2025, 3, 10), "before": date(2025, 3, 11)}


@pytest.fixture(scope="module")
def without_log(spark, odd_dir, tmp_path_factory) -> dict[str, str]:
    """Return table path overrides that point to stored features and a missing event log."""
    output_dir = tmp_path_factory.mktemp("features")
    feature_store.feature_store_backfill(spark, odd_dir, output_dir=str(output_dir))
    return {
        ITEM_MINUTES: f"{output_dir}/daily_features/features",
        EVENT_LOG: f"{output_dir}/absent",
    }


@pytest.mark.parametrize(
    "job", [behavior_clusters.distance_anomalies, network_training.holdout_anomalies]
)
def test_jobs_run_from_stored_features_without_event_log(
    spark, odd_dir, without_log, job
):
    result_df = job(spark, Tables(odd_dir, without_log), **run_time_options(job))
    assert_same_rows(result_df, run_sql(odd_dir, get_reference_sql(job)))


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (feature_store.feature_store_late_merge, "merged_features/results"),
        (stream_item_features, "live_features"),
    ],
)
def test_reads_merged_and_streaming_features(spark, odd_dir, tmp_path, job, folder):
    written_df = job(spark, odd_dir, output_dir=str(tmp_path)).drop("merge_status")
    data = GameData(spark, Tables(odd_dir, {ITEM_MINUTES: str(tmp_path / folder)}))
    assert_same_rows(data.item_minutes(), written_df)


def test_date_range_selects_same_features_from_log_and_store(
    spark, odd_dir, without_log
):
    expected = run_sql(
        odd_dir, f"FROM {item_minutes()} WHERE minute_window::DATE = '2025-03-10'"
    )
    for overrides in ({}, without_log):
        data = GameData(spark, Tables(odd_dir, overrides, **ONE_DAY))
        assert_same_rows(data.item_minutes(), expected)


def test_date_range_prunes_partitions_but_does_not_filter_ingestion(
    spark, odd_dir, tmp_path
):
    loaded_df = event_log_load(
        spark, Tables(odd_dir, **ONE_DAY), output_dir=str(tmp_path)
    )
    assert_same_rows(loaded_df, run_sql(odd_dir, EVENT_LOG_LOAD_SQL))

    tables = Tables(odd_dir, {EVENT_LOG: str(tmp_path / "event_log")}, **ONE_DAY)
    events_df = GameData(spark, tables).events()
    expected_sql = (
        f"FROM {EVENTS_WITH_LATE_ARRIVALS} WHERE event_timestamp::DATE = '2025-03-10'"
    )
    assert_same_rows(events_df, run_sql(odd_dir, expected_sql))
    assert "PartitionFilters: [isnotnull(event_day" in physical_plan(events_df)


@pytest.mark.parametrize(("batch_bytes", "batches"), [(None, [6]), (1, [2, 2, 2])])
def test_backlog_is_split_only_when_batch_bytes_is_set(
    spark, tmp_path, batch_bytes, batches
):
    for file_index in range(3):
        write_parquet(tmp_path / "log" / f"{file_index}.parquet", make_event_burst(2))
    stream_df = read_stream(spark, str(tmp_path / "log"), EVENT_SCHEMA, batch_bytes)
    batch_sizes = []
    checkpoint = str(tmp_path / "checkpoint")
    query = start_foreach_batch(
        stream_df, lambda _, df: batch_sizes.append(df.count()), checkpoint
    )
    query.awaitTermination()
    assert batch_sizes == batches
