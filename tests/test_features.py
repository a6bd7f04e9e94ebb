"""Tests for behavior features, covering minute boundaries and null keys, timestamps and values."""

from datetime import UTC, datetime, timedelta

import pytest

from gamewatch.operators import features
from gamewatch.operators.history import (
    training_cutoff,
    deterministic_sample,
    training_history,
)
from gamewatch.operators.scaling import build_feature_matrix, fit_scaler, standardize
from gamewatch.plans.feature_store import feature_json_export, item_minute_feature_store
from gamewatch.plans.network_training import training_history_sample
from gamewatch.plans.shared_sql import IS_HISTORY, item_minutes
from gamewatch.sources.literals import create_local_df
from tests.helpers import (
    DAY,
    RUN_TIME,
    assert_same_rows,
    timestamp_at,
    event,
    make_events_df,
    parse_record,
    records,
    run_sql,
    to_tuples,
    write_parquet,
)


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(
        spark,
        [
            event(0, "a", quantity=2, price=10.0),
            event(30, "a", quantity=8, price=20.0),
            event(59.999999, "b", quantity=5, price=None),
            event(60, "a", quantity=1, price=None),
            event(70, "a", item=2, quantity=None, price=7.5),
            event(80, None, item=2, place=None, quantity=4, price=2.5),
            event(DAY, "b", place=20, quantity=100, price=1.0),
            event(None, "b", quantity=-3, price=0.0),
        ],
    )


def test_item_minute_stats_preserve_null_keys_and_null_aggregates(events):
    assert_same_rows(
        features.item_minute_stats(events),
        [
            (1, 10, timestamp_at(0), 3, 15, 2, 15.0),
            (1, 10, timestamp_at(60), 1, 1, 1, None),
            (1, 20, timestamp_at(DAY), 1, 100, 1, 1.0),
            (2, 10, timestamp_at(60), 1, None, 1, 7.5),
            (2, None, timestamp_at(60), 1, 4, 0, 2.5),
            (1, 10, None, 1, -3, 1, 0.0),
        ],
    )


def test_duplicates_increase_event_count_but_not_unique_players(events):
    stats_df = features.item_minute_stats(events.union(events)).filter(
        "unique_players = 2"
    )
    assert to_tuples(stats_df) == [(1, 10, timestamp_at(0), 6, 30, 2, 15.0)]


def test_coarser_grain_counts_distinct_players_and_weights_prices_equally(spark):
    rows = [event(0, price=1.0), event(1, price=1.0), event(3600, price=7.0)]
    assert_same_rows(
        features.item_stats_by_grain(make_events_df(spark, rows)),
        [
            ("hour", 1, 10, timestamp_at(0), 2, 2, 1, 1.0),
            ("hour", 1, 10, timestamp_at(3600), 1, 1, 1, 7.0),
            ("day", 1, 10, timestamp_at(0), 3, 3, 1, 3.0),
        ],
    )


def test_game_minute_stats(events):
    assert_same_rows(
        features.game_minute_stats(events),
        [
            (timestamp_at(0), 15, 2, 15.0),
            (timestamp_at(60), 5, 1, 5.0),
            (timestamp_at(DAY), 100, 1, 1.0),
            (None, -3, 1, 0.0),
        ],
    )


def test_peak_ties_resolve_to_earliest_non_null_minute(events):
    assert_same_rows(
        features.peak_minutes(features.player_minute_stats(events)),
        [("a", timestamp_at(0), 2, 10, 1, 15.0), ("b", timestamp_at(0), 1, 5, 1, 0.0)],
    )


@pytest.mark.parametrize(
    ("typed", "minutes"), [("a", 2), ("A", 0), ("%", 0), ("' OR ''='", 0)]
)
def test_player_id_filter_matches_literally(events, typed, minutes):
    assert features.player_minute_stats(events, typed).count() == minutes


def test_history_ends_strictly_one_day_before_run_time(events):
    minutes_df = features.item_minute_stats(events).select("minute_window")
    as_of = timestamp_at(DAY + 60)
    assert to_tuples(training_history(minutes_df, as_of)) == [(timestamp_at(0),)]
    assert training_history(minutes_df, as_of + timedelta(microseconds=1)).count() == 4


def test_training_cutoff_rounds_up_to_minute_boundary():
    assert training_cutoff(timestamp_at(DAY + 0.5)) == timestamp_at(60)
    assert training_cutoff(
        timestamp_at(7200), holdout=timedelta(hours=1)
    ) == timestamp_at(3600)


def test_scaler_ignores_missing_values_and_handles_constant_and_all_null_features(
    spark,
):
    rows = [(1.0, 5, None), (3.0, 5, None), (float("nan"), 5, None), (None, None, None)]
    df = create_local_df(spark, rows, "varied double, constant bigint, absent double")
    scaler = fit_scaler(df, df.columns)
    assert (scaler.means, scaler.stds, scaler.training_rows) == (
        (2, 5, 0),
        (1, 1, 1),
        4,
    )
    assert_same_rows(
        standardize(df, scaler).drop(*df.columns),
        [(-1.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)],
    )


def test_feature_matrix_fills_null_and_nan_but_preserves_keys(spark):
    df = create_local_df(
        spark, [(None, None, float("nan"))], "key bigint, a bigint, b double"
    )
    assert to_tuples(build_feature_matrix(df, ["a", "b"])) == [(None, 0.0, 0.0)]


def test_sample_is_independent_of_order_and_partitioning(spark):
    df = spark.range(5000)
    shuffled_df = df.orderBy(-df.id).repartition(5)
    sample = to_tuples(deterministic_sample(df, ["id"], 300))
    assert len(set(sample)) == 300
    assert set(to_tuples(deterministic_sample(shuffled_df, ["id"], 300))) == set(sample)
    assert set(to_tuples(deterministic_sample(df, ["id"], 300, seed=1))) != set(sample)


def test_history_sample_preserves_row_values_and_daily_distribution(spark, medium_dir):
    history = to_tuples(
        run_sql(medium_dir, f"FROM {item_minutes()} WHERE {IS_HISTORY}")
    )
    sample = to_tuples(
        training_history_sample(spark, medium_dir, as_of=RUN_TIME, size=8000)
    )

    history_by_key = {row[:3]: row for row in history}
    assert len({row[:3] for row in sample}) == 8000
    assert_same_rows(sample, [history_by_key[row[:3]] for row in sample])
    for day in {row[2].date() for row in history}:
        shares = [
            sum(r[2].date() == day for r in rows) / len(rows)
            for rows in (sample, history)
        ]
        assert shares[0] == pytest.approx(shares[1], abs=0.01)


def test_history_smaller_than_sample_size_is_returned_in_full(spark, odd_dir):
    history = run_sql(odd_dir, f"FROM {item_minutes()} WHERE {IS_HISTORY}")
    assert_same_rows(training_history_sample(spark, odd_dir, as_of=RUN_TIME), history)


def test_feature_view_is_queryable_and_replaced_on_rerun(spark, odd_dir, empty_dir):
    event_count_sql = "SELECT sum(transaction_count) FROM published"
    item_minute_feature_store(spark, odd_dir, view="published")
    assert_same_rows(
        spark.sql(event_count_sql), run_sql(odd_dir, "SELECT count(*) FROM game_events")
    )
    item_minute_feature_store(spark, empty_dir, view="published")
    assert to_tuples(spark.sql(event_count_sql)) == [(None,)]


def test_exported_json_lines_match_features(spark, odd_dir, small_dir, tmp_path):
    feature_json_export(spark, small_dir, output_dir=str(tmp_path))
    exported_df = feature_json_export(spark, odd_dir, output_dir=str(tmp_path))

    assert_same_rows(
        exported_df.drop("json_line"), run_sql(odd_dir, f"FROM {item_minutes()}")
    )
    for row in records(exported_df):
        assert parse_record(row.pop("json_line")) == row


def test_history_cutoff_defaults_to_one_day_before_now(spark, tmp_path):
    now = datetime.now(UTC)
    rows = [
        (now - timedelta(hours=hours), *event(item=hours)[1:]) for hours in (23, 25)
    ]
    write_parquet(tmp_path / "game_events.parquet", rows)
    assert to_tuples(
        training_history_sample(spark, str(tmp_path)).select("item_id")
    ) == [(25,)]
