"""Tests for exploratory summaries and the drill-down from a cluster to its events."""

import numpy as np
import pytest

from gamewatch.operators import explore
from gamewatch.operators.attribution import cluster_events
from gamewatch.plans.activity import outlier_cluster_drilldown
from gamewatch.plans.activity_sql import (
    MINUTE_CLUSTER_PREDICTIONS_SQL,
    OUTLIER_QUANTITY_SUMMARY_SQL,
    OUTLIER_VALUE_COUNTS_SQL,
)
from gamewatch.sources.literals import create_local_df
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    event,
    make_events_df,
    read_report,
    run_sql,
    to_tuples,
)


def numbers(spark, values, data_type="bigint"):
    return create_local_df(spark, [(value,) for value in values], f"x {data_type}")


def test_column_profile_distinguishes_null_from_empty_and_zero(spark):
    rows = [("", 0.0), ("a", -0.0), ("A", None), (None, None), ("a", 1.0)]
    assert_same_rows(
        explore.profile_columns(
            create_local_df(spark, rows, "name string, price double")
        ),
        [("name", 1, "string", 5, 1, 3), ("price", 2, "double", 5, 2, 2)],
    )


def test_value_counts_sort_by_frequency_and_exclude_only_nulls(spark):
    rows = [
        event(player="b"),
        event(player="b", item=None),
        event(player=""),
        event(player=None),
    ]
    assert to_tuples(
        explore.value_counts(make_events_df(spark, rows), ["player_id", "item_id"])
    ) == [
        ("item_id", "1", 3),
        ("player_id", "b", 2),
        ("player_id", "", 1),
    ]


@pytest.mark.parametrize(
    ("values", "summary"),
    [
        ([2, 8, 5, 1, None, 4, 100], (6, 20.0, 1542**0.5, 1, 2.5, 4.5, 7.25, 100)),
        ([5], (1, 5.0, None, 5, 5.0, 5.0, 5.0, 5)),
        ([None], (0, *[None] * 7)),
    ],
)
def test_describe_column(spark, values, summary):
    assert_same_rows(explore.describe_column(numbers(spark, values), "x"), [summary])


def test_top_player_items_include_null_timestamps_and_treat_null_volume_as_zero(spark):
    rows = [
        event(None, "a", quantity=7),
        event(0, "b", quantity=None),
        event(0, "c", quantity=-1),
        event(0, None, quantity=99),
        event(0, "d", item=None, quantity=99),
    ]
    assert to_tuples(explore.top_player_items(make_events_df(spark, rows))) == [
        (1, "a", 1, 7, 0),
        (2, "b", 1, 0, 1),
        (3, "c", 1, -1, 1),
    ]


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        ([15, 5, 100], "bigint"),
        ([4, 4, 4], "bigint"),
        (np.random.default_rng(1).lognormal(0, 1, 500).tolist(), "double"),
    ],
)
def test_histograms_match_numpy(spark, values, data_type):
    counts, edges = (array.tolist() for array in np.histogram(values, bins=50))
    histogram_df = explore.histogram(numbers(spark, [*values, None], data_type), "x")
    assert_same_rows(histogram_df, list(zip(range(50), edges, edges[1:], counts)))


def test_density_grid_groups_share_bin_edges(spark):
    rows = [("a", 0, 1), ("a", 4, 1), ("b", 5, 1), ("b", 10, 1), ("b", None, 9)]
    points_df = create_local_df(spark, rows, "group string, x bigint, y bigint")
    assert_same_rows(
        explore.density_grid(points_df, "x", "y", bins=2, by=["group"]),
        [("a", 0, 1, 2), ("b", 1, 1, 2)],
    )


def test_cluster_events_returns_all_events_in_window_and_excludes_null_timestamps(
    spark,
):
    in_window_rows = [event(60), event(60), event(119.999999, None, None, None)]
    events_df = make_events_df(
        spark, [*in_window_rows, event(59.999999), event(120), event(None)]
    )
    members_df = create_local_df(
        spark, [(timestamp_at(60),), (None,)], "minute_window timestamp"
    )
    assert_same_rows(cluster_events(events_df, members_df), in_window_rows)
    assert cluster_events(events_df, members_df.limit(0)).isEmpty()


def test_drilldown_writes_predictions_table_and_reports(spark, odd_dir, tmp_path):
    outlier_cluster_drilldown(spark, odd_dir, output_dir=str(tmp_path))

    predictions_df = spark.table("gamewatch.drilldown_predictions")
    assert_same_rows(predictions_df, run_sql(odd_dir, MINUTE_CLUSTER_PREDICTIONS_SQL))
    counts = run_sql(odd_dir, OUTLIER_VALUE_COUNTS_SQL)
    assert_same_rows(read_report(tmp_path, "outlier_value_counts"), counts)
    summaries = to_tuples(run_sql(odd_dir, OUTLIER_QUANTITY_SUMMARY_SQL))
    outliers = [row[1:] for row in summaries if row[0] == "outlier"]
    assert_same_rows(read_report(tmp_path, "outlier_quantities"), outliers)
