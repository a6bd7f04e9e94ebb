"""Check that approximate aggregations match exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamewatch.functions.time import timestamp_literal
from gamewatch.operators.sketches import (
    find_frequent_values,
    estimate_distinct_players_per_item,
)
from gamewatch.plans import estimates
from gamewatch.plans.behavior_clusters_sql import DISTANCE_ANOMALIES_SQL
from gamewatch.plans.network_training_sql import HISTORY_ERRORS
from gamewatch.schema import CATEGORY_COLUMNS, ITEM_MINUTE
from tests.helpers import (
    DAY,
    RUN_TIME,
    assert_same_rows,
    timestamp_at,
    to_matrix,
    run_sql,
    to_tuples,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rank_within(values, estimate: float, quantile: float, error: float) -> None:
    values = np.asarray(values)
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_distinct_players(spark, data_dir):
    exact_sql = """
        SELECT item_id, event_timestamp::DATE AS event_day, count(*), count(DISTINCT player_id)
        FROM game_events WHERE item_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY GROUPING SETS ((item_id, event_day), (item_id))"""
    # Player cardinality per item is low enough here for the sketch to be exact.
    assert_same_rows(
        estimates.approx_unique_players(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_distinct_players_above_sketch_capacity(spark):
    def make_player_events(player_ids: range, offset_seconds: int):
        return spark.range(player_ids.start, player_ids.stop).select(
            F.lit(1).alias("item_id"),
            timestamp_literal(timestamp_at(offset_seconds)).alias("event_timestamp"),
            F.col("id").cast("string").alias("player_id"),
        )

    def estimate_by_day(df) -> dict:
        return dict(
            to_tuples(
                estimate_distinct_players_per_item(df).select(
                    "event_day", "approx_players"
                )
            )
        )

    events_df = make_player_events(range(100_000), 0).union(
        make_player_events(range(50_000, 200_000), DAY)
    )
    exact_counts = {
        timestamp_at(0).date(): 100_000,
        timestamp_at(DAY).date(): 150_000,
        None: 200_000,
    }
    assert estimate_by_day(events_df) == pytest.approx(exact_counts, rel=0.05)
    assert estimate_by_day(
        events_df.union(events_df).repartition(3)
    ) == estimate_by_day(events_df)


def test_quantity_quartiles(spark, data_dir):
    exact_sql = """SELECT item_id, list(quantity) FROM game_events
               WHERE item_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL"""
    quantities = dict(to_tuples(run_sql(data_dir, exact_sql)))
    rows = to_tuples(estimates.approx_quantity_quartiles(spark, data_dir))

    assert sorted(row[0] for row in rows) == sorted(quantities)
    for item, count, minimum, maximum, mean, *quartiles in rows:
        values = quantities[item]
        assert (count, minimum, maximum) == (len(values), min(values), max(values))
        assert mean == pytest.approx(np.mean(values))
        assert [minimum, *quartiles, maximum] == sorted([minimum, *quartiles, maximum])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_rank_within(values, estimate, quantile, error=0.01)


def test_frequent_values(spark, data_dir):
    rows = to_tuples(estimates.approx_frequent_values(spark, data_dir))
    for column in CATEGORY_COLUMNS:
        exact_sql = (
            f"SELECT {column}::VARCHAR, count({column}) FROM game_events GROUP BY ALL"
        )
        counts = dict(to_tuples(run_sql(data_dir, exact_sql)))
        total = sum(counts.values())
        frequent = {
            value: (count, n) for name, value, count, n in rows if name == column
        }

        assert {
            value for value, count in counts.items() if count > 0.002 * total
        } <= set(frequent)
        for value, (estimate, non_null_count) in frequent.items():
            assert counts[value] >= 0.001 * total and non_null_count == total
            assert abs(estimate - counts[value]) <= 0.001 * total


def test_frequent_values_above_sketch_capacity(spark):
    value_expr = F.expr(
        "CASE WHEN id % 480 = 0 THEN -1 WHEN id % 1020 = 1 THEN -2 ELSE id END"
    )
    df = spark.range(400_000, numPartitions=8).select(value_expr.alias("x"))
    [(_, frequent_value, estimate, _)] = to_tuples(find_frequent_values(df, ["x"]))
    assert frequent_value == "-1" and estimate == pytest.approx(834, abs=400)


def test_error_thresholds(spark, data_dir):
    errors = to_matrix(run_sql(data_dir, HISTORY_ERRORS), ["mse"]).ravel()
    rows = to_tuples(estimates.approx_error_thresholds(spark, data_dir, as_of=RUN_TIME))

    assert [row[:2] for row in rows] == [
        (percent, len(errors)) for percent in (50, 90, 95, 99)
    ]
    for percent, _, threshold in rows:
        if len(errors):
            assert_rank_within(
                errors.round(10), round(threshold, 10), percent / 100, error=0.001
            )
        else:
            assert threshold is None


def test_distance_anomalies(spark, data_dir):
    scored = run_sql(data_dir, DISTANCE_ANOMALIES_SQL)
    scored = to_tuples(
        scored.select([*ITEM_MINUTE, "centroid_id", "normalized_distance"])
    )
    rows = to_tuples(estimates.approx_distance_anomalies(spark, data_dir))

    assert bool(rows) == bool(scored)
    for cutoff in {row[-1] for row in rows}:
        distances = [round(row[-1], 10) for row in scored]
        assert_rank_within(distances, round(cutoff, 10), 0.95, error=0.001)
        assert_same_rows(
            rows, [(*row, cutoff) for row in scored if row[-1] > cutoff + 1e-12]
        )
