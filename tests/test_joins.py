"""Check that broadcast and salted joins return the same rows and that salting reduces skew."""

import re

import pytest
from pyspark.sql import functions as F

from gamewatch.operators.joins import can_broadcast, join_lookup, bloom_prefilter
from gamewatch.sources.literals import create_local_df
from tests.helpers import assert_same_rows, physical_plan, settings, to_tuples

HOT_KEY = 0


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: 50% hot key, 25% null key, 25% spread across many keys."""
    key = F.when(F.col("id") % 2 == 0, HOT_KEY).when(
        F.col("id") % 4 == 1, F.col("id") % 100
    )
    return spark.range(4000, numPartitions=16).select(key.alias("key"), "id")


@pytest.fixture(scope="module")
def lookup(spark):
    entries = [
        (HOT_KEY, "hot", 2000),
        (None, "null", 1000),
        (5, "rare", 40),
        (1234, "unused", 0),
    ]
    return create_local_df(spark, entries, "key bigint, label string, size bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize(
    ("limit", "row_count"), [("10m", None), (-1, None), (-1, "size")]
)
def test_every_strategy_matches_null_safe_join(
    spark, rows, lookup, how, limit, row_count
):
    expected = rows.join(lookup, rows.key.eqNullSafe(lookup.key), how).drop(lookup.key)
    with settings(spark, {"autoBroadcastJoinThreshold": limit}):
        joined_df = join_lookup(
            rows, lookup, ["key"], how, row_count=row_count, rows_per_task=100
        )
        assert_same_rows(joined_df, expected)


def test_salting_spreads_hot_key_across_partitions(spark, rows, lookup):
    with settings(spark, {"autoBroadcastJoinThreshold": -1, "adaptive.enabled": False}):
        joined_df = join_lookup(
            rows, lookup, ["key"], row_count="size", rows_per_task=100
        )
        key_partitions = to_tuples(joined_df.select("key", F.spark_partition_id()))
    partition_ids = [
        partition_id for key, partition_id in key_partitions if key == HOT_KEY
    ]
    assert len(partition_ids) == 2000
    assert max(map(partition_ids.count, set(partition_ids))) <= len(partition_ids) / 2


@pytest.mark.parametrize("key", [HOT_KEY, None])
def test_unmatched_hot_key_is_spread_across_partitions(spark, rows, lookup, key):
    with settings(spark, {"autoBroadcastJoinThreshold": 1, "adaptive.enabled": False}):
        joined_df = join_lookup(
            rows, lookup.filter("key > 0"), ["key"], "left", rows_per_task=100
        )
        key_partitions = to_tuples(joined_df.select("key", F.spark_partition_id()))
    partition_ids = [
        partition_id for row_key, partition_id in key_partitions if row_key == key
    ]
    assert (
        len(partition_ids) >= 1000
        and max(map(partition_ids.count, set(partition_ids))) <= len(partition_ids) / 2
    )


def test_large_lookup_prefilters_rows_before_shuffle(spark, rows, lookup):
    with settings(spark, {"autoBroadcastJoinThreshold": 1, "adaptive.enabled": False}):
        plan = physical_plan(join_lookup(rows, lookup, ["key"]), "simple")
    plan_above_scan = plan[: plan.index("Range (")]
    assert re.search(
        r"(?s)SortMergeJoin.*Exchange.*BroadcastHashJoin.*LeftSemi", plan_above_scan
    )


def test_bloom_prefilter_has_few_false_positives_at_five_keys_per_word(spark):
    filtered_df = bloom_prefilter(
        spark.range(100_000), spark.range(1000), ["id"], words=200
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 3000
    )


def test_can_broadcast_accounts_for_string_length(spark):
    with settings(spark, {"autoBroadcastJoinThreshold": "1k"}):
        assert can_broadcast(create_local_df(spark, [("short",)], "name string"))
        assert not can_broadcast(
            create_local_df(spark, [("long" * 300,)], "name string")
        )


def test_bloom_prefilter_keeps_matching_rows_without_shuffling_them(
    spark, rows, lookup
):
    filtered_df = bloom_prefilter(rows, lookup.filter("label <> 'hot'"), ["key"])
    assert_same_rows(filtered_df, rows.filter("key IS NULL OR key = 5"))
    assert "BroadcastHashJoin" in physical_plan(filtered_df)


@pytest.mark.parametrize("limit", [-1, 64])
def test_bloom_prefilter_has_no_false_negatives_at_low_broadcast_threshold(
    spark, rows, lookup, limit
):
    matching_df = rows.filter("key IS NULL OR key IN (0, 5)")
    with settings(spark, {"autoBroadcastJoinThreshold": limit}):
        assert set(to_tuples(matching_df)) <= set(
            to_tuples(bloom_prefilter(rows, lookup, ["key"]))
        )
