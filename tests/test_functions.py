"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gamewatch.functions.numeric import (
    equal_width_bin,
    population_std,
    round_half_even,
    stable_mean,
)
from gamewatch.functions.sql_text import sql_double
from gamewatch.functions.structs import largest_with_share
from gamewatch.functions.time import (
    timestamp_literal,
    seconds_between,
    utc_date,
    utc_floor,
    format_utc,
)
from tests.helpers import to_tuples


def evaluate(spark, *columns) -> tuple:
    aliased_columns = [
        column.alias(f"c{index}") for index, column in enumerate(columns)
    ]
    return to_tuples(spark.range(1).select(*aliased_columns))[0]


def utc(*fields) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def test_time_buckets_use_utc_regardless_of_session_timezone(spark):
    timestamp = timestamp_literal(utc(2025, 3, 9, 1, 45, 59, 999999))
    floors = [
        utc_floor(timestamp, grain) for grain in ("second", "minute", "hour", "day")
    ]
    assert evaluate(spark, *floors, utc_date(timestamp), format_utc(timestamp)) == (
        utc(2025, 3, 9, 1, 45, 59),
        utc(2025, 3, 9, 1, 45),
        utc(2025, 3, 9, 1),
        utc(2025, 3, 9),
        date(2025, 3, 9),
        "2025-03-09 01:45:59",
    )


def test_format_utc_handles_session_timezone_dst_gap(spark):
    assert evaluate(spark, format_utc(timestamp_literal(utc(2025, 3, 9, 2, 30)))) == (
        "2025-03-09 02:30:00",
    )


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = timestamp_literal(utc(1969, 12, 31, 23, 59, 59, 500000))
    assert evaluate(spark, utc_floor(timestamp), utc_date(timestamp)) == (
        utc(1969, 12, 31, 23, 59),
        date(1969, 12, 31),
    )


def test_unknown_grain_is_rejected(spark):
    with pytest.raises(ValueError, match="grain must be one of"):
        utc_floor("event_timestamp", "fortnight")


def test_naive_datetime_is_treated_as_utc(spark):
    noon_in_india = datetime(2025, 3, 9, 12, tzinfo=timezone(timedelta(hours=5.5)))
    elapsed = seconds_between(
        timestamp_literal(noon_in_india),
        timestamp_literal(datetime(2025, 3, 9, 6, 30, 0, 1)),
    )
    assert evaluate(spark, elapsed) == (0.000001,)


def test_doubles_round_trip_through_sql_literals(spark):
    values = (0.1, -1e-300, 5e-324, 1.7976931348623157e308, 1 / 3)
    assert evaluate(spark, *[F.expr(sql_double(value)) for value in values]) == values


def test_halves_round_to_even(spark):
    rounded = [
        round_half_even(F.lit(value), 2) for value in (0.125, 0.375, -0.125, 10.001)
    ]
    assert evaluate(spark, *rounded) == (0.12, 0.38, -0.12, 10.0)


def test_constant_column_has_exact_mean_and_zero_std(spark):
    constant_df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("x"))
    stats_df = constant_df.agg(
        stable_mean("x"), population_std("x"), population_std("x", 1.0)
    )
    assert tuple(stats_df.first()) == (0.1, 0.0, 1.0)


def test_integer_binning_is_exact_beyond_double_precision(spark):
    width = 2**56 + 1
    values = [0, width - 1, width, 50 * width - 1, 50 * width]
    bins = [equal_width_bin(F.lit(value), 0, 50 * width, 50) for value in values]
    assert evaluate(spark, *bins) == (0, 0, 1, 49, 49)


def test_binning_full_int64_range_does_not_overflow(spark):
    low, high = -(2**63), 2**63 - 1
    bins = [
        equal_width_bin(F.lit(value), low, high, 50) for value in (low, -1, 0, high)
    ]
    assert evaluate(spark, *bins) == (0, 24, 25, 49)


def test_zero_width_range_uses_middle_bin(spark):
    assert evaluate(spark, equal_width_bin(F.lit(7), 7, 7, 50)) == (25,)


def test_largest_with_share_returns_first_on_tie(spark):
    parts = [
        (F.lit(size), {"name": F.lit(name)})
        for name, size in zip("abc", [1.0, 2.0, 2.0])
    ]
    assert evaluate(spark, largest_with_share(parts)) == ({"name": "b", "share": 0.4},)
