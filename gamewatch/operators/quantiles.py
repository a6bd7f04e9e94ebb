"""Exact, linearly interpolated quantiles of columns too large for one task.

Spark's ``percentile`` holds every distinct value of a group in one buffer. This module builds a
histogram of ordered buckets instead. Cumulative counts identify the buckets containing the target
ranks, and only those are refined: large buckets are subdivided, and small ones are expanded into
individual values. Two passes are typical, and each sort covers a bounded number of buckets per
group.

The quantile at level ``q`` lies at zero-based position ``q * (n - 1)`` of the sorted values.
Nulls and NaN are ignored.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.operators.joins import join_lookup
from gamewatch.sources.scratch import materialize

# A bucket with more values than this is split into this many equal-width sub-buckets.
BUCKET_LIMIT = 10_000

# The initial buckets are log-scaled, so the value range need not be known. Each spans about 3% of
# its magnitude, which covers all doubles with under 50,000 buckets.
_BUCKETS_PER_LOG_UNIT = 32


class _Bucket(NamedTuple):
    low: float
    high: float
    rows: int


def quantiles(
    df: DataFrame, column: str, levels: Sequence[float], cell_limit: int = BUCKET_LIMIT
) -> list[float | None]:
    """Return the quantiles of a column, or None for each level if it has no values.

    Only bucket counts are shuffled. ``df`` is read once per pass, so materialise it if it is
    expensive to compute.
    """
    _check_levels(levels)
    value = F.col("_value")
    values = _select_valid_values(df, [], column)
    buckets = _collect_bucket_counts(values, _log_bucket(value))
    if not buckets:
        return [None] * len(levels)

    positions = [
        level * (sum(bucket.rows for bucket in buckets) - 1) for level in levels
    ]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    while True:
        cumulative_counts = list(accumulate(bucket.rows for bucket in buckets))
        bucket_by_rank = {
            rank: buckets[bisect_right(cumulative_counts, rank)] for rank in ranks
        }
        unresolved = {
            bucket for bucket in bucket_by_rank.values() if bucket.low < bucket.high
        }
        if not unresolved:
            break
        sub_buckets = _split_buckets(values, unresolved, cell_limit)
        buckets = sorted(
            [bucket for bucket in buckets if bucket not in unresolved] + sub_buckets
        )

    results = []
    for position in positions:
        lower = bucket_by_rank[math.floor(position)].low
        upper = bucket_by_rank[math.ceil(position)].low
        results.append(
            lower if lower == upper else lower + (upper - lower) * (position % 1)
        )
    return results


def compute_grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
    cell_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return the keys, ``value_count`` and a column per named level for each group with values.

    Handles any number of groups, including heavily skewed ones. Spark's built-in ``percentile``
    is used if no group has more than ``cell_limit`` distinct values.
    """
    _check_levels(levels.values())
    values = _select_valid_values(df, keys, column)
    value_counts = materialize(
        values.groupBy(*keys, "_value").agg(F.count("*").alias("_rows"))
    )
    [max_distinct] = value_counts.groupBy(*keys).count().agg(F.max("count")).first()
    if (max_distinct or 0) > cell_limit:
        return _compute_bucketed_quantiles(value_counts, keys, levels, cell_limit)
    results = F.percentile(
        "_value", [float(level) for level in levels.values()], F.col("_rows")
    )
    return value_counts.groupBy(*keys).agg(
        F.sum("_rows").alias("value_count"),
        *[results[index].alias(name) for index, name in enumerate(levels)],
    )


def _compute_bucketed_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    cell_limit: int,
) -> DataFrame:
    value = F.col("_value")
    # _start is the rank of the first row in the parent range that the buckets subdivide. _total is
    # the group's row count, computed in the first pass.
    values = value_counts.withColumns(
        {
            "_cell": _log_bucket(value),
            "_start": F.lit(0).cast("long"),
            "_total": F.lit(None).cast("long"),
        }
    )
    while True:
        buckets = materialize(
            _find_quantile_buckets(values, keys, levels.values()).drop("_rows")
        )
        candidates = join_lookup(
            values.drop("_total"),
            buckets,
            [*keys, "_start", "_cell"],
            row_count="_distinct",
        )
        sub_bucket = _sub_bucket(
            value, F.col("_low"), F.col("_high"), F.col("_distinct"), cell_limit
        )
        values = candidates.select(
            *keys,
            value,
            "_rows",
            sub_bucket.alias("_cell"),
            F.col("_first").alias("_start"),
            "_total",
        )
        if buckets.filter(F.col("_distinct") > cell_limit).isEmpty():
            break
        values = materialize(values)

    return (
        _find_quantile_buckets(values, keys, levels.values())
        .groupBy(*keys)
        .agg(
            F.max("_total").alias("value_count"),
            *[_interpolate(level).alias(name) for name, level in levels.items()],
        )
    )


def _check_levels(levels: Iterable[float]) -> None:
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError("quantile levels must lie between 0 and 1")


def _select_valid_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    values = df.select(*keys, F.col(column).cast("double").alias("_value"))
    return values.filter(F.isnotnull("_value") & ~F.isnan("_value"))


def _log_bucket(value: Column) -> Column:
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _sub_bucket(
    value: Column, low: Column, high: Column, size: Column, limit: int
) -> Column:
    """Return ``value`` if ``size <= limit``, else its equal-width bucket index in ``low..high``."""
    return F.when(size <= limit, value).otherwise(
        F.rint((value - low) / (high - low) * limit)
    )


def _collect_bucket_counts(values: DataFrame, bucket_key: Column) -> list[_Bucket]:
    bucket_stats = values.groupBy(bucket_key.alias("_cell")).agg(
        F.min("_value"), F.max("_value"), F.count("*")
    )
    return sorted(_Bucket(*row) for row in bucket_stats.drop("_cell").collect())


def _split_buckets(
    values: DataFrame, buckets: Iterable[_Bucket], limit: int
) -> list[_Bucket]:
    value = F.col("_value")
    range_filters, bucket_keys = [], []
    for bucket in buckets:
        sub_bucket = _sub_bucket(
            value, F.lit(bucket.low), F.lit(bucket.high), F.lit(bucket.rows), limit
        )
        range_filters.append(value.between(bucket.low, bucket.high))
        bucket_keys.append(
            F.when(range_filters[-1], F.array(F.lit(bucket.low), sub_bucket))
        )
    return _collect_bucket_counts(
        values.filter(reduce(or_, range_filters)), F.coalesce(*bucket_keys)
    )


def _find_quantile_buckets(
    values: DataFrame, keys: Sequence[str], levels: Iterable[float]
) -> DataFrame:
    """Return the buckets containing a target rank, with their first row's rank as ``_first``."""
    window = Window.partitionBy(*keys, "_start").orderBy("_cell")
    cumulative_rows = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_rows = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    buckets = values.groupBy(*keys, "_start", "_cell").agg(
        F.sum("_rows").alias("_rows"),
        F.count("*").alias("_distinct"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.max("_total").alias("_total"),
    )
    ranked = buckets.withColumns(
        {
            "_first": F.col("_start") + cumulative_rows - F.col("_rows"),
            "_total": F.coalesce("_total", total_rows),
        }
    )
    rank_filters = [
        _contains_rank(round_fn(_quantile_position(q)))
        for q in levels
        for round_fn in (F.floor, F.ceil)
    ]
    return ranked.filter(reduce(or_, rank_filters))


def _quantile_position(level: float) -> Column:
    return (F.col("_total") - 1) * float(level)


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_rows"))


def _interpolate(level: float) -> Column:
    position = _quantile_position(level)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
