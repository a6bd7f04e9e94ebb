"""Joins between a large, skewed table and a lookup table with one row per key.

A single hot account or market can make up a third of the log, so a plain shuffle join would
leave one task with a third of the work. The lookup side is usually small, but it grows with the
data, so its size is checked before it is broadcast.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of rows per task when salting a hot key.
ROWS_PER_TASK = 2_000_000

# Only the largest keys are salted. Any other holds under 1/10,000 of the rows and joins unsalted.
MAX_SPLIT_KEYS = 10_000

# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast at 32 MB of values.
# With ten million keys the false positive rate is about 1%.
BLOOM_FILTER_WORDS = 2**21
_BITS_PER_KEY = 4


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the uncompressed size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold_bytes = _get_broadcast_threshold(df)
    if threshold_bytes < 0:
        return False
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for name, data_type in df.dtypes:
        if data_type == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_count: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``df`` to ``lookup`` with a null-safe inner, left or semi join.

    A small lookup is broadcast. A large one uses ``salted_join``, with ``bloom_prefilter`` dropping
    unneeded rows before the shuffle. If the lookup has every key of ``df``, ``row_count`` names
    the lookup column holding each key's row count, and the prefilter is skipped.

    ``lookup`` is read more than once, so materialise it if it is expensive to compute.
    """
    if can_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    if row_count is None and how != "left":
        df = bloom_prefilter(df, lookup, keys)
    return salted_join(
        df, lookup, keys, how, row_count=row_count, rows_per_task=rows_per_task
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_count: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` to spread it over several tasks.

    Finding the hot keys, matched or not, takes a pass over ``df``. If the lookup has every
    potentially hot key, give its per-key count column as ``row_count`` to skip that pass.
    """
    if row_count is None:
        key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    else:
        key_counts = lookup.select(*keys, F.col(row_count).alias("_rows"))
    hot_keys = F.broadcast(
        key_counts.filter(F.col("_rows") > rows_per_task)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_SPLIT_KEYS)
        .select(*keys, F.ceil(F.col("_rows") / rows_per_task).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by input partition ID: it is stable across task retries and, unlike a row hash, it also
    # spreads exact duplicates.
    salted_df = join_null_safe(df, hot_keys, keys, "left").select(
        *df.columns, (F.spark_partition_id() % num_salts).alias("_salt")
    )
    salted_lookup = join_null_safe(lookup, hot_keys, keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return join_null_safe(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return a superset of the rows whose key is in ``lookup``, without shuffling ``df``.

    Uses a blocked Bloom filter: each key sets a few bits in one of ``words`` words, and only
    non-zero words are broadcast. Returns ``df`` unfiltered if the session disables broadcasts.
    """
    if _get_broadcast_threshold(df) < 0:
        return df
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(words))
    bit_offsets = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    masks = [
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(key_mask).alias("_bits"))
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(bloom, might_contain, "left_semi")


def fill_report_grid(
    grid: DataFrame, aggregates: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Left join a fixed report ``grid`` to ``aggregates``, filling null ``count_columns`` with 0.

    ``aggregates`` is grouped by the columns it shares with the grid, so it has no more rows than
    the grid.
    """
    keys = [column for column in grid.columns if column in aggregates.columns]
    return grid.join(F.broadcast(aggregates), keys, "left").fillna(
        0, list(count_columns)
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    size = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
