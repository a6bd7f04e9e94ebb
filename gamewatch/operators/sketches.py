"""Single-pass estimates from Spark's mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.functions.sql_text import sql_name
from gamewatch.functions.structs import explode_rows
from gamewatch.functions.time import utc_date

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Sketches of 2**13 hashes count exactly up to that many values, and within about 1.1% beyond.
DISTINCT_SKETCH_BITS = 13


def approx_quantiles(
    df: DataFrame, column: str, levels: Sequence[float]
) -> list[float | None]:
    """Return a column's approximate quantiles, or None for each level if it has no values."""
    estimates = df.agg(
        F.percentile_approx(column, list(levels), QUANTILE_ACCURACY)
    ).first()[0]
    return estimates or [None] * len(levels)


def estimate_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per ``percentile_level`` with the exact ``row_count`` and the ``estimate``."""
    levels = [percentile / 100 for percentile in percentiles]
    aggregated = df.agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(column, levels, QUANTILE_ACCURACY).alias("estimates"),
    )
    return aggregated.select(
        explode_rows(
            {
                "percentile_level": F.lit(percentile),
                "row_count": F.col("row_count"),
                "estimate": F.col("estimates")[i],
            }
            for i, percentile in enumerate(percentiles)
        )
    )


def estimate_item_quantity_quartiles(
    events: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Summarise quantities per item: exact count, min, max and mean, and approximate quartiles."""
    quartiles = F.percentile_approx("quantity", [0.25, 0.5, 0.75], accuracy).cast(
        "array<double>"
    )
    return (
        events.filter(F.isnotnull("item_id") & F.isnotnull("quantity"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("quantity_count"),
            F.min("quantity").alias("quantity_min"),
            F.max("quantity").alias("quantity_max"),
            F.avg("quantity").alias("quantity_mean"),
            *[quartiles[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])],
        )
    )


def estimate_distinct_players_per_item(
    events: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS
) -> DataFrame:
    """Estimate distinct players per item and UTC day, plus an overall row with a null day.

    A theta sketch retains the smallest hashes, so it is unaffected by duplicates and row order.
    The overall estimate merges the daily sketches to avoid a second scan.
    """
    # Hash the id first: the sketch ignores the empty string, which is a valid id.
    id_hash = F.when(F.isnotnull("player_id"), F.xxhash64("player_id"))
    daily_sketches = (
        events.filter(F.isnotnull("item_id") & F.isnotnull("event_timestamp"))
        .groupBy("item_id", utc_date("event_timestamp").alias("event_day"))
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_agg(id_hash, sketch_bits).alias("players"),
        )
    )
    approx_players = F.theta_sketch_estimate(F.theta_union_agg("players", sketch_bits))
    return (
        daily_sketches.withColumn(
            "event_day", F.explode(F.array("event_day", F.lit(None)))
        )
        .groupBy("item_id", "event_day")
        .agg(
            F.sum("events").alias("event_count"), approx_players.alias("approx_players")
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Return each column's frequent values (heavy hitters) as strings, with approximate counts.

    Every value whose fraction of a column's non-null rows exceeds ``support`` is included, and
    none below ``support / 2``. A sketch with ``m`` slots has a count error of at most ``3.5 / m``
    of the rows, so ``20 / support`` slots are enough for a cutoff midway between the two bounds.
    """
    top_k = math.ceil(2 / support)
    slots = math.ceil(20 / support)
    aggregated = df.agg(
        *[
            F.expr(
                f"CAST(approx_top_k({name}, {top_k}, {slots}) FILTER (WHERE {name} IS NOT NULL)"
                " AS array<struct<column_value: string, approx_count: bigint>>)"
            ).alias(f"top_{i}")
            for i, name in enumerate(map(sql_name, columns))
        ],
        *[F.count(column).alias(f"rows_{i}") for i, column in enumerate(columns)],
    )
    per_column = explode_rows(
        {
            "column_name": F.lit(c),
            "top": F.col(f"top_{i}"),
            "column_rows": F.col(f"rows_{i}"),
        }
        for i, c in enumerate(columns)
    )
    return (
        aggregated.select(per_column)
        .select("column_name", F.inline("top"), "column_rows")
        .filter(F.col("approx_count") >= 0.75 * support * F.col("column_rows"))
    )
