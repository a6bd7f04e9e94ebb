"""Exploratory summaries for event logs too large to plot or load in a notebook."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.functions.numeric import equal_width_bin
from gamewatch.operators.joins import fill_report_grid
from gamewatch.operators.quantiles import quantiles
from gamewatch.operators.ranking import descending_order, get_top_n
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, and exact row, null and distinct counts.

    Each column is profiled with a single-column scan. Together the scans read the table once and
    avoid the row expansion caused by multiple distinct counts in one aggregation.
    """

    def profile_column(ordinal: int, name: str, data_type: str) -> DataFrame:
        counts_df = df.groupBy(df[name].alias("value")).agg(F.count("*").alias("rows"))
        null_rows = F.when(F.isnull("value"), F.col("rows"))
        return counts_df.agg(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(null_rows), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )

    profiles = [
        profile_column(ordinal, *column)
        for ordinal, column in enumerate(df.dtypes, start=1)
    ]
    return reduce(DataFrame.unionByName, profiles)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values (as strings) with their counts, most frequent first."""
    counts_df = df.groupingSets([[column] for column in columns], *columns).agg(
        F.count("*").alias("event_count")
    )
    name = F.coalesce(*[F.when(F.isnotnull(column), column) for column in columns])
    value = F.coalesce(*[F.col(column).cast("string") for column in columns])
    return (
        counts_df.select(
            name.alias("column_name"), value.alias("column_value"), "event_count"
        )
        .filter(F.isnotnull("column_value"))
        .orderBy("column_name", *descending_order("event_count", ["column_value"]))
    )


def describe_column(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, exact quartiles and max.

    The column is scanned about three times, so materialise ``df`` if it is expensive to compute.
    """
    quartiles = zip(QUARTILES, quantiles(df, column, list(QUARTILES.values())))
    return df.agg(
        F.count(column).alias(f"{column}_count"),
        F.avg(column).alias(f"{column}_mean"),
        F.stddev_samp(column).alias(f"{column}_std"),
        F.min(column).alias(f"{column}_min"),
        *[F.lit(value).cast("double").alias(name) for name, value in quartiles],
        F.max(column).alias(f"{column}_max"),
    )


def player_item_volumes(events: DataFrame) -> DataFrame:
    """Return the total quantity and timestamped event count per non-null player and item."""
    return (
        events.filter(F.isnotnull("player_id") & F.isnotnull("item_id"))
        .groupBy("player_id", "item_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
            F.count("event_timestamp").alias("event_count"),
        )
    )


def top_player_items(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` player-item pairs by total quantity, ranked from 1."""
    sort_order = descending_order("total_quantity", ["player_id", "item_id"])
    return get_top_n(player_item_volumes(events), n, sort_order, "pair_rank")


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count rows in equal-width bins between a column's min and max, including empty bins.

    The last bin includes its upper edge. A constant column spans its value plus or minus 0.5, and
    an empty or all-null column produces no bins.
    """
    values_df = materialize(df.select(column).dropna())
    low, high = values_df.agg(F.min(column), F.max(column)).first()
    binned_df = values_df.select(
        equal_width_bin(F.col(column), low, high, bins).alias("bin")
    )
    counts_df = binned_df.groupBy("bin").agg(F.count("*").alias("row_count"))

    edges = []
    if low is not None:
        start, span = (low, high - low) if low < high else (low - 0.5, 1)
        edges = [
            (i, start + span * i / bins, start + span * (i + 1) / bins)
            for i in range(bins)
        ]
    grid_df = create_local_df(
        df.sparkSession, edges, "bin int, lower_edge double, upper_edge double"
    )
    return fill_report_grid(grid_df, counts_df, ["row_count"])


def density_grid(
    df: DataFrame, x: str, y: str, bins: int = 50, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-empty (``x_bin``, ``y_bin``) cell, as a bounded-size 2D histogram.

    All ``by`` groups share the same bin edges. Rows missing either value are dropped.
    """
    points_df = materialize(df.select(*by, x, y).dropna(subset=[x, y]))
    x_low, x_high, y_low, y_high = points_df.agg(
        F.min(x), F.max(x), F.min(y), F.max(y)
    ).first()
    binned_df = points_df.select(
        *by,
        equal_width_bin(F.col(x), x_low, x_high, bins).alias("x_bin"),
        equal_width_bin(F.col(y), y_low, y_high, bins).alias("y_bin"),
    )
    return binned_df.groupBy(*binned_df.columns).agg(F.count("*").alias("row_count"))
