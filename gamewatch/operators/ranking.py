"""Select the top rows of a table or group without sorting or collecting all of it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.sources.scratch import materialize


def descending_order(value_column: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Build a total order: ``value_column`` descending, ``tie_breakers`` ascending, nulls last."""
    return [F.desc(value_column), *map(F.asc_nulls_last, tie_breakers)]


def repartition_and_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rebalance and sort ``df``; intended for a selective filter on a large aggregate.

    A distributed sort runs its upstream stage twice, first to sample it. Adding a shuffle in
    between means only the few filtered rows are read twice.
    """
    return df.hint("rebalance").orderBy(*order)


def get_top_n(
    df: DataFrame, n: int, order: Sequence[Column], rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based rank as the first column.

    Each task keeps its local top ``n``, and only the final ``n`` rows reach the ranking window.
    """
    rank = F.row_number().over(Window.orderBy(*order)).alias(rank_column)
    return df.orderBy(*order).limit(n).select(rank, "*")


def add_global_row_number(
    df: DataFrame, order: Sequence[Column], rank_column: str
) -> DataFrame:
    """Add a global 1-based row number by ``order`` as the last column.

    Each range partition is numbered independently, then offset by the number of preceding rows.
    Only the row counts, one per shuffle partition, are moved to a single partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, rank.alias(rank_column)
    )


def max_by_struct(
    value_column: str,
    tie_breaker: str,
    columns: Sequence[str],
    where: Column | None = None,
) -> Column:
    """Aggregate to a struct of ``columns`` from the group's row with the highest ``value_column``.

    Ties are broken by smallest ``tie_breaker``, nulls last. With ``where``, only matching rows are
    considered, and a group with none yields null. Partial aggregation runs before the shuffle.
    """
    sort_key = F.struct(-F.col(value_column), F.isnull(tie_breaker), tie_breaker)
    return F.min_by(
        F.struct(*columns), sort_key if where is None else F.when(where, sort_key)
    )
