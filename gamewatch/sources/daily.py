"""Helpers for writing tables partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Salt buckets per day. These spread a day across tasks even if it is too small for Spark to split.
_WRITERS_PER_DAY = 4


def rebalance_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Salt and rebalance ``df`` so that each day is written in parallel to a few files.

    Unlike a repartition, a rebalance coalesces small partitions and splits large ones.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(*df.columns), F.lit(_WRITERS_PER_DAY))
    )
    return salted_df.hint("rebalance", day_column, "_salt").drop("_salt")
