"""Partitioning of per-group cross joins into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.operators.joins import salted_join
from gamewatch.sources.scratch import materialize


def replicate_into_tiles(df: DataFrame, row_weight: Column) -> DataFrame:
    """Replicate rows so that each left-right pair in a group shares exactly one ``tile``.

    ``df`` must have ``group``, ``id`` and ``is_left`` columns. Each side is hash-partitioned by id
    into blocks, and ``row_weight`` is the fraction of a block that a row occupies. A tile pairs one
    left block with one right block.
    """
    is_left = F.col("is_left")
    num_left_blocks = F.col("_lefts")
    num_right_blocks = F.col("_rights")
    block_counts = df.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_left, row_weight))).alias("_lefts"),
        F.ceil(F.sum(F.when(~is_left, row_weight))).alias("_rights"),
        F.count("*").alias("_members"),
    )
    joined = salted_join(df, materialize(block_counts), ["group"], row_count="_members")
    block = F.pmod(
        F.xxhash64("id"), F.when(is_left, num_left_blocks).otherwise(num_right_blocks)
    )
    opposite_blocks = F.sequence(
        F.lit(0), F.when(is_left, num_right_blocks).otherwise(num_left_blocks) - 1
    )
    block_pair = F.when(is_left, F.array(block, "_other")).otherwise(
        F.array("_other", block)
    )
    return joined.withColumn("_other", F.explode(opposite_blocks)).select(
        *df.columns, F.xxhash64("group", block_pair).alias("tile")
    )
