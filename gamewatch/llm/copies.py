"""Deduplicate identical texts before expensive processing, then join results back to all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.operators.joins import salted_join
from gamewatch.sources.scratch import materialize

NULL_ID_RANK = 2**63 - 1

# These rows include the full text, so use fewer rows per task than for narrow rows.
_COPIES_PER_TASK = 50_000


def rank_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes empty) and a ``rank`` by id with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce("text", F.lit(""))
    rank = F.coalesce(doc_id, F.lit(NULL_ID_RANK))
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), rank.alias("rank"))


def deduplicate_texts(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize one row per distinct ``text``, with the maximum of each of ``extra_cols``.

    Adds a unique ``id``, the text's ``digest`` and size (``bytes``), its row count (``copies``) and
    its minimum rank (``first``). Partial aggregation collapses duplicates before the shuffle.
    """
    aggs = F.min("rank").alias("first"), F.count("*").alias("copies")
    metadata_cols = {
        "digest": _text_digest(),
        "bytes": F.octet_length("text").cast("long"),
        "id": F.monotonically_increasing_id(),
    }
    deduped_df = df.groupBy("text").agg(
        *aggs, *[F.max(name).alias(name) for name in extra_cols]
    )
    return materialize(deduped_df.withColumns(metadata_cols), compression="zstd")


def key_results_by_digest(deduped_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``deduplicate_texts`` metadata to the results on ``id`` to key them by digest."""
    metadata_df = deduped_df.select("id", "digest", "first", "copies")
    return metadata_df.join(results_df, "id", "left").drop("id")


def join_results_by_digest(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join materialized ``key_results_by_digest`` output to each row on its text digest."""
    hashed_df = df.withColumn("digest", _text_digest())
    joined = salted_join(
        hashed_df,
        results_df,
        ["digest"],
        row_count="copies",
        rows_per_task=_COPIES_PER_TASK,
    )
    return joined.drop("digest", "copies")


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))
