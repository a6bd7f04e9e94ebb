"""Corpus jobs over a data directory with ``documents``, ``labels`` and ``embeddings`` tables."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.errors import ConfigurationError
from gamewatch.llm.embedding_dedup import measure_recall, near_duplicate_vectors
from gamewatch.llm.expressions import array_sum
from gamewatch.llm.fingerprints import fingerprint
from gamewatch.llm.jaccard_join import jaccard_components
from gamewatch.llm.language_id import fit_language_filters, identify_languages
from gamewatch.llm.mixing import (
    mix_sources,
    with_document_sizes,
    compute_source_sizes,
    with_source_targets,
)
from gamewatch.llm.packing import assemble_sequences, pack_pieces
from gamewatch.llm.paragraph_dedup import remove_repeated_paragraphs
from gamewatch.llm.quality import QualityRanker, fit_quality_ranker, score_quality
from gamewatch.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from gamewatch.llm.suffix_dedup import remove_repeated_strings
from gamewatch.llm.tokens import tokenize_into_pieces
from gamewatch.llm.verification import Similarity
from gamewatch.operators.ranking import add_global_row_number
from gamewatch.sources.files import join_path
from gamewatch.sources.tables import open_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
MIN_COSINE = 0.9

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return open_table(spark, join_path(data_dir, f"{table}.parquet"))


def is_held_out() -> Column:
    """Flag documents in the holdout split, the third of the corpus reserved for evaluation.

    The flag is null for a null id; those rows are also excluded from training.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's placement."""
    return pack_pieces(
        tokenize_with_checksums(read_corpus(spark, sf_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents and return the token ids of each training sequence."""
    pieces = tokenize_with_checksums(read_corpus(spark, sf_dir))
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum.

    The tokenizer file only needs to exist on the driver.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder with {TOKENIZER_FILE}"
        )
    pieces = tokenize_into_pieces(
        docs, Path(resolved_dir, TOKENIZER_FILE).read_text("utf-8"), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's copy count so the training mix matches the source weights."""
    mixed = mix_weighted_sources(read_corpus(spark, sf_dir))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_weighted_sources(
    docs: DataFrame,
    keep: tuple[str, ...] = (),
    weights: Sequence[float] = SOURCE_WEIGHTS,
) -> DataFrame:
    """Run ``mix_sources`` with ``weights`` assigned to sources round-robin.

    Sources are sorted by code point, nulls last.
    """
    sized_docs = with_document_sizes(docs, keep)
    sources = add_global_row_number(
        compute_source_sizes(sized_docs), [F.asc_nulls_last("source")], "turn"
    )
    weight = F.lit(list(weights))[((F.col("turn") - 1) % len(weights)).cast("int")]
    return mix_sources(
        sized_docs, with_source_targets(sources.withColumn("weight", weight))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with filters fitted on the training split."""
    docs = read_corpus(spark, sf_dir)
    filters = fit_language_filters(docs.filter(~is_held_out()))
    return identify_languages(docs, filters).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the secrets in every document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a ranker fitted on the training split."""
    scored = score_quality(
        read_corpus(spark, sf_dir), train_corpus_ranker(spark, sf_dir)
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted")


def train_corpus_ranker(spark: SparkSession, sf_dir: str) -> QualityRanker:
    """Train a quality ranker on the ``labels`` table, excluding the holdout split."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_quality_ranker(read_corpus(spark, sf_dir), labels)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a similarity-preserving fingerprint of every document's text."""
    return read_corpus(spark, sf_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        read_corpus(spark, sf_dir), Similarity(width=3, threshold=0.9)
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, keeping the first of each cluster."""
    return near_duplicate_vectors(read_corpus(spark, sf_dir, "embeddings"), MIN_COSINE)


def embedding_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the index's recall of near-duplicate pairs on every hundredth embedding."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    clusters = similar_embeddings(spark, sf_dir)
    return measure_recall(vectors, clusters, F.col("vec_id") % 100 == 0, MIN_COSINE)


def repeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove long passages that are exact or near duplicates of those in earlier documents."""
    return remove_repeated_paragraphs(read_corpus(spark, sf_dir)).select(
        "doc_id", "n_words", *_removal_counts(), "text"
    )


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_strings(read_corpus(spark, sf_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _removal_counts() -> list[Column]:
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    n_spans = F.size("removed").cast("long")
    return [array_sum(lengths, "long").alias("n_removed"), n_spans.alias("n_spans")]
