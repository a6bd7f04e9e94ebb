"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See each stage's operators for how they handle null and
empty texts, duplicate rows, null ids and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.llm import jobs
from gamewatch.llm.jaccard_join import drop_near_duplicates
from gamewatch.llm.packing import assemble_sequences, pack_pieces
from gamewatch.llm.quality import filter_accepted
from gamewatch.llm.secret_scan import redact_secrets
from gamewatch.llm.verification import Similarity
from gamewatch.session import build_session
from gamewatch.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the labelled data in ``sf_dir``."""
    return filter_accepted(docs, jobs.train_corpus_ranker(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero or more copies of each document with the same id."""
    mixed = jobs.mix_weighted_sources(
        docs.withColumn("row", F.struct("*")), keep=("row",)
    )
    copies = F.explode(F.array_repeat("row", F.col("copies").cast("int")))
    return mixed.select(copies.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and split it into pieces assigned to sequences."""
    return pack_pieces(jobs.tokenize_with_checksums(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the training sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output
    )
