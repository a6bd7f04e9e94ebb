"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile cutoff.

A text's *merit* (its raw score) is linear in its features. The probability that one text is
preferred to another is the logistic function of their difference in merit. The weights minimise
the logistic loss over preference pairs. Raw scores only define a ranking, so the acceptance cutoff
is chosen after fitting, as a quantile of the raw scores of the whole corpus.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.llm.arrays import (
    sizes_to_parent_indices,
    to_byte_buffer,
    iter_text_slices,
)
from gamewatch.llm.shingles import shingle_sets, hash_text_words
from gamewatch.operators.joins import join_lookup
from gamewatch.operators.quantiles import quantiles
from gamewatch.sources.scratch import materialize, scratch_scope

# Maximum number of training documents sampled from each class.
SAMPLE_PER_LABEL = 5_000

_WORD_BUCKETS = 128
_PAIRS_PER_DOCUMENT = 4
_PAIRS_PER_STEP = 4096
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker: feature weights (None if all texts tie) and the minimum accepted merit."""

    weights: np.ndarray | None = None
    cutoff: float = 0.0

    def merit(self, text: Column | str) -> Column:
        """Return the raw score of the full text, treating null as empty."""
        weights = self.weights
        if weights is None:
            return F.lit(0.0)

        @F.arrow_udf("double")
        def merit(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                (text_features(texts[chunk]) * weights).sum(1)
                for chunk in iter_text_slices(texts)
            ]
            return pa.array(np.concatenate(chunk_scores))

        return merit(text)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is preferred to one at the cutoff."""
        return 1 / (1 + F.exp(self.cutoff - self.merit(text)))


@scratch_scope()
def fit_quality_ranker(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_per_label: int = SAMPLE_PER_LABEL,
    seed: int = 42,
) -> QualityRanker:
    """Fit a ranker that prefers documents whose ``labels.quality`` is 1 to those where it is 0.

    The weights are fitted on up to ``sample_per_label`` documents per class. The cutoff is the
    exact ``reject_share`` quantile of the raw scores of all ``docs``; by default that fraction is
    estimated from all labels. Labels that are null, have no id or conflict are ignored. If either
    class has no examples, no preference pairs exist and the ranker accepts all texts.
    """
    docs = docs.select("doc_id", "text")
    valid_labels = materialize(
        labels.filter(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    negatives, positives = _sample_features(docs, valid_labels, sample_per_label, seed)
    if not len(negatives) or not len(positives):
        return QualityRanker()

    pair_idx = np.arange(_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives)))
    winner_idx = pair_idx % len(positives)
    loser_idx = np.random.default_rng(seed).permutation(pair_idx) % len(negatives)
    ranker = QualityRanker(
        fit_bradley_terry(
            np.vstack([positives, negatives]), winner_idx, len(positives) + loser_idx
        )
    )

    raw_scores = materialize(docs.select("doc_id", ranker.merit("text").alias("merit")))
    cutoff_quantile = (
        _rejection_quantile(raw_scores, valid_labels)
        if reject_share is None
        else reject_share
    )
    [cutoff] = quantiles(raw_scores, "merit", [cutoff_quantile])
    return replace(ranker, cutoff=cutoff)


def score_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add ``score``, the probability of being preferred to a text at the cutoff, and ``predicted``.

    ``predicted`` is 1 when ``score >= 0.5``, so ties with the cutoff are accepted. Each row is
    scored from its ``text`` alone, treating null as empty. Existing columns with these names are
    overwritten.
    """
    scored = docs.withColumn("score", ranker.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_accepted(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as 1, unchanged."""
    return docs.filter(ranker.score("text") >= 0.5)


def fit_bradley_terry(
    features: np.ndarray,
    winner_idx: np.ndarray,
    loser_idx: np.ndarray,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit weights that rank row ``winner_idx[i]`` above ``loser_idx[i]``, using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = ridge * weights
        hessian = ridge * np.eye(len(weights))
        for start in range(0, len(winner_idx), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            differences = features[winner_idx[chunk]] - features[loser_idx[chunk]]
            error_prob = np.exp(-np.logaddexp(0, differences @ weights))
            gradient -= error_prob @ differences
            scaled = differences * np.sqrt(error_prob * (1 - error_prob))[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if step @ gradient < 1e-6:
            break
    return weights


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text of byte frequency, word frequency, length and repetition features."""
    data, offsets = to_byte_buffer(texts)
    byte_lengths = np.diff(offsets)
    text_words = hash_text_words(texts)
    word_counts = np.maximum(text_words.sizes, 1)
    text_idx = sizes_to_parent_indices(text_words.sizes)
    hashes = text_words.hashes
    repeat_text_idx = text_idx[1:][
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    return np.column_stack(
        [
            _sqrt_frequencies(data, byte_lengths, 256),
            _sqrt_frequencies(
                (hashes % _WORD_BUCKETS).view(np.int64), text_words.sizes, _WORD_BUCKETS
            ),
            np.log(word_counts) / math.log(1000),
            1 / np.sqrt(word_counts),
            np.log1p(byte_lengths / word_counts),
            np.bincount(repeat_text_idx, minlength=len(texts)) / word_counts,
            *[
                shingle_sets(text_words, n).sizes / np.maximum(word_counts - n + 1, 1)
                for n in (1, 3)
            ],
        ]
    )


def _sqrt_frequencies(values: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the square root of each value's relative frequency per text, to upweight rare ones."""
    flat_idx = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values
    counts = np.bincount(flat_idx, minlength=len(sizes) * n_bins).reshape(-1, n_bins)
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _sample_features(
    docs: DataFrame, labels: DataFrame, sample_per_label: int, seed: int
) -> list[np.ndarray]:
    """Sample up to ``sample_per_label`` documents per class by hash and collect their features.

    Returns the negative feature matrix, then the positive one.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = np.vstack(
            [text_features(texts[chunk]) for chunk in iter_text_slices(texts)],
            dtype="f4",
        )
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    sort_keys = F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    negatives, positives = (
        labels.filter(F.col("quality") == q).orderBy(*sort_keys).limit(sample_per_label)
        for q in (0, 1)
    )
    sample = (
        docs.join(F.broadcast(negatives.union(positives)), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = np.array(list(sample["features"].to_numpy()))
    return [matrix[sample["quality"].to_numpy() == quality] for quality in (0, 1)]


def _rejection_quantile(raw_scores: DataFrame, labels: DataFrame) -> float:
    """Return the corpus quantile that rejects as many labelled documents as there are negatives."""
    labelled = materialize(join_lookup(raw_scores, labels, ["doc_id"]))
    [cutoff] = quantiles(
        labelled, "merit", [_boundary_quantile(labelled, F.col("quality") == 0)]
    )
    return _boundary_quantile(raw_scores, F.col("merit") < cutoff)


def _boundary_quantile(df: DataFrame, condition: Column) -> float:
    """Return the quantile midway between ranks k and k + 1, where k rows match ``condition``."""
    n_matching, n_rows = df.agg(F.count_if(condition), F.count("*")).first()
    return max(0.0, (n_matching - 0.5) / (n_rows - 1))
