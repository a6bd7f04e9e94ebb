"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Each paragraph (a line of text) is hashed into MinHash bands tuned to the similarity threshold.
Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into
connected components. Each component is kept only in its earliest document.

Paragraph similarity misses passages pasted into the middle of a paragraph. To catch these, each
window of ``min_words`` words also contributes its minimizer: the half-length n-gram with the
smallest hash. Paragraphs and minimizers are both called units. A duplicate minimizer is extended
in both directions for as long as the words around both copies match.

The earliest document with a minimizer may contain only part of the passage that later ones share,
so each window of ``min_words`` words around a shared minimizer is also matched against those of all
other texts. This finds every exact duplicate of that length, up to 64-bit hash collisions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.llm import arrays
from gamewatch.llm.components import leaders
from gamewatch.llm.copies import (
    key_results_by_digest,
    deduplicate_texts,
    join_results_by_digest,
    rank_texts,
    sum_column,
)
from gamewatch.llm.shared_keys import Records, find_shared_keys
from gamewatch.llm.shingles import (
    HashLists,
    rolling_hashes,
    shingle_sets,
    word_hashes,
    word_spans,
)
from gamewatch.llm.verification import Similarity, similar_components
from gamewatch.operators.joins import salted_join
from gamewatch.sources.scratch import materialize, materialized

MAX_HASHES = 64

_UNIT_SCHEMA = "text_id long, doc long, start int, end int, text string, flanks binary, keys array<long>"
_WINDOW_SCHEMA = "id long, doc long, start int, key long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, removed array<struct<start:int,end:int,kept_in:long>>"


def tune_bands(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the most selective LSH ``(bands, rows)`` that achieves ``recall`` at ``threshold``."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie strictly between 0 and 1")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = 50,
    recall: float = 0.999,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words duplicated from documents with smaller ids.

    Returns each row's ``doc_id``, remaining ``text``, original word count ``n_words``, and
    ``removed`` spans. Each span has ``start`` and ``end`` word offsets and ``kept_in``, the lowest
    id of a document that retains it. Shorter duplicates, such as a common line, and duplicates
    within a single document are kept.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    method = _DedupConfig(
        similarity, min_words, *tune_bands(similarity.threshold, recall)
    )
    rows = rank_texts(docs)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_text_slices(batch["text"]):
                yield _remove_duplicate_spans(batch[chunk], method)

    return join_results_by_digest(
        rows, _find_duplicates_by_text(rows, method)
    ).mapInArrow(deduplicate_batches, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupConfig:
    similarity: Similarity
    min_words: int
    bands: int
    rows: int

    @property
    def stretch(self) -> int:
        """The minimizer length, in words."""
        return math.ceil(self.min_words / 2)

    @property
    def reach(self) -> int:
        """The maximum number of words a duplicate passage extends past its outermost minimizer."""
        return self.min_words - self.stretch


class _TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = arrays.to_byte_buffer(texts)
        self.starts, self.ends = word_spans(self.data, self.byte_offsets)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.owners = arrays.sizes_to_parent_indices(np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return word_hashes(self.data, self.starts, self.ends)


@materialized
def _find_duplicates_by_text(rows: DataFrame, method: _DedupConfig) -> DataFrame:
    """Find each text's exact duplicate ``passages`` and near-duplicate ``repeats``.

    ``repeats`` holds the units whose connected component first appears in an earlier document.
    """
    texts = deduplicate_texts(rows)
    collisions = _find_key_collisions(texts, method)
    passages = _find_verbatim_passages(texts, collisions, method)
    units = _get_candidate_units(texts, collisions, method)
    units = units.withColumn("rank", F.struct("doc", "start", "flanks"))

    distinct_units = deduplicate_texts(units, "keys")
    bands = distinct_units.select(
        "id", F.explode("keys").alias("key"), F.lit(True).alias("asks")
    )
    buckets = bands.groupBy("key").agg(
        F.min("id").alias("group"), F.count("*").alias("size")
    )
    members = salted_join(
        bands, materialize(buckets.filter("size > 1")), ["key"], row_count="size"
    )
    component_leaders = leaders(
        similar_components(members, distinct_units, method.similarity), distinct_units
    )

    canonical = F.coalesce("leader", "first")
    duplicate = F.struct(
        "start",
        "end",
        "flanks",
        canonical["doc"].alias("kept_in"),
        canonical["flanks"].alias("there"),
    )
    duplicates = (
        join_results_by_digest(
            units, materialize(key_results_by_digest(distinct_units, component_leaders))
        )
        .filter(canonical["doc"] < F.col("doc"))
        .groupBy(F.col("text_id").alias("id"))
        .agg(F.collect_list(duplicate).alias("repeats"))
    )
    return key_results_by_digest(texts, duplicates.join(passages, "id", "full"))


@materialized
def _find_key_collisions(texts: DataFrame, method: _DedupConfig) -> DataFrame:
    """Return the spans and keys of each text's ``units`` that share a key with another text."""
    line_count = F.col("bytes") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    collisions = find_shared_keys(
        texts.select("id", "text"),
        lambda batch: _unit_keys(batch, method),
        "id long, start int, end int",
        sum_column(
            texts, line_count * method.bands + F.ceil(F.col("bytes") / method.min_words)
        ),
    )
    return (
        collisions.repartition("id")
        .groupBy("id", "start", "end")
        .agg(F.collect_list("key").alias("keys"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end", "keys")).alias("units"))
    )


@materialized
def _find_verbatim_passages(
    texts: DataFrame, collisions: DataFrame, method: _DedupConfig
) -> DataFrame:
    """Find each text's ``passages``: consecutive windows that also occur in earlier documents."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_text_slices(batch["text"]):
                yield _window_keys(batch[chunk], method)

    minimizers = F.filter(
        "units", lambda unit: unit["end"] - unit["start"] == method.stretch
    )
    shared_minimizers = collisions.select(
        "id", minimizers["start"].alias("starts")
    ).filter(F.size("starts") > 0)
    candidate_texts = texts.select("id", "first", "text").join(shared_minimizers, "id")
    windows = materialize(candidate_texts.mapInArrow(hash_windows, _WINDOW_SCHEMA))
    first_occurrences = materialize(
        windows.groupBy("key")
        .agg(F.min("doc").alias("kept_in"), F.count("*").alias("size"))
        .filter("size > 1")
    )

    run_id = F.col("start") - F.row_number().over(
        Window.partitionBy("id").orderBy("start")
    )
    passage = F.struct(
        F.min("start").alias("start"),
        (F.max("start") + method.min_words).alias("end"),
        F.min("kept_in").alias("kept_in"),
    )
    return (
        salted_join(windows, first_occurrences, ["key"], row_count="size")
        .filter(F.col("kept_in") < F.col("doc"))
        .withColumn("run", run_id)
        .groupBy("id", "run")
        .agg(passage.alias("passage"))
        .groupBy("id")
        .agg(F.collect_list("passage").alias("passages"))
    )


@materialized
def _get_candidate_units(
    texts: DataFrame, collisions: DataFrame, method: _DedupConfig
) -> DataFrame:
    """Return the paragraphs and minimizers that share a key with another text, with those keys."""

    def extract_batch_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_text_slices(batch["text"]):
                yield _extract_units(batch[chunk], method)

    candidate_texts = texts.select("id", "first", "text").join(collisions, "id")
    return candidate_texts.mapInArrow(extract_batch_units, _UNIT_SCHEMA)


def _unit_keys(batch: pa.RecordBatch, method: _DedupConfig) -> Iterator[Records]:
    words = _TokenizedTexts(batch["text"])
    ids = batch["id"].to_numpy()
    hashes = words.hashes()

    def build_span_fields(
        starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        text_idx = words.owners[starts]
        text_offsets = words.offsets[text_idx]
        return {
            "id": ids[text_idx],
            "start": starts - text_offsets,
            "end": ends - text_offsets,
        }

    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    bounds = np.union1d(line_starts, words.offsets)
    paragraphs = build_span_fields(bounds[:-1], bounds[1:])
    shingles = shingle_sets(HashLists(hashes, bounds), method.similarity.width)
    for keys in _band_keys(shingles, method):
        yield Records(keys, paragraphs)

    ngram_hashes = rolling_hashes(hashes, method.stretch)
    starts = _minimizer_positions(ngram_hashes, words.owners, method)
    yield Records(
        arrays.mix64(ngram_hashes[starts]),
        build_span_fields(starts, starts + method.stretch),
    )


def _band_keys(shingles: HashLists, method: _DedupConfig) -> Iterator[np.ndarray]:
    """For each LSH band, yield a hash of each shingle set's MinHash values in that band."""
    values = shingles.hashes.astype(np.uint32)
    multipliers = (
        arrays.mix64(np.arange(method.bands * method.rows)).astype(np.uint32) | 1
    )
    for band, permutations in enumerate(multipliers.reshape(method.bands, -1)):
        keys = np.full(len(shingles.sizes), band << 32, np.uint64)
        for multiplier in permutations:
            keys = arrays.mix64(
                keys + np.minimum.reduceat(values * multiplier, shingles.offsets[:-1])
            )
        yield keys


def _minimizer_positions(
    ngram_hashes: np.ndarray, text_idx: np.ndarray, method: _DedupConfig
) -> np.ndarray:
    """Return the start of each n-gram with the smallest hash in a text's ``min_words`` window."""
    window_minima = arrays.sliding_reduce(np.minimum, ngram_hashes, method.reach + 1)
    if not len(window_minima):
        return np.zeros(0, int)
    window_minima[
        text_idx[: len(window_minima)] != text_idx[method.min_words - 1 :]
    ] = 0
    max_minima = arrays.sliding_reduce(
        np.maximum, np.pad(window_minima, method.reach), method.reach + 1
    )
    return np.flatnonzero(ngram_hashes == max_minima)


def _window_keys(batch: pa.RecordBatch, method: _DedupConfig) -> pa.RecordBatch:
    """Hash every window of ``min_words`` words that contains a minimizer listed in ``starts``.

    Comparing ``flanks`` is not enough: across thousands of texts, their short hashes collide.
    """
    words = _TokenizedTexts(batch["text"])
    text_idx, starts = arrays.flatten_lists(batch["starts"])
    starts = words.offsets[text_idx] + starts.to_numpy()
    min_starts = np.maximum(starts - method.reach, words.offsets[text_idx])
    max_starts = np.minimum(starts, words.offsets[text_idx + 1] - method.min_words)
    is_window_start = np.zeros(len(words.starts), bool)
    is_window_start[
        arrays.concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))
    ] = True
    window_starts = np.flatnonzero(is_window_start)
    text_idx = words.owners[is_window_start]
    return pa.record_batch(
        {
            "id": batch["id"].take(text_idx),
            "doc": batch["first"].take(text_idx),
            "start": (window_starts - words.offsets[text_idx]).astype(np.int32),
            "key": rolling_hashes(words.hashes(), method.min_words)[window_starts].view(
                np.int64
            ),
        }
    )


def _extract_units(batch: pa.RecordBatch, method: _DedupConfig) -> pa.RecordBatch:
    """Extract each unit's text and ``flanks``: 16-bit hashes of the context words on each side."""
    words = _TokenizedTexts(batch["text"])
    text_idx, units = arrays.flatten_lists(batch["units"])
    starts, ends = (
        words.offsets[text_idx] + units.field(name).to_numpy()
        for name in ("start", "end")
    )
    context_offsets = np.arange(method.reach)
    context_idx = np.hstack(
        [starts[:, None] - 1 - context_offsets, ends[:, None] + context_offsets]
    )
    flanks = words.hashes().astype("<u2").take(context_idx, mode="clip")
    flanks[
        (context_idx < words.offsets[text_idx, None])
        | (context_idx >= words.offsets[text_idx + 1, None])
    ] = 0
    flank_offsets = np.arange(len(text_idx) + 1) * 4 * method.reach
    text = arrays.extract_spans(words.data, words.starts[starts], words.ends[ends - 1])
    return pa.record_batch(
        {
            "text_id": batch["id"].take(text_idx),
            "doc": batch["first"].take(text_idx),
            "start": units.field("start"),
            "end": units.field("end"),
            "text": text.cast(pa.string()),
            "flanks": arrays.to_binary_array(flanks.ravel(), flank_offsets).cast(
                pa.binary()
            ),
            "keys": units.field("keys"),
        }
    )


def _remove_duplicate_spans(
    batch: pa.RecordBatch, method: _DedupConfig
) -> pa.RecordBatch:
    words = _TokenizedTexts(batch["text"])
    text_idx, starts, ends, kept_in = _find_duplicate_spans(
        batch, np.diff(words.offsets), method
    )
    # Leave a gap between texts so that spans from adjacent texts are not merged.
    base_offsets = words.offsets + np.arange(len(words.offsets))
    merged_starts, merged_ends = arrays.merge_spans(
        base_offsets[text_idx] + starts, base_offsets[text_idx] + ends
    )
    source_ids = np.full(len(merged_starts), np.iinfo(np.int64).max)
    np.minimum.at(
        source_ids, np.searchsorted(merged_ends, base_offsets[text_idx] + ends), kept_in
    )

    is_long = merged_ends - merged_starts >= method.min_words
    text_idx = np.searchsorted(base_offsets, merged_starts[is_long], side="right") - 1
    starts = merged_starts[is_long] - base_offsets[text_idx]
    ends = merged_ends[is_long] - base_offsets[text_idx]
    removed = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32), source_ids[is_long]],
        ["start", "end", "kept_in"],
    )
    # Also remove the whitespace that follows each span.
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[text_idx] + ends
    ]
    text = arrays.remove_spans(
        words.data,
        words.byte_offsets,
        words.starts[words.offsets[text_idx] + starts],
        np.minimum(next_word_starts, words.byte_offsets[text_idx + 1]),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": text.cast(pa.string()),
            "n_words": np.diff(words.offsets),
            "removed": pa.ListArray.from_arrays(
                text_idx.searchsorted(range(len(base_offsets))), removed
            ),
        }
    )


def _find_duplicate_spans(
    batch: pa.RecordBatch, word_counts: np.ndarray, method: _DedupConfig
) -> np.ndarray:
    """Return the text index, start word, end word and source document of each duplicate span.

    Covers units extended over matching context, exact passages, and full copies of earlier texts.
    """
    text_idx, duplicates = arrays.flatten_lists(batch["repeats"])
    flanks, canonical_flanks = (
        arrays.to_byte_buffer(duplicates.field(name))[0]
        .view("<u2")
        .reshape(-1, 2, method.reach)
        for name in ("flanks", "there")
    )
    left_matches, right_matches = (
        np.logical_and.accumulate(flanks == canonical_flanks, axis=2).sum(axis=2).T
    )
    starts = np.maximum(duplicates.field("start").to_numpy() - left_matches, 0)
    ends = np.minimum(
        duplicates.field("end").to_numpy() + right_matches, word_counts[text_idx]
    )
    extended_spans = text_idx, starts, ends, duplicates.field("kept_in").to_numpy()

    passage_text_idx, passages = arrays.flatten_lists(batch["passages"])
    verbatim_spans = passage_text_idx, *(
        passages.field(name).to_numpy() for name in ("start", "end", "kept_in")
    )

    first_doc_ids = batch["first"].to_numpy()
    copy_idx = np.flatnonzero(batch["rank"].to_numpy() > first_doc_ids)
    full_text_spans = (
        copy_idx,
        np.zeros_like(copy_idx),
        word_counts[copy_idx],
        first_doc_ids[copy_idx],
    )
    return np.hstack([extended_spans, verbatim_spans, full_text_spans])
