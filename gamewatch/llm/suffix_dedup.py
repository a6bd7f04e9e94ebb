"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the minimum hash of
its shorter substrings. Equal windows have equal anchors, so a window whose anchor occurs in no
other text cannot be a duplicate, and any partitioning by anchor co-locates equal windows.

Each shard builds a suffix array of its passages by external induced sorting. Equal windows are then
adjacent with a full-length common prefix, and only those in the earliest document are kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.llm import arrays
from gamewatch.llm.copies import (
    NULL_ID_RANK,
    key_results_by_digest,
    deduplicate_texts,
    join_results_by_digest,
    rank_texts,
    sum_column,
)
from gamewatch.llm.induced_sorting import (
    MAX_DEPTH,
    MAX_IN_MEMORY_ELEMENTS,
    suffix_array,
)
from gamewatch.llm.shared_keys import Records, find_shared_keys
from gamewatch.llm.spill import SpillBuffer, spillable_zeros
from gamewatch.operators.joins import salted_join
from gamewatch.sources.scratch import materialize, materialized

SHARD_BYTES = 4 << 20

# Rare anchors are partitioned by the first text containing them, which keeps a duplicated passage
# contiguous. More frequent anchors are partitioned by anchor hash, and hot anchors by window hash.
RARE_ANCHOR_THRESHOLD = 32
HOT_ANCHOR_THRESHOLD = 100_000

# Passages are split after this many windows, which bounds runs of a repeated byte in a shard.
_PASSAGE_WINDOWS = 2048

# Terminates each passage in a shard. This byte never occurs in UTF-8.
_SEPARATOR = 0xFF

_SPANS_TYPE = "array<struct<start:long,end:long>>"


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    memory: int = MAX_IN_MEMORY_ELEMENTS,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans (``start`` and ``end``)
    and ``kept`` bytes, which may split a multi-byte character. Texts are UTF-8. Matches never cross
    document boundaries and are all computed on the original input. The remaining arguments only
    affect performance.

    Null texts are treated as empty. Rows with equal ids are not deduplicated against each other,
    and null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if not 8 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_DEPTH}")
    rows = rank_texts(docs)
    duplicates = _find_duplicates_by_text(
        rows, min_bytes, shard_bytes, memory, hot_anchor
    )
    docs_with_spans = join_results_by_digest(rows, duplicates).select(
        "doc_id", "text", _spans_to_remove(min_bytes)
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_text_slices(batch["text"]):
                yield _remove_duplicate_spans(batch[row_slice])

    return docs_with_spans.mapInArrow(
        deduplicate_batches,
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary",
    )


def _spans_to_remove(min_bytes: int) -> Column:
    """Return a full-text span for exact duplicates of at least ``min_bytes``, else ``spans``."""
    size = F.octet_length("text")
    full_span = F.array(F.struct(F.lit(0), size)).cast(_SPANS_TYPE)
    is_duplicate = (F.col("rank") > F.col("first")) & (size >= min_bytes)
    return F.when(is_duplicate, full_span).otherwise(F.col("spans")).alias("spans")


@materialized
def _find_duplicates_by_text(
    rows: DataFrame, min_bytes: int, shard_bytes: int, memory: int, hot_anchor: int
) -> DataFrame:
    """Find the ``spans`` of each text that also occur in an earlier text."""

    def find_shard_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_duplicate_windows(batches, min_bytes, memory)

    texts = deduplicate_texts(rows)
    passages = _find_candidate_passages(texts, min_bytes, hot_anchor)
    distinct_passages = deduplicate_texts(passages, "route")
    shard = F.pmod(
        "route", F.lit(sum_column(distinct_passages, "bytes") // shard_bytes + 1)
    ).alias("shard")
    duplicate_spans = materialize(
        distinct_passages.select("id", "first", "text", shard)
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, "id long, start long, end long")
    )
    span = F.struct("start", "end")
    spans_by_passage = duplicate_spans.groupBy("id").agg(
        F.collect_list(span).alias("spans")
    )
    spans_by_text = (
        join_results_by_digest(
            passages,
            materialize(key_results_by_digest(distinct_passages, spans_by_passage)),
        )
        .select("text_id", "offset", F.inline(_spans_to_remove(min_bytes)))
        .withColumns(
            {bound: F.col(bound) + F.col("offset") for bound in ("start", "end")}
        )
        .groupBy(F.col("text_id").alias("id"))
        .agg(F.collect_list(span).alias("spans"))
    )
    return key_results_by_digest(texts, spans_by_text)


@materialized
def _find_candidate_passages(
    texts: DataFrame, min_bytes: int, hot_anchor: int
) -> DataFrame:
    """Find runs of candidate duplicate windows sharing a ``route``, with their bytes as ``text``."""
    anchors = find_shared_keys(
        texts.select("id", "text"),
        lambda batch: [_build_anchor_records(batch, min_bytes)],
        "id long, start int, windows int",
        expected_records=2
        * sum_column(texts, "bytes")
        // (min_bytes - _anchor_bytes(min_bytes) + 2),
    )
    frequency = F.count("*")
    route = F.when(frequency > hot_anchor, None).when(
        frequency > RARE_ANCHOR_THRESHOLD, F.xxhash64("key")
    )
    routes = anchors.groupBy("key").agg(
        route.otherwise(F.xxhash64(F.min("id"))).alias("route"), frequency.alias("uses")
    )
    anchors_by_text = (
        salted_join(anchors, materialize(routes), ["key"], row_count="uses")
        .repartition("id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "windows", "route")).alias("anchors"))
    )

    def extract_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_text_slices(batch["text"]):
                yield _extract_passages(batch[row_slice], min_bytes)

    schema = "text_id long, rank long, offset long, route long, text binary"
    return (
        texts.select("id", "first", "text")
        .join(anchors_by_text, "id")
        .mapInArrow(extract_passage_batches, schema)
    )


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor size in bytes: about half a window, aligned to 64-bit words."""
    return 8 * max(1, min_bytes // 16)


def _build_anchor_records(batch: pa.RecordBatch, min_bytes: int) -> Records:
    """Build one record for each run of consecutive windows with the same anchor."""
    data, offsets = arrays.to_byte_buffer(batch["text"])
    word_hashes = arrays.mix64(arrays.uint64_windows(data))
    anchor_width = _anchor_bytes(min_bytes)
    hashes = word_hashes[: max(len(data) - anchor_width + 1, 0)].copy()
    for shift in range(8, anchor_width, 8):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + len(hashes)]
    anchors = arrays.sliding_reduce(np.minimum, hashes, min_bytes - anchor_width + 1)

    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[arrays.runs(anchors)[0]] = is_boundary[offsets] = is_boundary[
        window_ends
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_indices]
    starts = boundaries[:-1][in_bounds]
    text_indices = text_indices[in_bounds]
    fields = {
        "id": batch["id"].to_numpy()[text_indices],
        "start": starts - offsets[text_indices],
        "windows": np.diff(boundaries)[in_bounds],
    }
    return Records(arrays.mix64(anchors[starts]), fields)


def _extract_passages(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    data, offsets = arrays.to_byte_buffer(batch["text"])
    text_indices, anchors = arrays.flatten_lists(batch["anchors"])
    counts = anchors.field("windows").to_numpy()
    windows = arrays.concat_ranges(
        offsets[text_indices] + anchors.field("start").to_numpy(), counts
    )

    # Set the low bit of every route to reserve 0 for non-candidate windows.
    routes = np.zeros(len(data), np.int64)
    routes[windows] = np.repeat(
        anchors.field("route").fill_null(0).to_numpy() | 1, counts
    )
    hot_windows = windows[np.repeat(np.array(anchors.field("route").is_null()), counts)]
    routes[hot_windows] = (
        arrays.hash_spans(data, hot_windows, np.full(len(hot_windows), min_bytes)).view(
            np.int64
        )
        | 1
    )

    starts, counts = arrays.runs(routes)
    starts, counts = starts[routes[starts] != 0], counts[routes[starts] != 0]
    passage_counts = -(-counts // _PASSAGE_WINDOWS)
    ends = np.repeat(starts + counts, passage_counts)
    starts = (
        np.repeat(starts, passage_counts)
        + arrays.concat_ranges(0, passage_counts) * _PASSAGE_WINDOWS
    )
    ends = np.minimum(ends, starts + _PASSAGE_WINDOWS) + min_bytes - 1
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "text_id": batch["id"].take(text_indices),
            "rank": batch["first"].take(text_indices),
            "offset": starts - offsets[text_indices],
            "route": routes[starts] >> 1,
            "text": arrays.extract_spans(data, starts, ends),
        }
    )


def _find_duplicate_windows(
    passages: Iterator[pa.RecordBatch], min_bytes: int, memory: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's passages whose windows also occur in an earlier document."""
    buffers = [
        SpillBuffer(dtype, memory) for dtype in (np.uint8, np.int64, np.int64, np.int64)
    ]
    data, offsets, ids, suffix_ranks = buffers
    offsets.append(np.zeros(1))
    for batch in (
        b[row_slice]
        for b in passages
        for row_slice in arrays.iter_text_slices(b["text"])
    ):
        batch_data, batch_offsets = arrays.to_byte_buffer(batch["text"])
        offsets.append(
            data.length + batch_offsets[1:] + np.arange(1, len(batch_offsets))
        )
        data.append(np.insert(batch_data, batch_offsets[1:], _SEPARATOR))
        ids.append(batch["id"].to_numpy())
        # Suffixes that do not start a full window rank last, so they never count as the earliest.
        ranks = np.column_stack([batch["first"], np.full(len(batch), NULL_ID_RANK)])
        counts = np.column_stack(
            [np.diff(batch_offsets) - min_bytes + 1, np.full(len(batch), min_bytes)]
        )
        suffix_ranks.append(np.repeat(ranks.ravel(), counts.ravel()))
    data, offsets, ids, suffix_ranks = (buffer.finish() for buffer in buffers)

    # Suffixes that start with the same window form an equivalence class.
    suffix_classes, min_ranks = (
        spillable_zeros(len(data) + 1, np.int64, memory) for _ in range(2)
    )
    min_ranks[:], class_ids = NULL_ID_RANK, np.zeros(1, np.int64)
    for positions, lcp_lengths in suffix_array(data, min_bytes, memory):
        class_ids = class_ids[-1] + np.cumsum(lcp_lengths < min_bytes)
        suffix_classes[positions] = class_ids
        np.minimum.at(min_ranks, class_ids, suffix_ranks.take(positions))

    for chunk_start in range(0, len(data), arrays.SLICE_BYTES):
        chunk = slice(chunk_start, min(chunk_start + arrays.SLICE_BYTES, len(data)))
        candidates = chunk_start + np.flatnonzero(
            min_ranks.take(suffix_classes[chunk]) < suffix_ranks[chunk]
        )
        duplicates = candidates[
            candidates + min_bytes
            < offsets[np.searchsorted(offsets, candidates, side="right")]
        ]
        starts, ends = arrays.merge_spans(duplicates, duplicates + min_bytes)
        passage_indices = np.searchsorted(offsets, starts, side="right") - 1
        columns = [
            ids[passage_indices],
            starts - offsets[passage_indices],
            ends - offsets[passage_indices],
        ]
        yield pa.record_batch(columns, ["id", "start", "end"])


def _remove_duplicate_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = arrays.to_byte_buffer(batch["text"])
    text_indices, spans = arrays.flatten_lists(batch["spans"])
    # Leave a gap between texts so that spans cannot merge across text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = arrays.merge_spans(
        *[
            padded_offsets[text_indices] + spans.field(bound).to_numpy()
            for bound in ("start", "end")
        ]
    )
    text_indices = np.searchsorted(padded_offsets, starts, side="right") - 1
    merged_spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_indices], ends - padded_offsets[text_indices]],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(starts, padded_offsets), merged_spans
            ),
            "kept": arrays.remove_spans(
                data, offsets, starts - text_indices, ends - text_indices
            ),
        }
    )
