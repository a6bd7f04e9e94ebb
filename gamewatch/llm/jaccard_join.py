"""Exact partition-based Jaccard similarity self-join, following Deng et al. (2015).

Sets are grouped into bands by size, and within each band the shingles are hashed into a fixed
number of segments. Two similar sets differ in at most ``h`` shingles. Each segment has two probe
steps: a set with no exact subset match differs there by at least one shingle, and a set with no
match within one deletion by at least two. By the pigeonhole principle, ``h + 1`` steps in total
are guaranteed to find every similar set.

Every subset is indexed with its one-deletion neighbourhood. More probe steps are available than a
set needs, so it skips those with the longest posting lists, such as boilerplate and empty
segments. Candidates from the remaining steps are verified exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    segment_sums,
    iter_text_slices,
)
from gamewatch.llm.components import leaders
from gamewatch.llm.copies import (
    key_results_by_digest,
    deduplicate_texts,
    join_results_by_digest,
    rank_texts,
    sum_column,
)
from gamewatch.llm.shared_keys import Records, find_shared_keys
from gamewatch.llm.shingles import WORD_PATTERN, HashLists
from gamewatch.llm.verification import BLOCK_TEXTS, Similarity, similar_components
from gamewatch.operators.joins import salted_join
from gamewatch.sources.scratch import materialize, materialized


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component. A text shorter than the
    shingle size counts as one shingle. A text that is null or has no words has no shingles and is
    never linked. The threshold is inclusive. Each row is matched on its own text, even if its id
    is duplicated or null. A null id is never the ``component_id`` of a component with a non-null
    id. Other columns are ignored, and empty input produces empty output.
    """
    rows = rank_texts(docs).withColumn("rank", F.col("doc_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("leader")).otherwise(
        F.col("doc_id")
    )
    return join_results_by_digest(
        rows, _find_representatives_by_text(rows, similarity, block_texts)
    ).select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the minimum id per ``jaccard_components`` component, with all columns.

    Texts without words are never linked, so they are all kept.
    """
    doc_id = F.col("doc_id")
    has_words = F.coalesce("text", F.lit("")).rlike(WORD_PATTERN)
    rank = F.struct(
        doc_id.isNull().alias("last"), doc_id, F.xxhash64("text").alias("tie")
    )
    rows = docs.filter(has_words).select(
        F.struct("*").alias("row"), "text", rank.alias("rank")
    )
    joined = join_results_by_digest(
        rows, _find_representatives_by_text(rows, similarity, BLOCK_TEXTS)
    )
    representatives = joined.filter(F.col("rank") == F.col("leader")).dropDuplicates(
        ["rank"]
    )
    return representatives.select("row.*").union(docs.filter(~has_words))


@materialized
def _find_representatives_by_text(
    rows: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Return each text's ``n_shingles`` and ``leader``, the minimum rank in its component."""

    @F.arrow_udf("n_shingles long, spare long")
    def compute_set_stats(texts: pa.Array) -> pa.Array:
        sizes = np.concatenate(
            [
                similarity.sets(texts[row_slice]).sizes
                for row_slice in iter_text_slices(texts)
            ]
        )
        spare_steps = 2 * _segment_counts(
            _size_band(sizes), similarity
        ) - _required_probe_steps(sizes, similarity)
        return pa.StructArray.from_arrays([sizes, spare_steps], ["n_shingles", "spare"])

    texts = deduplicate_texts(rows)
    set_stats = materialize(
        texts.select("id", compute_set_stats("text").alias("set")).select("id", "set.*")
    )
    index = find_shared_keys(
        texts.select("id", "text"),
        lambda batch: _build_index_entries(batch, similarity),
        "id long, segment int, deleted boolean, guest boolean",
        expected_records=2 * sum_column(set_stats, "n_shingles"),
    )
    groups = _candidate_groups(
        index, materialize(_select_cheapest_probes(index, set_stats))
    )
    representatives = leaders(
        similar_components(groups, texts, similarity, block_texts), texts
    )
    results = set_stats.drop("spare").join(representatives, "id", "left")
    return key_results_by_digest(texts, results).withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band ``b`` of each size, such that ``2 ** (b - 1) < size <= 2 ** b``."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _required_probe_steps(sizes: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return one plus the maximum symmetric difference with a similar set that is no larger."""
    numerator, denominator = similarity.ratio
    return 2 * sizes * (denominator - numerator) // (denominator + numerator) + 1


def _segment_counts(bands: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return the segment count that lets a band's largest set skip a third of its probe steps."""
    return -(-3 * _required_probe_steps(1 << bands, similarity) // 4)


def _build_index_entries(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[Records]:
    """Index each set in its own band, and as a ``guest`` in the next if it could match there."""
    sets = similarity.sets(batch["text"])
    ids = batch["id"].to_numpy()
    sizes, bands = sets.sizes, _size_band(sets.sizes)
    numerator, denominator = similarity.ratio
    for band_offset, mask in enumerate(
        [sizes > 0, sizes * denominator >= ((1 << bands) + 1) * numerator]
    ):
        selected_sets = HashLists(
            sets.hashes[np.repeat(mask, sizes)], sizes_to_offsets(sizes[mask])
        )
        for deleted, (keys, set_indices, segments) in enumerate(
            _signatures(selected_sets, bands[mask] + band_offset, similarity)
        ):
            fields = {"id": ids[mask][set_indices], "segment": segments}
            yield Records(
                keys,
                {**fields, "deleted": deleted, "guest": band_offset},
                bool(deleted),
            )


def _signatures(
    sets: HashLists, bands: np.ndarray, similarity: Similarity
) -> Iterator[tuple]:
    """Yield (keys, set indices, segments) for all subsets, then for their one-deletion variants."""
    counts = _segment_counts(bands, similarity)
    segments = concat_ranges(0, counts)
    set_indices = sizes_to_parent_indices(sets.sizes)
    # Hashes are sorted within each set, so a segment's shingles are contiguous.
    shingle_segments = (sets.hashes >> 32).view(np.int64) * counts[set_indices] >> 32
    subset_indices = sizes_to_offsets(counts)[set_indices] + shingle_segments
    hash_sums = segment_sums(
        sets.hashes,
        sizes_to_offsets(np.bincount(subset_indices, minlength=len(segments))),
    )
    hash_sums += mix64(np.repeat(bands, counts) << 32 | segments)
    yield mix64(hash_sums), sizes_to_parent_indices(counts), segments
    yield mix64(hash_sums[subset_indices] - sets.hashes), set_indices, shingle_segments


def _select_cheapest_probes(index: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Select the posting lists, identified by ``key`` and ``deleted``, that each set must probe.

    Lists that contain no other set are omitted. Step 1 of a segment probes identical subsets.
    Step 2 probes subsets with one shingle added or removed. Its cost includes that of step 1, so
    step 2 is always skipped first.
    """
    deleted = F.col("deleted")
    n_subsets = F.col("wholes")
    n_variants = F.col("entries") - F.col("wholes")
    key_stats = index.groupBy("key").agg(
        F.count("*").alias("entries"),
        F.count_if(~deleted).alias("wholes"),
        F.min(F.when(~deleted, F.col("id"))).alias("first_whole"),
        F.min(F.when(deleted, F.col("id"))).alias("first_part"),
    )

    def build_probe(step: int, targets_variants: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(targets_variants).alias("deleted"),
            F.col("first_part" if targets_variants else "first_whole").alias("group"),
            cost.alias("cost"),
        )

    candidate_probes = F.when(
        deleted, F.array(build_probe(2, False, n_subsets))
    ).otherwise(
        F.array(build_probe(1, False, n_subsets - 1), build_probe(2, True, n_variants))
    )
    own_band_entries = index.filter(~F.col("guest"))
    entries_with_stats = salted_join(
        own_band_entries, materialize(key_stats), ["key"], row_count="entries"
    )
    segment_window = Window.partitionBy("id", "segment").orderBy("step")
    cost_desc_window = Window.partitionBy("id").orderBy(
        F.desc("so_far"), F.desc("step"), "segment"
    )
    return (
        entries_with_stats.join(set_stats.select("id", "spare"), "id")
        .select("id", "spare", "segment", "key", F.inline(candidate_probes))
        .withColumn("so_far", F.sum("cost").over(segment_window))
        .withColumn("place", F.dense_rank().over(cost_desc_window))
        .filter((F.col("place") > F.col("spare")) & (F.col("cost") > 0))
        .select("key", "deleted", "group", "id")
    )


def _candidate_groups(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Group each probed posting list with its query sets, using its minimum id as ``group``.

    Near-duplicates share many lists, so keying on the minimum id merges them into few groups.
    """
    probed_lists = probes.select("key", "deleted", "group").distinct()
    entries = salted_join(
        index.select("key", "deleted", "id"), probed_lists, ["key", "deleted"]
    )
    queries = probes.select("group", "id", F.lit(True).alias("asks"))
    return queries.union(entries.select("group", "id", F.lit(False)))
