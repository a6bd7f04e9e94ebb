"""Bin-pack token pieces into as few training sequences as possible.

Pieces are hash-partitioned into shards that each reflect the corpus's length distribution. Within
a shard, the Martello and Toth (1990) reduction fixes every set of up to three pieces that dominates
all other ways to fill its longest piece's sequence, since some optimal packing must contain it.
The remaining pieces are packed with best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    to_byte_buffer,
)
from gamewatch.llm.tokens import ID_TYPE
from gamewatch.sources.scratch import materialize

# Each shard may leave a partially filled sequence, so shards are as large as a task can easily pack.
PIECES_PER_SHARD = 65_536


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack pieces contiguously by ``length``, adding ``sequence_id`` and the ``offset`` within it.

    Duplicate rows are placed separately, and ties follow input order. A length that is null or
    outside ``1..max_tokens`` raises an error. Packing tasks receive lengths but no token data.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        pieces.withColumn("_row", F.monotonically_increasing_id()), "zstd"
    )
    n_shards = max(1, -(-indexed.count() // pieces_per_shard))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), ("_row", "ascending")])
        sequences = pack_lengths(rows["length"].to_pylist(), max_tokens)
        lengths = np.array([length for sequence in sequences for length in sequence])
        piece_counts = np.array([len(sequence) for sequence in sequences])
        starts = sizes_to_offsets(lengths)[:-1]
        offsets = starts - np.repeat(
            starts[sizes_to_offsets(piece_counts)[:-1]], piece_counts
        )
        sequence_ids = (
            sizes_to_parent_indices(piece_counts) * n_shards + rows["shard"][0].as_py()
        )
        order = np.argsort(lengths, kind="stable")
        return pa.table(
            {
                "_row": rows["_row"],
                "sequence_id": sequence_ids[order],
                "offset": offsets[order],
            }
        )

    placements = (
        indexed.select(
            "_row", "length", F.pmod(F.xxhash64("_row"), F.lit(n_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "_row long, sequence_id long, offset long")
    )
    return indexed.join(placements.hint("shuffle_hash"), "_row").drop("_row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``input_ids`` and per-piece ``doc_ids`` and ``offsets``."""

    @F.arrow_udf("array<int>")
    def deserialize_ids(ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(ids)
        return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))

    piece = F.struct("offset", "doc_id", deserialize_ids("ids").alias("ids")).alias(
        "piece"
    )
    return (
        packed.select("sequence_id", piece)
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths into sequences using dominance reduction, then best-fit decreasing."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    dominant_sets, remaining = reduce_by_dominance(lengths, capacity)
    return dominant_sets + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    lengths: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the sets that can be fixed without losing optimality, and the remaining lengths."""
    counts = Counter(lengths)
    # No dominance rule inspects more than four pieces of one length, so track at most four of each.
    candidates = sorted(
        length for length, count in counts.items() for _ in range(min(count, 4))
    )
    dominant_sets = []
    for length in sorted(counts, reverse=True):
        while counts[length]:
            candidates.pop(bisect_left(candidates, length))
            partners = _dominant_partners(candidates, capacity - length)
            insort(candidates, length)
            if partners is None:
                break
            dominant_sets.append([length, *partners])
            for packed_length in dominant_sets[-1]:
                counts[packed_length] -= 1
                if counts[packed_length] < 4:
                    candidates.pop(bisect_left(candidates, packed_length))
    return dominant_sets, list(counts.elements())


def _dominant_partners(lengths: list[int], residual: int) -> list[int] | None:
    """Find up to two lengths that dominate every other way to fill the ``residual`` capacity.

    ``lengths`` must be sorted ascending. Returns ``None`` if no dominance rule applies.
    """
    n_feasible = bisect_right(lengths, residual)
    if not n_feasible:
        return []
    longest = lengths[n_feasible - 1]
    if longest == residual or n_feasible == 1 or sum(lengths[:2]) > residual:
        return [longest]
    if n_feasible > 2 and sum(lengths[:3]) <= residual:
        return None

    low, high = _best_fit_pair(lengths, n_feasible, residual)
    if longest >= lengths[low] + lengths[high]:
        return [longest]
    longer = bisect_right(lengths, lengths[low])
    two_longer_fit = (
        longer + 2 <= n_feasible and sum(lengths[longer : longer + 2]) <= residual
    )
    return (
        [longest, lengths[low]]
        if lengths[high] == longest and not two_longer_fit
        else None
    )


def _best_fit_pair(
    lengths: list[int], n_feasible: int, residual: int
) -> tuple[int, int]:
    """Return the indices of the pair that best fills ``residual``; ties go to the most uneven."""
    best_pair, best_total = (0, 1), 0
    low, high = 0, n_feasible - 1
    while low < high and best_total < residual:
        total = lengths[low] + lengths[high]
        if total > residual:
            high -= 1
            continue
        if total > best_total:
            best_pair, best_total = (low, high), total
        low += 1
    return best_pair


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Place each length, longest first, in the sequence that minimizes residual capacity."""
    sequences = []
    sequences_by_residual = defaultdict(list)
    residuals = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(residuals, length)
        if index == len(residuals):
            residual, sequence = capacity, []
            sequences.append(sequence)
        else:
            residual = residuals[index]
            sequence = sequences_by_residual[residual].pop()
            if not sequences_by_residual[residual]:
                residuals.pop(index)
        sequence.append(length)
        if not sequences_by_residual[residual - length]:
            insort(residuals, residual - length)
        sequences_by_residual[residual - length].append(sequence)
    return sequences
