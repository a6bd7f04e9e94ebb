"""Connected components by exact Jaccard similarity, without materializing all candidate pairs.

Each task compares a bounded tile of texts at once and emits at most one edge per text. Most
candidate groups fit in one tile. Larger groups are first split into blocks by two independent hash
partitionings, which is enough to connect a dense cluster of near-duplicates. Only texts outside the
main component are then compared with the whole group. This preserves connectivity while processing
dense clusters in linear time.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.llm.arrays import sizes_to_parent_indices, runs
from gamewatch.llm.components import EDGE_SCHEMA, connected_components, local_star_edges
from gamewatch.llm.shingles import HashLists, shingle_sets, hash_text_words
from gamewatch.llm.tiles import replicate_into_tiles
from gamewatch.operators.joins import bloom_prefilter, salted_join
from gamewatch.sources.scratch import materialize, materialized

# Approximate block capacity, in texts and in bytes.
BLOCK_TEXTS = 512
BLOCK_BYTES = 1 << 20

_SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` on ``width``-word shingles."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError("width must be positive, and threshold between 0.5 and 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> HashLists:
        """Return the shingle set of each text."""
        return shingle_sets(hash_text_words(texts), self.width)


@materialized
def similar_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the ``connected_components`` of similar texts in the output of ``deduplicate_texts``.

    ``members`` assigns a text ``id`` to a ``group``, and may list an id any number of times. Each
    query member (``asks`` is true) is effectively compared with every other member of its group.
    """
    row_weight = F.least(
        F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / block_texts)), F.lit(0.5)
    )
    distinct_members = members.groupBy("group", "id").agg(F.max("asks").alias("asks"))
    members = materialize(
        distinct_members.join(texts.select("id", row_weight.alias("load")), "id")
    )
    group_aggs = F.sum("load").alias("full"), F.count("*").alias("size")
    groups = materialize(
        members.groupBy("group").agg(*group_aggs).filter(F.col("size") > 1)
    )
    total_blocks, max_group_blocks = groups.agg(
        F.ceil(F.sum("full")), F.max("full")
    ).first()
    members = materialize(salted_join(members, groups, ["group"], row_count="size"))
    texts = bloom_prefilter(texts.select("id", "text"), members, ["id"])

    is_large = F.col("full") > 1
    replicated = members.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), is_large.cast("int")))
    )
    block = F.pmod(F.xxhash64("group", "cut", "id"), F.ceil("full"))
    tiles = replicated.select("id", F.xxhash64("group", "cut", block).alias("tile"))
    batch_key = F.pmod("tile", F.lit(total_blocks or 1))
    components = connected_components(
        _find_similarity_edges(tiles, batch_key, texts, similarity)
    )
    if (max_group_blocks or 0) <= 1:
        return components

    tiles = replicate_into_tiles(
        _cross_component_comparisons(members.filter(is_large), components),
        F.col("load"),
    )
    return connected_components(
        components.union(
            _find_similarity_edges(tiles, F.col("tile"), texts, similarity)
        )
    )


def _cross_component_comparisons(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build two comparisons per group that pair each query with all members outside its component.

    The first pairs queries outside the main component with all members. The second pairs queries
    inside it with non-query members outside it. Groups with the same main component overlap
    heavily, so they are merged first.
    """
    members = materialize(
        members.join(components, "id", "left").select(
            "group", "id", "asks", "load", F.coalesce("root", "id").alias("root")
        )
    )
    main_components = (
        members.groupBy("group", "root")
        .agg(F.count_if("asks").alias("askers"), F.count("*").alias("size"))
        .groupBy("group")
        .agg(
            F.max(F.struct("askers", "root"))["root"].alias("main"),
            F.sum("size").alias("size"),
        )
    )
    is_query = F.col("asks")
    in_main_component = F.col("root") == F.col("main")

    def build_side(comparison_id: int, is_left: bool, condition: Column) -> Column:
        group = F.xxhash64("main", F.lit(comparison_id)).alias("group")
        return F.when(condition, F.struct(group, F.lit(is_left).alias("is_left")))

    sides = F.array(
        build_side(0, True, is_query & ~in_main_component),
        build_side(0, False, F.lit(True)),
        build_side(1, True, is_query & in_main_component),
        build_side(1, False, ~is_query & ~in_main_component),
    )
    joined = salted_join(
        members, materialize(main_components), ["group"], row_count="size"
    )
    merged = joined.groupBy("main", "id", "root", "load").agg(
        F.max("asks").alias("asks")
    )
    return materialize(merged.select("id", "load", F.inline(F.array_compact(sides))))


def _find_similarity_edges(
    tiles: DataFrame, batch_key: Column, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges connecting the similar texts in each tile, with one UDF call per ``batch_key``."""

    def find_batch_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        ids = table["id"].to_numpy()
        shingles = similarity.sets(table["text"].combine_chunks())
        edges = []
        for start, size in zip(*runs(table["tile"].to_numpy()), strict=True):
            offsets = shingles.offsets[start : start + size + 1]
            tile_shingles = HashLists(
                shingles.hashes[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            left, right = (
                ids[start + indices]
                for indices in _similar_pairs(tile_shingles, *threshold_ratio)
            )
            edges.append(
                local_star_edges(left, right) if len(left) > size else (left, right)
            )
        return pa.table(list(local_star_edges(*np.hstack(edges))), ["id", "root"])

    threshold_ratio = similarity.ratio
    tiled_texts = tiles.select("id", "tile", batch_key.alias("batch")).join(texts, "id")
    return tiled_texts.groupBy("batch").applyInArrow(find_batch_edges, EDGE_SCHEMA)


def _similar_pairs(
    shingles: HashLists, numerator: int, denominator: int
) -> tuple[np.ndarray, ...]:
    """Return index pairs of similar sets, counting shared shingles by incidence matrix products."""
    sizes = shingles.sizes
    order = np.argsort(shingles.hashes, kind="stable")
    _, doc_freqs = runs(shingles.hashes[order])
    rows = sizes_to_parent_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = sizes_to_parent_indices(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, count in zip(*runs(columns // _SHINGLES_PER_STEP), strict=True):
        chunk_columns = columns[start : start + count] % _SHINGLES_PER_STEP
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start : start + count], chunk_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    unions = sizes[:, None] + sizes - intersections
    left, right = np.nonzero(
        (intersections * denominator >= unions * numerator) & (intersections > 0)
    )
    return left[left < right], right[left < right]
