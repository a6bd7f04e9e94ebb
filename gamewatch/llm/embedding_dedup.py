"""Near-duplicate embedding detection using an IVF-PQ index with exact reranking.

Each distinct vector is assigned to one inverted list and probes several. Its cosine similarity to
a list's members is estimated from their product quantisation (PQ) codes using lookup tables. The
estimation error is bounded by the member's quantisation error, so every candidate that could reach
the threshold is reranked, and a link is only missed if neither vector probes the other's list.
Long lists are split into tiles, each of which emits link counts and star edges instead of all
matching pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_byte_buffer,
    flatten_lists,
)
from gamewatch.llm.components import connected_components, leaders, local_star_edges
from gamewatch.llm.product_quantizer import (
    SUBSPACES,
    ProductQuantizer,
    fit_quantizer,
    padded_width,
)
from gamewatch.llm.tiles import replicate_into_tiles
from gamewatch.operators.joins import salted_join
from gamewatch.sources.scratch import materialize, materialized

# Maximum training sample size. The index has at most one inverted list per 16 sampled vectors.
SAMPLE_ROWS = 32_768
_SAMPLE_PER_LIST = 16

# Approximate number of rows on each side of a tile (members and queries).
BLOCK_ROWS = 1024

_PAIRS_PER_STEP = 8192

# Allowance for float32 rounding error in similarity estimates.
_ROUNDING_TOLERANCE = 1e-4


@materialized
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (in float64) is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the row has that id). ``recall`` is the approximate minimum
    probability of finding a pair at the threshold; more similar pairs are more likely to be found.
    Identical vectors are always linked.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite element, are
    never linked, nor are vectors of different lengths. Duplicate rows are counted individually.
    A null id is never the ``component_id`` of a component with a non-null id. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    cleaned = _nullify_invalid_embeddings(vectors)
    distinct = _distinct(cleaned, F.min("vec_id").alias("first"))
    valid = distinct.dropna(subset="embedding")

    # Broadcast only the arrays, since executors may not be able to import the quantizer class.
    quantizer = _fit_index(valid, threshold, recall, sample_rows, seed)
    index = vectors.sparkSession.sparkContext.broadcast(quantizer and vars(quantizer))
    matches = materialize(
        _search_neighbours(
            materialize(_with_pq_codes(valid, index)), index, threshold, block_rows
        )
    )
    representatives = leaders(
        connected_components(matches.dropna(subset="root")), distinct
    )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    results = materialize(
        distinct.join(link_counts, "id", "left").join(representatives, "id", "left")
    )

    is_valid = F.isnotnull("embedding")
    n_links = F.when(
        is_valid, F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    ).otherwise(0)
    component_id = F.when(is_valid, F.coalesce("leader", "first")).otherwise(
        F.col("vec_id")
    )
    return salted_join(cleaned, results, ["embedding"], row_count="copies").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@materialized
def measure_recall(
    vectors: DataFrame,
    found: DataFrame,
    is_query: Column,
    threshold: float = 0.9,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare ``found``, the output of ``near_duplicate_vectors``, with a brute-force search.

    Rows whose ``vec_id`` satisfies ``is_query`` are compared with all rows in blocks, so the cost
    is O(queries * rows). Returns a single row with the queries' ``true_links``, ``found_links``
    and ``recall``, which is null if there are no true links. Invalid vectors and duplicate rows
    are handled the same way as in the indexed search.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        width = len(tile["embedding"][0])
        query_matrix, member_matrix = (
            _to_scaled_matrix(side["embedding"].combine_chunks(), width)
            for side in sides
        )
        norms = np.outer(
            np.linalg.norm(query_matrix, axis=1), np.linalg.norm(member_matrix, axis=1)
        )
        is_same = np.equal.outer(*[side["id"].to_numpy() for side in sides])
        is_linked = is_same | (query_matrix @ member_matrix.T / norms >= threshold)
        link_counts = is_linked @ sides[1]["copies"].to_numpy() - is_same.sum(axis=1)
        return pa.table({"true_links": [link_counts @ sides[0]["queries"].to_numpy()]})

    valid = _nullify_invalid_embeddings(vectors).dropna(subset="embedding")
    distinct = _distinct(valid, F.count_if(is_query).alias("queries"))
    by_length = distinct.select("id", F.size("embedding").alias("group"), "queries")
    queries = by_length.filter(F.col("queries") > 0).withColumn("is_left", F.lit(True))
    both_sides = queries.union(by_length.withColumn("is_left", F.lit(False))).drop(
        "queries"
    )
    tiles = replicate_into_tiles(both_sides, F.lit(1 / block_rows)).join(distinct, "id")
    true_counts = tiles.groupBy("tile").applyInArrow(count_links, "true_links long")

    found_counts = found.filter(is_query).select(F.col("n_links").alias("found_links"))
    totals = true_counts.unionByName(found_counts, allowMissingColumns=True).agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("true_links", "found_links")
        ]
    )
    return totals.withColumn("recall", F.try_divide("found_links", "true_links"))


def _nullify_invalid_embeddings(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, nulling any vector that is not finite and non-zero."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    embedding = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")
    )
    return vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding"))


def _distinct(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Deduplicate by ``embedding`` and materialize with ``id``, ``copies`` and ``agg_expr``."""
    distinct = df.groupBy("embedding").agg(agg_expr, F.count("*").alias("copies"))
    return materialize(distinct.withColumn("id", F.monotonically_increasing_id()))


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaling each by a power of two to avoid overflow."""
    matrix = np.zeros((len(embeddings), width))
    row_indices, values = flatten_lists(embeddings)
    matrix[row_indices, concat_ranges(0, embeddings.value_lengths().to_numpy())] = (
        values
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _fit_index(
    vectors: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> ProductQuantizer | None:
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return None
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding", F.lit(seed)))
    embeddings = sample.limit(sample_rows).toArrow()["embedding"].combine_chunks()
    n_lists = max(1, min(math.isqrt(count), len(embeddings) // _SAMPLE_PER_LIST))
    unit_vectors = _l2_normalize(
        _to_scaled_matrix(embeddings, padded_width(dimensions))
    )
    return fit_quantizer(unit_vectors, n_lists, threshold, recall, seed)


def _with_pq_codes(vectors: DataFrame, index: Broadcast) -> DataFrame:
    """Add each vector's ``home`` list, PQ ``codes``, quantisation ``error`` and ``probes``."""

    @F.arrow_udf("home long, codes binary, error float, probes array<int>")
    def encode(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), BLOCK_ROWS)
        blocks = [embeddings[start : start + BLOCK_ROWS] for start in starts]
        quantizer = ProductQuantizer(**index.value)
        return pa.concat_arrays([_encode(block, quantizer) for block in blocks])

    encoded = vectors.withColumn("entry", encode("embedding"))
    return encoded.select("id", "copies", "embedding", "entry.*")


def _encode(embeddings: pa.Array, quantizer: ProductQuantizer) -> pa.Array:
    unit_vectors = _l2_normalize(
        _to_scaled_matrix(embeddings, quantizer.centroids.shape[1])
    )
    encoded = quantizer.encode(unit_vectors)
    probe_mask = quantizer.probes(unit_vectors)
    probe_mask[np.arange(len(probe_mask)), encoded.lists] = True
    codes = to_binary_array(
        encoded.codes.ravel(), np.arange(len(probe_mask) + 1) * SUBSPACES
    )
    probes = pa.ListArray.from_arrays(
        sizes_to_offsets(probe_mask.sum(1)), probe_mask.nonzero()[1].astype("i4")
    )
    return pa.StructArray.from_arrays(
        [encoded.lists, codes.cast(pa.binary()), encoded.errors, probes],
        ["home", "codes", "error", "probes"],
    )


def _search_neighbours(
    encoded: DataFrame, index: Broadcast, threshold: float, block_rows: int
) -> DataFrame:
    """Return the number of ``links`` and the local component ``root`` per vector and tile."""
    members = encoded.select(
        "id", F.col("home").alias("group"), F.lit(True).alias("is_left")
    )
    queries = encoded.select(
        "id", F.explode("probes").alias("group"), F.lit(False).alias("is_left")
    )
    tiles = replicate_into_tiles(members.union(queries), F.lit(1 / block_rows)).join(
        encoded, "id"
    )
    member_only_columns = {
        name: F.when(F.col("is_left"), F.col(name)) for name in ("codes", "probes")
    }

    def search_tile(tile: pa.Table) -> pa.Table:
        members = tile.filter(tile["is_left"])
        queries = tile.filter(pc.invert(tile["is_left"]))
        quantizer = ProductQuantizer(**index.value)
        left, right = np.hstack(
            list(_iter_similar_pairs(members, queries, quantizer, threshold))
        )
        endpoints = members["id"].to_numpy()[left], queries["id"].to_numpy()[right]
        weights = (
            queries["copies"].to_numpy()[right],
            members["copies"].to_numpy()[left],
        )
        ids, inverse = np.unique(np.concatenate(endpoints), return_inverse=True)
        link_counts = np.bincount(inverse, np.concatenate(weights)).astype(np.int64)
        leaves, leaf_roots = local_star_edges(*endpoints)
        roots = ids.copy()
        roots[np.searchsorted(ids, leaves)] = leaf_roots
        return pa.table(
            {
                "id": ids,
                "links": link_counts,
                "root": pa.array(roots, mask=roots == ids),
            }
        )

    grouped = tiles.withColumns(member_only_columns).groupBy("tile")
    return grouped.applyInArrow(search_tile, "id long, links long, root long")


def _iter_similar_pairs(
    members: pa.Table, queries: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> Iterator[np.ndarray]:
    """Yield the row indices of similar (member, query) pairs. Only one tile emits each pair."""
    embeddings = [side["embedding"].combine_chunks() for side in (members, queries)]
    member_matrix, query_matrix = (
        _to_scaled_matrix(side, quantizer.centroids.shape[1]) for side in embeddings
    )
    codes = to_byte_buffer(members["codes"].combine_chunks())[0].reshape(-1, SUBSPACES)
    estimates = quantizer.estimates(
        _l2_normalize(query_matrix), members["group"][0].as_py(), codes
    )
    error_bounds = members["error"].to_numpy()[:, None] + _ROUNDING_TOLERANCE
    left, right = np.nonzero(estimates >= threshold - error_bounds)

    # If both vectors probe each other's list, keep only the pair whose query has the smaller id.
    probe_mask = np.zeros((len(members), len(quantizer.centroids)), bool)
    row_indices, list_ids = flatten_lists(members["probes"].combine_chunks())
    probe_mask[row_indices, list_ids] = True
    is_mutual = probe_mask[left, queries["home"].to_numpy()[right]]
    is_canonical = ~is_mutual | (
        queries["id"].to_numpy()[right] < members["id"].to_numpy()[left]
    )
    member_lengths, query_lengths = (
        side.value_lengths().to_numpy() for side in embeddings
    )
    pairs = np.array([left, right])[
        :, is_canonical & (member_lengths[left] == query_lengths[right])
    ]

    member_norms = np.linalg.norm(member_matrix, axis=1)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    for batch in np.hsplit(
        pairs, range(_PAIRS_PER_STEP, pairs.shape[1], _PAIRS_PER_STEP)
    ):
        left, right = batch
        dot_products = np.einsum("ij,ij->i", member_matrix[left], query_matrix[right])
        yield batch[
            :, dot_products / (member_norms[left] * query_norms[right]) >= threshold
        ]
