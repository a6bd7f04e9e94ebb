"""Mix sources to target weights by pivotal sampling, using only built-in Spark functions.

A source's target gives each of its documents a fractional copy count. The fractions are rounded
jointly (Deville and Tillé, 1998): each step transfers mass, measured in words, between two
documents until one is rounded up or down. The transfer probabilities preserve each document's
expected copy count and total mass is conserved, so a source's only deviation from its target comes
from rounding the last undecided document.

Sampling runs as a tree aggregation. Each node resolves a bounded group and passes one undecided
document to its parent, so a source of any size is distributed across all tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.llm.expressions import let
from gamewatch.llm.shingles import word_count
from gamewatch.operators.joins import join_lookup
from gamewatch.sources.scratch import materialize

# Target number of documents per node of the aggregation tree.
FAN_IN = 256


def with_document_sizes(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Materialize ``doc_id``, ``source``, the ``keep`` columns and the word count as ``size``.

    A unique ``row_id`` is added so duplicate rows and null ids count as separate documents.
    Null text has size 0, and all other columns are dropped.
    """
    size = word_count("text").alias("size")
    row_id = F.monotonically_increasing_id().alias("row_id")
    return materialize(
        docs.select("doc_id", "source", *keep, size, row_id), compression="zstd"
    )


def compute_source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Compute ``source_size`` (in words) and ``source_rows`` per ``source``, including null."""
    totals = F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    return materialize(sized_docs.groupBy("source").agg(*totals))


def with_source_targets(
    sources: DataFrame, budget: float = 1.5, max_copies: float = 2.0
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``budget`` times the total words.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed
    until no source exceeds its cap. Sources with a null or non-positive weight get a target of 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_ratio = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_ratio <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_ratio


def mix_sources(
    sized_docs: DataFrame, targets: DataFrame, seed: int = 42, fan_in: int = FAN_IN
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to the output of ``with_document_sizes``.

    ``copies`` is ``target / source_size`` rounded up or down, and 0 for a document without words.
    Each source's sampled word count is within half a document of its target. Random draws are
    hashes of ids, so results are reproducible regardless of partitioning. Empty input produces
    empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    targets = targets.select("source", "source_size", "source_rows", "target")
    docs = join_lookup(sized_docs, targets, ["source"], row_count="source_rows")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )

    n_leaves = F.ceil(F.col("source_rows") / fan_in)
    undecided = _with_draws(docs.filter(rate > F.floor(rate)), seed, fan_in).select(
        "source",
        F.pmod("draw", n_leaves).alias("node"),
        F.struct(
            "size", "draw", "row_id", (rate % 1 * F.col("size")).alias("mass")
        ).alias("entry"),
    )
    [max_leaves] = targets.agg(F.max(n_leaves)).first()
    rounded_up = _select_rounded_up_rows(undecided, max_leaves or 1, fan_in).withColumn(
        "_extra", F.lit(1)
    )
    copies = F.floor(rate) + F.coalesce("_extra", F.lit(0))
    passthrough_columns = [
        column for column in sized_docs.columns if column != "row_id"
    ]
    return docs.join(rounded_up.hint("shuffle_hash"), "row_id", "left").select(
        *passthrough_columns, "source_size", "target", copies.alias("copies")
    )


def _with_draws(docs: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Add a pseudorandom ``draw`` by hashing ``doc_id``.

    Ids with more than ``fan_in`` rows are salted with ``row_id`` to avoid overloading one node.
    """
    docs = docs.select(
        "doc_id", "row_id", "size", "source", "source_size", "source_rows", "target"
    )
    skewed_ids = materialize(
        docs.groupBy("doc_id").count().filter(F.col("count") > fan_in)
    )
    draw = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnotnull("count"), F.col("row_id"))
    )
    flagged_docs = join_lookup(docs, skewed_ids, ["doc_id"], "left", row_count="count")
    return flagged_docs.withColumn("draw", draw)


def _select_rounded_up_rows(
    undecided: DataFrame, n_nodes: int, fan_in: int
) -> DataFrame:
    """Return the ``row_id`` of every entry selected for an extra copy, across all tree levels."""
    selected_by_level = []
    while True:
        # Process the longest documents first so the remaining undecided one tends to be short.
        entries = F.sort_array(F.collect_list("entry"), asc=False)
        sampled = undecided.groupBy("source", "node").agg(
            let(entries, _pivotal_sample).alias("outcome")
        )
        level = materialize(sampled.select("source", "node", "outcome.*"))
        selected_by_level.append(level.select(F.explode("winners").alias("row_id")))
        if n_nodes == 1:
            break
        undecided = level.select(
            "source", F.floor(F.col("node") / fan_in).alias("node"), "entry"
        )
        n_nodes = -(-n_nodes // fan_in)
    selected_residuals = level.filter(
        F.col("entry.mass") * 2 >= F.col("entry.size")
    ).select("entry.row_id")
    return reduce(DataFrame.union, selected_by_level, selected_residuals)


def _pivotal_sample(entries: Column) -> Column:
    """Sample entries in order, returning selected ids (``winners``) and the undecided ``entry``."""
    initial = F.struct(
        entries[0].alias("entry"), F.array().cast("array<long>").alias("winners")
    )
    return F.aggregate(F.slice(entries, 2, F.size(entries)), initial, _pivotal_step)


def _pivotal_step(state: Column, newcomer: Column) -> Column:
    pivot = state["entry"]
    selected_ids = state["winners"]
    mass = pivot["mass"] + newcomer["mass"]
    gain = F.least(pivot["size"] - pivot["mass"], newcomer["mass"])
    loss = F.least(newcomer["size"] - newcomer["mass"], pivot["mass"])
    uniform_draw = (
        F.pmod(F.xxhash64(pivot["draw"], newcomer["draw"]), F.lit(2**53)) / 2**53
    )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        receiver_rounded_up = F.struct(
            donor.withField("mass", mass - receiver["size"]).alias("entry"),
            F.concat(selected_ids, F.array(receiver["row_id"])).alias("winners"),
        )
        donor_rounded_down = F.struct(
            receiver.withField("mass", mass).alias("entry"),
            selected_ids.alias("winners"),
        )
        return F.when(mass >= receiver["size"], receiver_rounded_up).otherwise(
            donor_rounded_down
        )

    pivot_receives = uniform_draw * (gain + loss) < loss
    return F.when(pivot_receives, transfer_mass(pivot, newcomer)).otherwise(
        transfer_mass(newcomer, pivot)
    )
