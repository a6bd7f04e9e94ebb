"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.sources.literals import create_local_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "\x00\x00",
    "😀 é 漢字",
    "a b c",
    "﻿bom",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bytes component_id copies count digest end first id ids kept key lang_pred leader length merit
    n_shingles offset own piece predicted quality rank removed row row_id score secrets sequence_id
    size source_size spans start target weight _row _salt""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with text from another seed."""
    rng = random.Random(seed)
    letters = "etaoinshrdlu"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with random words deleted or replaced by one or two new words."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"new{rng.random()}"] * rng.randint(
            len(words) == 1, 2
        )
    return " ".join(words)


def make_texts_df(spark, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("in the way") for name in CONFLICTING_COLUMN_NAMES}
    )


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    offsets = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[offset : offset + shingle_size]) for offset in offsets}


def connected_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in the component of each node ``0 .. num_nodes - 1``."""
    roots = list(range(num_nodes))
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def jaccard_cluster_ids(
    texts: Sequence[str | None], shingle_size: int, threshold_pct: int
) -> list[int]:
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return connected_component_ids(len(texts), similar_pairs)
