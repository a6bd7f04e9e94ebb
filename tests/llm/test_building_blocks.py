"""Tests for shingling, shared key detection and connected components."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gamewatch.llm.arrays import mix64
from gamewatch.llm.components import EDGE_SCHEMA, connected_components, local_star_edges
from gamewatch.llm.shared_keys import Records, find_shared_keys
from gamewatch.llm.shingles import shingle_sets, hash_text_words
from gamewatch.sources.literals import create_local_df
from tests.helpers import to_tuples
from tests.llm.corpus import connected_component_ids, get_shingles, make_texts_df


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé \n\x00\x1c"), max_size=5), st.integers(1, 4))
def test_hashed_shingle_overlap_matches_reference(texts, shingle_size):
    shingles = shingle_sets(
        hash_text_words(pa.array(["skipped", *texts], pa.string())[1:]), shingle_size
    )
    hashed = [
        set(part.tolist()) for part in np.split(shingles.hashes, shingles.offsets)[1:-1]
    ]
    expected = [get_shingles(text, shingle_size) for text in texts]
    assert shingles.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_local_star_edges_point_to_min_node_in_component(edges):
    leaves, roots = local_star_edges(*np.array(edges, int).reshape(-1, 2).T)
    expected = [
        edge
        for edge in enumerate(connected_component_ids(31, edges))
        if edge[0] != edge[1]
    ]
    assert list(zip(leaves, roots)) == expected


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(99, node) for node in range(50, 99)] * 2]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = [
        edge
        for edge in enumerate(connected_component_ids(100, edges))
        if edge[0] != edge[1]
    ]
    assert sorted(to_tuples(connected_components(edges_df))) == expected


def test_find_shared_keys_handles_multiple_shuffle_rounds_and_hot_key(spark):
    rng = random.Random(0)
    values = [0 if n % 3 == 0 else rng.randrange(3000) for n in range(6000)]

    def extract_records(batch):
        ids = batch["doc_id"].to_numpy()
        yield Records(
            mix64(batch["text"].cast("int64").to_numpy()), {"id": ids}, ids % 2 == 1
        )

    texts_df = make_texts_df(spark, enumerate(map(str, values)))
    result_df = find_shared_keys(
        texts_df, extract_records, "id long", 6000, records_per_bucket=110, fan_out=4
    )
    values_by_key = defaultdict(list)
    for key, doc_id in to_tuples(result_df):
        values_by_key[key].append(values[doc_id])
    counts = Counter(values)
    active_values = set(values[::2])
    assert sorted(values_by_key.values()) == sorted(
        [v] * counts[v] for v in active_values if counts[v] > 1
    )
