"""Tests for suffix array construction by induced sorting and exact substring deduplication."""

import hashlib
import random
import re
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamewatch.llm import jobs
from gamewatch.llm.induced_sorting import suffix_array
from gamewatch.llm.suffix_dedup import remove_repeated_strings
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def reference_suffix_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, size, removed spans and retained bytes by indexing every window."""
    docs = [(n, np.inf if n is None else n, (text or "").encode()) for n, text in rows]
    first_seen_rank, results = {}, []
    for doc_id, rank, data in sorted(docs, key=lambda doc: doc[1]):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if first_seen_rank.setdefault(data[pos : pos + width], rank) < rank:
                duplicate_mask[pos : pos + width] = b"x" * width
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                retained,
            )
        )
    return results


def run_suffix_dedup(spark, rows, width: int, **options) -> list[tuple]:
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    result = to_tuples(remove_repeated_strings(docs, width, **options))
    return [
        (doc_id, size, to_tuples(spans), retained)
        for doc_id, size, spans, retained in result
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes)
    | st.binary(max_size=60),
    st.integers(1, 4),
    st.sampled_from([1, 4, 50]),
    st.sampled_from([8, 64, 10**6]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, depth, memory):
    data = pattern * repeats
    chunks = suffix_array(np.frombuffer(data, np.uint8), depth, memory)
    order = sorted(range(len(data)), key=lambda pos: data[pos:])
    lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *order], order)
    ]
    actual = [pair for chunk in chunks for pair in zip(*chunk)]
    assert actual == list(zip(order, np.minimum(lcp, depth)))


def test_peak_memory_is_bounded_when_input_exceeds_budget():
    data = np.frombuffer(generate_text(0, 30_000).encode() * 2, np.uint8)

    def hash_suffix_array(memory: int) -> bytes:
        hasher = hashlib.sha256()
        for chunk in suffix_array(data, 50, memory):
            hasher.update(np.column_stack(chunk))
        return hasher.digest()

    expected = hash_suffix_array(10**7)
    tracemalloc.start()
    try:
        assert hash_suffix_array(8192) == expected
        assert tracemalloc.get_traced_memory()[1] < 8 * len(data)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("width", "options"),
    [(50, {}), (50, {"shard_bytes": 9000, "memory": 2048, "hot_anchor": 60}), (9, {})],
)
def test_removed_substrings_match_reference(spark, width, options):
    rng = random.Random(3)
    shared_text = generate_text(0, 30).replace("e", "é")
    texts = [*EDGE_CASE_TEXTS, "a" * 49] * 2 + [
        "a" * 50,
        "a" * 3000,
        "ab" * 900,
        "ba" * 40,
    ]
    texts += [
        f"{generate_text(n, 9)}{shared_text[: rng.randint(30, 90)]}{generate_text(-n, 4)}"
        for n in range(1, 99)
    ]
    texts += [edited(generate_text(500, 900), n % 4, n) for n in range(12)]
    rows = [
        *zip(rng.sample(range(-99, 99), len(texts)), texts),
        (None, shared_text),
        (None, shared_text),
    ]
    rows += [
        (100, generate_text(600, 40)),
        (100, generate_text(600, 40)),
        (100, generate_text(600, 30)),
    ]
    assert_same_rows(
        run_suffix_dedup(spark, rows, width, **options),
        reference_suffix_dedup(rows, width),
    )


def test_handles_long_text_and_empty_input(spark):
    long_text = generate_text(1, 60_000)
    rows = [(2, long_text), (1, edited(long_text, 30, 0))]
    assert_same_rows(
        run_suffix_dedup(spark, rows, 50), reference_suffix_dedup(rows, 50)
    )
    assert run_suffix_dedup(spark, [], 50) == []


def test_sample_corpus_matches_reference(spark, small_dir):
    rows = to_tuples(jobs.read_corpus(spark, small_dir).select("doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_suffix_dedup(rows, 50)
    ]
    assert_same_rows(jobs.repeated_strings(spark, small_dir), expected)
