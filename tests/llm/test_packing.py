"""Tests for tokenization, chunking and sequence packing."""

import json
import os
import random
import zlib
from collections import defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gamewatch.llm import jobs
from gamewatch.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_lengths,
    pack_pieces,
    reduce_by_dominance,
)
from gamewatch.llm.tokens import tokenize_into_pieces
from gamewatch.sources.literals import create_local_df
from tests.helpers import records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def read_tokenizer_json(name: str = jobs.TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def reference_token_ids(texts, tokenizer_json: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*bin_loads[:i], load + length, *bin_loads[i + 1 :]]))
            for bin_loads in packings
            for i, load in enumerate([*bin_loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def sequence_lengths(rows: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["length"]
    return list(token_counts.values())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(7, 16), max_size=10)
)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_by_dominance(lengths, 30)
    assert sorted(chain(*fixed, remaining)) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in fixed)
    assert len(fixed) + optimal_sequence_count(remaining, 30) == optimal_sequence_count(
        lengths, 30
    )


def test_dominance_reduction_finds_each_kind_of_dominant_set():
    assert reduce_by_dominance([99, 70, 30, 2, 2, 2, 2, 2], 100) == (
        [[99], [70, 30]],
        [2] * 5,
    )
    assert reduce_by_dominance([50, 30, 19], 100) == ([[50, 30, 19]], [])


def test_best_fit_selects_sequence_with_least_remaining_capacity():
    assert best_fit_decreasing([7, 5, 4, 1], 10) == [[7], [5, 4, 1]]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_lengths([3, length], 10)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packed_sequences_match_reference_token_ids(spark, name):
    rng = random.Random(1)
    parts = [*"ab Z  \n\t.,!?:'1é  \u0085漢😀", "'s", "'ll", "<|endoftext|>", " the"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, generate_text(0, 20_000)]
    docs = with_conflicting_columns(make_texts_df(spark, enumerate(texts)))
    packed = pack_pieces(
        tokenize_into_pieces(docs, read_tokenizer_json(name), 64),
        64,
        pieces_per_shard=500,
    )
    sequences = {row["sequence_id"]: row for row in records(assemble_sequences(packed))}

    unpacked_ids = [[] for _ in texts]
    for row in records(packed.orderBy("piece")):
        assert row["start"] == len(unpacked_ids[row["doc_id"]])
        assert row["length"] == 64 or row["piece"] == 0
        sequence = sequences[row["sequence_id"]]
        assert (row["doc_id"], row["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
        unpacked_ids[row["doc_id"]] += sequence["input_ids"][row["offset"] :][
            : row["length"]
        ]
    assert unpacked_ids == reference_token_ids(texts, read_tokenizer_json(name))
    assert max(sequence_lengths(records(packed))) == 64


def test_ignores_tokenizer_truncation_config(spark):
    truncation = {
        "direction": "Right",
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    tokenizer_json = json.dumps(
        json.loads(read_tokenizer_json()) | {"truncation": truncation}
    )
    [piece] = records(
        tokenize_into_pieces(
            make_texts_df(spark, [(1, generate_text(1, 50))]), tokenizer_json
        )
    )
    assert piece["length"] == len(
        reference_token_ids([generate_text(1, 50)], read_tokenizer_json())[0]
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(None, 4, "old"), (1, 6, "old")] * 3
    pieces = create_local_df(spark, rows, "doc_id long, length long, offset string")
    assert sequence_lengths(records(pack_pieces(pieces, 10))) == [10, 10, 10]


def test_empty_input_returns_no_sequences(spark):
    assert (
        to_tuples(pack_pieces(jobs.tokenize_with_checksums(make_texts_df(spark, []))))
        == []
    )


def test_packs_sample_corpus_with_minimal_unused_capacity(spark, medium_dir):
    docs = records(jobs.read_corpus(spark, medium_dir))
    token_ids = dict(
        zip(
            [d["doc_id"] for d in docs],
            reference_token_ids([d["text"] for d in docs], read_tokenizer_json()),
        )
    )
    rows = records(jobs.packed_pieces(spark, medium_dir))
    for row in rows:
        piece = token_ids[row["doc_id"]][row["start"] :][: row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(piece, "<u4"))
    lengths = sequence_lengths(rows)
    assert sum(lengths) == sum(map(len, token_ids.values())) and max(lengths) <= 2048
    assert len(lengths) <= 1.01 * sum(lengths) / 2048
