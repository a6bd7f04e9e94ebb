"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import pytest

from gamewatch.llm import jobs
from gamewatch.llm.jaccard_join import drop_near_duplicates, jaccard_components
from gamewatch.llm.verification import Similarity
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    jaccard_cluster_ids,
    generate_text,
    get_shingles,
    make_texts_df,
    with_conflicting_columns,
)


def expected_rows(texts, width: int, percent: int) -> list[tuple]:
    shingle_counts = [len(get_shingles(text, width)) for text in texts]
    return list(
        zip(
            range(len(texts)),
            shingle_counts,
            jaccard_cluster_ids(texts, width, percent),
        )
    )


def make_edge_case_corpus() -> list[str | None]:
    """Build near-threshold pairs of varied lengths, a transitive chain, a large cluster and boilerplate."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "É", "é"]
    boilerplate = generate_text(999, 60)
    for n_words in [*range(1, 80), *range(80, 300, 7)]:
        for drop_percent in (10, 20):
            text = generate_text(n_words * drop_percent, n_words)
            texts += [text, " ".join(text.split()[n_words * drop_percent // 100 :])]
        texts += [edited(text, n_words // 40 + 1, n_words)]
        texts += [f"{boilerplate} {generate_text(-n_words, n_words // 9)}"]
    chain_words = generate_text(1000, 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [edited(generate_text(1001, 120), n % 5, n) for n in range(120)]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_texts"), [(3, 90, 512), (5, 80, 8), (1, 50, 3)]
)
def test_components_match_reference(spark, width, percent, block_texts):
    texts = make_edge_case_corpus()
    docs = with_conflicting_columns(make_texts_df(spark, enumerate(texts)))
    actual = jaccard_components(docs, Similarity(width, percent / 100), block_texts)
    assert_same_rows(actual, expected_rows(texts, width, percent))


def test_sample_corpus_matches_reference(spark, medium_dir):
    docs = jobs.read_corpus(spark, medium_dir).orderBy("doc_id")
    texts = [text for (text,) in to_tuples(docs.select("text"))]
    assert_same_rows(
        jobs.similar_documents(spark, medium_dir), expected_rows(texts, 3, 90)
    )


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    long_text = generate_text(1, 100_000)
    short_text = generate_text(2, 50)
    rows = [
        (7, long_text),
        (-3, edited(long_text, 500, 0)),
        (7, short_text),
        (7, short_text),
        (None, short_text.upper()),
    ]
    rows += [(None, "alone"), (8, None), (8, None), (9, "")]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    components = [-3, -3, 7, 7, 7, None, 8, 8, 9]
    assert_same_rows(
        jaccard_components(docs).drop("n_shingles"),
        [(r[0], c) for r, c in zip(rows, components)],
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(deduped.select("doc_id", "text"), rows[1:3] + rows[5:])


def test_empty_input_returns_no_components(spark):
    assert to_tuples(jaccard_components(make_texts_df(spark, []))) == []


def test_rejects_threshold_too_low_for_banding():
    with pytest.raises(ValueError, match="between 0.5 and 1"):
        Similarity(threshold=0.3)
