"""Tests for paragraph and passage deduplication."""

import random

import pytest

from gamewatch.llm import jobs
from gamewatch.llm.paragraph_dedup import remove_repeated_paragraphs, tune_bands
from tests.helpers import assert_same_rows, records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    jaccard_cluster_ids,
    generate_text,
    get_shingles,
    make_texts_df,
    with_conflicting_columns,
)


def run_paragraph_dedup(spark, texts, **options) -> list[dict]:
    docs = with_conflicting_columns(make_texts_df(spark, enumerate(texts)))
    return records(remove_repeated_paragraphs(docs, **options).orderBy("doc_id"))


def test_tunes_lsh_bands_to_target_recall():
    assert tune_bands(0.8, 0.999) == (14, 4)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.5, 0.999, max_hashes=4)


def test_deduplicates_paragraphs_by_exact_jaccard_components(spark):
    paragraphs = [edited(generate_text(n // 4, 150), n % 4 * 2, n) for n in range(240)]
    roots = jaccard_cluster_ids(paragraphs, 5, 80)
    rows = run_paragraph_dedup(
        spark,
        [
            f"{generate_text(-n - 999, 9)}\n{p}\nend{n}"
            for n, p in enumerate(paragraphs)
        ],
    )
    assert 60 < len(set(roots)) < 200
    for n, (row, root) in enumerate(zip(rows, roots)):
        assert (row["text"] == f"{generate_text(-n - 999, 9)}\nend{n}") == (root < n)
        assert root == n or [span["kept_in"] for span in row["removed"]] <= [root]


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    expected = [text or "" for text in EDGE_CASE_TEXTS * 2]
    for n_words in (20, 49, *range(50, 70), 300):
        passage = generate_text(n_words, n_words)
        for copy_idx, variant in enumerate(
            [passage, passage.upper(), passage.replace(" ", "\n", 9)]
        ):
            prefix, suffix = (
                f"é{n} {generate_text(len(texts) * 999 + n, 30)} é{copy_idx}"
                for n in (copy_idx, 5)
            )
            texts.append(
                f"{prefix} {variant} x{copy_idx} {suffix}\nAll rights reserved."
            )
            is_duplicate = copy_idx and n_words >= 50
            expected.append(
                texts[-1].replace(f"{variant} ", "") if is_duplicate else texts[-1]
            )
    intra_doc_duplicate = f"{generate_text(1, 80)}\n{generate_text(1, 80)}"
    assert [
        row["text"] for row in run_paragraph_dedup(spark, [*texts, intra_doc_duplicate])
    ] == [*expected, intra_doc_duplicate]


def test_deduplicates_passage_when_first_occurrence_is_partial_or_edited(spark):
    texts, expected = [], []
    for seed in range(30):
        words = generate_text(seed, 55).split()
        partial = [words[:45], words[10:], [*words[:44], "edited", *words[45:]]][
            seed % 3
        ]
        for copy_idx, variant in enumerate([partial, words, words, words]):
            n = len(texts)
            texts.append(
                f"{generate_text(1000 + n, 29)} a{n} {' '.join(variant)} z{n} {generate_text(2000 + n, 29)}"
            )
            expected.append([(30, 85)] * (copy_idx > 1))
    rows = run_paragraph_dedup(spark, texts)
    assert [
        [(span["start"], span["end"]) for span in row["removed"]] for row in rows
    ] == expected


def test_removes_all_previously_seen_windows_from_overlapping_excerpts(spark):
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    seen = set()
    excerpts = [
        words[pos : pos + rng.randint(3, 30)] for pos in rng.choices(range(400), k=200)
    ]
    texts = [
        [f"a{n}"] * (n % 2) + excerpt + [f"z{n}"] * (n % 3)
        for n, excerpt in enumerate(excerpts)
    ]
    for text, row in zip(
        texts,
        run_paragraph_dedup(spark, map(" ".join, texts), min_words=11),
        strict=True,
    ):
        windows = {pos: tuple(text[pos : pos + 11]) for pos in range(len(text) - 10)}
        for pos in [pos for pos, window in windows.items() if window in seen]:
            assert any(
                span["start"] <= pos <= span["end"] - 11 for span in row["removed"]
            )
        seen.update(windows.values())


def test_preserves_common_passage_one_word_below_min_length(spark):
    texts = [
        f"{generate_text(n, 20)} a{n} {generate_text(0, 49)} z{n} {generate_text(n + 999, 20)}"
        for n in range(1, 900)
    ]
    assert [row["text"] for row in run_paragraph_dedup(spark, texts)] == texts


def test_deduplicates_long_texts_with_duplicate_or_null_ids(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (4, long_text),
        (4, long_text),
        (None, long_text),
        (5, long_text),
        (6, f"{long_text} more"),
        (7, "la " * 5000),
    ]
    result = remove_repeated_paragraphs(make_texts_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(result, [*rows[:2], (None, ""), (5, ""), (6, ""), rows[-1]])


def test_removes_all_long_duplicate_passages_from_sample_corpus(spark, medium_dir):
    docs = records(jobs.read_corpus(spark, medium_dir).orderBy("doc_id"))
    rows = records(jobs.repeated_paragraphs(spark, medium_dir).orderBy("doc_id"))
    seen_passage_hashes, seen_shingles = set(), set()
    for doc, row in zip(docs, rows, strict=True):
        assert len(row["text"].split()) == row["n_words"] - row["n_removed"]
        assert seen_passage_hashes.isdisjoint(
            hash(s) for s in get_shingles(row["text"], 50) if len(s) == 50
        )
        doc_shingles = {
            s
            for part in [doc["text"], *doc["text"].split("\n")]
            for s in get_shingles(part, 5)
        }
        assert row["text"] == doc["text"] or not seen_shingles.isdisjoint(doc_shingles)
        seen_passage_hashes.update(map(hash, get_shingles(doc["text"], 50)))
        seen_shingles |= doc_shingles


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(run_paragraph_dedup(spark, [])) == []
