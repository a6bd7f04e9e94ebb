"""Tests for language identification."""

import random

import numpy as np
import pytest

from gamewatch.errors import ModelError
from gamewatch.llm import jobs
from gamewatch.llm.language_id import fit_language_filters, identify_languages
from gamewatch.sources.literals import create_local_df
from tests.helpers import records, to_tuples
from tests.llm.corpus import make_texts_df, with_conflicting_columns


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def generate_synthetic_text(
    language: int, length: int, letters: int = 12, seed: int = 0
) -> str:
    """Generate random text in a synthetic language with its own alphabet."""
    alphabet = [chr(0x4E00 + 100 * language + letter) for letter in range(letters)]
    return "".join(random.Random(seed).choices([*alphabet, " "], k=length))


def predict_languages(spark, filters, texts) -> list[tuple]:
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in texts])
    )
    return to_tuples(identify_languages(docs, filters).select("lang_pred", "score"))


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir)
    rows = records(
        predictions.join(jobs.read_corpus(spark, medium_dir), "doc_id").filter(
            "held_out"
        )
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_identifies_more_than_eight_languages_with_noisy_labels(spark):
    rows = [
        (f"l{n:02}", generate_synthetic_text(n, 3000) + generate_synthetic_text(0, 100))
        for n in range(11)
    ]
    filters = fit_language_filters(
        make_labelled_df(
            spark, [*rows, (None, generate_synthetic_text(3, 99)), ("l01", None)]
        )
    )
    texts = [generate_synthetic_text(n, 60, seed=1) for n in range(11)] + [
        generate_synthetic_text(9, 400_000)
    ] * 2
    expected = [lang for lang, _ in rows] + ["l09"] * 2
    assert [lang for lang, _ in predict_languages(spark, filters, texts)] == expected


def test_high_false_positive_rate_does_not_bias_prediction(spark):
    rows = [
        ("crowded", generate_synthetic_text(0, 1500, letters=90)),
        ("sparse", generate_synthetic_text(1, 100)),
    ]
    filters = fit_language_filters(make_labelled_df(spark, rows), slot_bits=12)
    dense_fpr, sparse_fpr = filters.false_positive_rates()
    assert dense_fpr > 0.6 and sparse_fpr < 0.05
    [(lang, score)] = predict_languages(
        spark, filters, [generate_synthetic_text(1, 5000, seed=1)]
    )
    assert lang == "sparse" and score > 0.5


def test_filter_size_scales_to_millions_of_ngrams(spark):
    rows = [
        ("wide", generate_synthetic_text(20, 100_000, letters=5000, seed=seed))
        for seed in range(17)
    ]
    rows += [(f"l{n}", generate_synthetic_text(n, 3000)) for n in range(9)]
    filters = fit_language_filters(make_labelled_df(spark, rows))
    assert filters.false_positive_rates().max() < 0.25
    assert sum(plane.nbytes for plane in filters.planes) <= 32 << 20
    predictions = predict_languages(spark, filters, [text[:60] for _, text in rows])
    assert [lang for lang, _ in predictions] == [lang for lang, _ in rows]


@pytest.mark.parametrize("limit", [{"slot_bits": 8}, {"max_bytes": 256}])
def test_rejects_saturated_filter(spark, limit):
    rows = [
        ("crowded", generate_synthetic_text(0, 1500, letters=90)),
        ("sparse", generate_synthetic_text(1, 10)),
    ]
    with pytest.raises(ModelError, match="'crowded' is saturated"):
        fit_language_filters(make_labelled_df(spark, rows), **limit)


def test_handles_non_alphabetic_text_ties_and_empty_input(spark):
    filters = fit_language_filters(
        make_labelled_df(spark, [("b", "same text"), ("a", "Same text!")])
    )
    assert predict_languages(spark, filters, [None, "", "12 ?! 😀", "same", "漢"]) == [
        *[("und", 0.0)] * 3,
        ("a", 0.5),
        ("a", 0.0),
    ]
    assert predict_languages(spark, filters, []) == []
    assert predict_languages(
        spark, fit_language_filters(make_labelled_df(spark, [])), ["text"]
    ) == [("und", 0.0)]


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ModelError, match="more than 256"):
        fit_language_filters(
            make_labelled_df(spark, [(str(n), "x") for n in range(300)])
        )
