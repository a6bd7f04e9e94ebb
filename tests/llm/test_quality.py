"""Tests for document quality ranking."""

import numpy as np
import pytest

from gamewatch.llm import jobs
from gamewatch.llm.quality import (
    fit_bradley_terry,
    fit_quality_ranker,
    filter_accepted,
    score_quality,
)
from gamewatch.sources.literals import create_local_df
from tests.helpers import records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def make_quality_rows(count: int) -> list[tuple]:
    """Generate text rows where every fourth is low quality (uppercase with exclamation marks)."""
    texts = [generate_text(n, 40 + n) for n in range(count)]
    return [
        (n, t if n % 4 else t.upper().replace(" ", "!! ")) for n, t in enumerate(texts)
    ]


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features, (first, second) = rng.normal(size=(500, 3)), rng.integers(
        500, size=(2, 20_000)
    )
    first_wins = (
        rng.logistic(size=20_000) < (features[first] - features[second]) @ true_weights
    )
    winners, losers = np.where(first_wins, [first, second], [second, first])
    assert fit_bradley_terry(features, winners, losers) == pytest.approx(
        true_weights, abs=0.1
    )


def test_predicts_held_out_labels(spark, medium_dir):
    labels_df = jobs.read_corpus(spark, medium_dir, "labels")
    rows = records(
        jobs.document_quality(spark, medium_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [r["predicted"] == quality for r in rows if r["quality"] == quality]
            )
            > 0.9
        )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)


def test_small_sample_fit_is_robust_to_edge_case_rows_and_labels(spark):
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, make_quality_rows(120) * 2 + edge_case_rows)
    )
    label_rows = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    ranker = fit_quality_ranker(docs, labels(spark, label_rows), sample_per_label=10)
    rows = records(score_quality(docs, ranker))
    assert len(rows) == 240 + len(edge_case_rows) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [row["predicted"] for row in rows[:240]] == [0, 1, 1, 1] * 60
    accepted = filter_accepted(docs, ranker)
    assert accepted.dtypes == docs.dtypes and accepted.count() == sum(
        row["predicted"] for row in rows
    )


def test_rejects_configured_fraction_of_corpus(spark):
    docs = make_texts_df(spark, make_quality_rows(100))
    ranker = fit_quality_ranker(docs, labels(spark, [(0, 0), (1, 1)]), reject_share=0.6)
    assert filter_accepted(docs, ranker).count() == 40


@pytest.mark.parametrize(
    ("count", "marks"), [(0, []), (3, []), (3, [(1, 1)]), (3, [(0, 0)])]
)
def test_accepts_all_texts_with_equal_scores_without_preference_pairs(
    spark, count, marks
):
    docs = make_texts_df(spark, make_quality_rows(count))
    scored = score_quality(docs, fit_quality_ranker(docs, labels(spark, marks)))
    assert to_tuples(scored.select("score", "predicted")) == [(0.5, 1)] * count
