"""Tests for weighted source targets and the rounding of per-document copy counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gamewatch.llm import jobs
from gamewatch.llm.mixing import (
    mix_sources,
    with_document_sizes,
    compute_source_sizes,
    with_source_targets,
)
from gamewatch.sources.literals import create_local_df
from tests.helpers import assert_same_rows, physical_plan, records, to_tuples
from tests.llm.corpus import with_conflicting_columns


def make_source_docs_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, source string, text string")


def assert_targets_are_met(rows: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
        rate = row["target"] / row["source_size"] if row["size"] else 0
        assert (
            row["copies"] in (math.floor(rate), math.ceil(rate)) and row["copies"] <= 2
        )
    for docs in by_source.values():
        assert docs[0]["source_size"] == sum(doc["size"] for doc in docs)
        rounding_error = (
            sum(doc["copies"] * doc["size"] for doc in docs) - docs[0]["target"]
        )
        assert abs(rounding_error) <= max(doc["size"] for doc in docs) / 2 + 1e-6


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([100, 100], [1.0, 1.0], [150, 150]),
        ([10, 100, 290], [3.0, 2.0, 1.0], [20, 200, 380]),
        ([0, 100, 100], [3.0, None, 1.0], [0, 0, 200]),
        ([0, 0], [1.0, 2.0], [0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    spark, sizes, weights, targets
):
    rows = zip(range(3), sizes, weights)
    sources = create_local_df(
        spark, rows, "source int, source_size long, weight double"
    )
    assert_same_rows(
        with_source_targets(sources).select("source", "target"),
        list(enumerate(map(float, targets))),
    )


def test_small_fan_in_meets_target_without_length_bias(spark):
    docs = make_source_docs_df(
        spark, [(n, "hot", "w " * (1, 10, 100)[n % 3]) for n in range(6000)]
    )
    sized_docs = with_document_sizes(docs)
    targets = compute_source_sizes(sized_docs).withColumn(
        "target", F.col("source_size") * 1.3
    )
    rows = records(mix_sources(sized_docs, targets, fan_in=8))
    assert_targets_are_met(rows)
    upsampled_counts = Counter(row["size"] for row in rows if row["copies"] == 2)
    assert [upsampled_counts[size] / 2000 for size in (1, 10, 100)] == pytest.approx(
        [0.3] * 3, abs=0.04
    )


def test_mixes_edge_case_rows_and_assigns_weights_in_code_point_order(spark):
    names = ["B", "a", "～", "😀", None]
    rows = [
        (n * 5 + k, name, "w\x0bw w " * 5)
        for n in range(60)
        for k, name in enumerate(names)
    ]
    rows += [(None, name, text) for name in names for text in (None, "", "w " * 20_000)]
    rows += [(-1, name, "w") for name in names for _ in range(300)]
    mixed = records(
        jobs.mix_weighted_sources(
            with_conflicting_columns(make_source_docs_df(spark, rows))
        )
    )
    assert len(mixed) == len(rows)
    assert_targets_are_met(mixed)
    rates = {row["source"]: row["target"] / row["source_size"] for row in mixed}
    assert [rates[name] for name in names] == pytest.approx([2, 0.875, 1.75, 2, 0.875])


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark, medium_dir):
    mix = jobs.source_mix(spark, medium_dir)
    assert not any(
        keyword in physical_plan(mix) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = records(mix)
    assert_targets_are_met(rows)
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    repartitioned_mix = jobs.mix_weighted_sources(
        jobs.read_corpus(spark, medium_dir).repartition(5)
    )
    assert_same_rows(
        repartitioned_mix.select("doc_id", "copies"), mix.select("doc_id", "copies")
    )


def test_empty_input_returns_empty_mix(spark):
    assert to_tuples(jobs.mix_weighted_sources(make_source_docs_df(spark, []))) == []
