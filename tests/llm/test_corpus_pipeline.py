"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from gamewatch.llm import jobs
from gamewatch.llm.secret_scan import scan_secrets
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.scratch import materialize
from tests.helpers import records, to_tuples
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    jaccard_cluster_ids,
    generate_text,
    with_conflicting_columns,
)


def ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in to_tuples(df.select("doc_id")))


def test_each_stage_applies_its_transformation(spark, medium_dir):
    results = [jobs.read_corpus(spark, medium_dir)]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(materialize(stage(spark, results[-1], medium_dir)))
    docs, filtered, deduped, redacted, mixed, packed = results

    accepted = jobs.document_quality(spark, medium_dir).filter("predicted = 1")
    assert ids(filtered) == ids(accepted) < ids(docs)
    rows = records(filtered.orderBy("doc_id"))
    roots = set(jaccard_cluster_ids([row["text"] for row in rows], 5, 80))
    assert (
        ids(deduped) == Counter(rows[root]["doc_id"] for root in roots) < ids(filtered)
    )

    assert ids(redacted) == ids(deduped)
    assert ids(deduped.exceptAll(redacted)) == ids(
        scan_secrets(deduped).filter("size(secrets) > 0")
    )
    assert ids(deduped.exceptAll(redacted))
    assert not ids(scan_secrets(redacted).filter("size(secrets) > 0"))

    assert set(ids(mixed).values()) == {1, 2} and mixed.subtract(redacted).isEmpty()
    assert ids(packed.filter("piece = 0")) == ids(mixed)
    assert ids(corpus_pipeline.run(spark, medium_dir)) == ids(packed)


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_dir):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)] * 2
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_COLUMNS))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert set(ids(materialize(result))) <= set(ids(docs))
        assert result.dtypes == docs.dtypes or name == "packing"
        assert to_tuples(stage(spark, docs.filter(F.lit(False)), small_dir)) == []
