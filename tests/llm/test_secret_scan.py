"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from gamewatch.llm import jobs
from gamewatch.llm.secret_scan import (
    ENCODING_ALPHABETS,
    randomness_scores,
    redact_secrets,
    scan_secrets,
)
from gamewatch.sources.literals import create_local_df
from tests.helpers import physical_plan, records, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]

NON_SECRET_TEXT = """
    AbstractSingletonProxyFactoryBean getElementsByTagNameNS internationalization
    com/articles/2024/how-to-bake-bread MAX_RETRY_INTERVAL_SECONDS state-of-the-art-results
    0123456789ABCDEFGHIJKLMNOPQRSTUV usr/local/lib/python3/site-packages 12345678901234567890
    ---------------------------- A1A1A1A1A1A1A1A1A1A1A1A1 Donaudampfschifffahrtsgesellschaft"""


def reference_secret_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def run_secret_scan(spark, texts) -> list[list[tuple]]:
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in texts])
    )
    return [
        [finding[:3] for finding in to_tuples(row["secrets"])]
        for row in records(scan_secrets(docs))
    ]


def random_keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_known_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    parts = [*"=: \"'\n😀é.", "token", "Secret=", "ſecret=", "API_KEY:"]
    parts += ["AKIA", "Z9" * 5, "0af3" * 3]
    texts = [*EDGE_CASE_TEXTS, *["".join(rng.choices(parts, k=60)) for _ in range(600)]]
    texts += ["😀 passwd = abcdef0123456789abcdef012, " * 3000] * 2
    for text, findings in zip(texts, run_secret_scan(spark, texts), strict=True):
        assert [
            span for span in findings if span[0] != "random"
        ] == reference_secret_spans(text)


def test_randomness_scores_are_standard_normal_on_random_keys_of_every_encoding(spark):
    keys = [
        (key,)
        for alphabet in ENCODING_ALPHABETS
        for key in random_keys(alphabet, 200, 150)
    ]
    scores = create_local_df(spark, keys, "key string").withColumn(
        "z", randomness_scores(F.col("key"))
    )
    by_encoding = np.array(to_tuples(scores.select("z.*"))).reshape(
        len(ENCODING_ALPHABETS), -1, 3
    )
    assert np.abs(by_encoding.mean(axis=1)).max() < 0.3
    assert np.abs(by_encoding.std(axis=1) - 1).max() < 0.25


def test_detects_random_keys_and_ignores_ordinary_tokens(spark):
    keys = [
        key
        for alphabet in ENCODING_ALPHABETS[1:]
        for key in random_keys(alphabet, 40, 40)
    ]
    findings = run_secret_scan(spark, [f"😀 {key}. {NON_SECRET_TEXT}" for key in keys])
    assert all(spans in ([], [("random", 2, 42)]) for spans in findings)
    assert np.mean([len(spans) for spans in findings]) > 0.95
    assert not any(run_secret_scan(spark, NON_SECRET_TEXT.split()))


def test_keys_in_paths_and_after_prefixes_are_detected_once_and_fully_redacted(spark):
    cases = [
        ("😀 example.com/user-keys/", ENCODING_ALPHABETS[5], " end"),
        ("😀 key_", ENCODING_ALPHABETS[6], "/A end"),
        ("😀 example.com/user-keys/", ENCODING_ALPHABETS[7], "/view end"),
        (
            "😀 a/name_of_the_service_account_",
            ENCODING_ALPHABETS[5],
            "/settings/of/the/account end",
        ),
    ]
    texts = [
        prefix + key + suffix
        for prefix, alphabet, suffix in cases
        for key in random_keys(alphabet, 40, 60)
    ]
    findings = run_secret_scan(spark, texts)
    assert all(len(spans) <= 1 for spans in findings)
    for n, (prefix, _, _) in enumerate(cases):
        spans = sum(findings[60 * n : 60 * (n + 1)], [])
        assert (
            sum(start <= len(prefix) <= end - 40 for _, start, end in spans) > 0.95 * 60
        )
    for n, redacted in to_tuples(
        redact_secrets(make_texts_df(spark, enumerate(texts)))
    ):
        assert all(
            redacted == f"{texts[n][:s]}[REDACTED]{texts[n][e:]}"
            for _, s, e in findings[n]
        )


def test_many_candidate_tokens_reduce_recall_for_short_keys_only(spark):
    def measure_recall(key_length: int, filler_repeats: int) -> float:
        keys = random_keys(ENCODING_ALPHABETS[5], key_length, 40)
        return np.mean(
            [
                len(x)
                for x in run_secret_scan(
                    spark, [key + NON_SECRET_TEXT * filler_repeats for key in keys]
                )
            ]
        )

    assert measure_recall(22, 0) > 0.7 > 0.3 > measure_recall(22, 20)
    assert measure_recall(64, 20) > 0.9


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    key = "0af3" * 10
    cases = {
        f'😀 token = "{key}" and {key}': '😀 token = "[REDACTED]" and [REDACTED]',
        f"{key} password=x{key}-{key}y!": "[REDACTED] password=[REDACTED]!",
        key: "[REDACTED]",
    }
    rows = [(text, -1, "kept") for text in [*cases, *EDGE_CASE_TEXTS]]
    docs = create_local_df(spark, rows, "text string, n_chars long, secrets string")
    expected = [(text, len(text), "kept") for text in cases.values()] + rows[
        len(cases) :
    ]
    assert to_tuples(redact_secrets(docs)) == expected
    assert redact_secrets(docs).dtypes == docs.dtypes
    assert to_tuples(redact_secrets(docs.limit(0))) == run_secret_scan(spark, []) == []


def test_job_hashes_known_pattern_spans_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    scanned = jobs.document_secrets(spark, medium_dir)
    assert not any(
        keyword in physical_plan(scanned) for keyword in ("Python", "Arrow", "Exchange")
    )
    for row in records(scanned.join(jobs.read_corpus(spark, medium_dir), "doc_id")):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_secret_spans(row["text"])
        )
        assert row["spans"] == expected_spans
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind, _, _ in SECRET_PATTERNS
        )
