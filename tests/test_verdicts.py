"""Tests for the forward pass, verdicts and player lookups with a fixed autoencoder."""

import math

import numpy as np
import pytest

from gamewatch.operators.lookups import get_as_of_verdicts, get_peak_minute_verdicts
from gamewatch.operators.reconstruction import calibrate, add_reconstruction_error
from gamewatch.operators.verdicts import (
    VERDICT_COLUMNS,
    explain_anomalies,
    add_verdicts,
)
from gamewatch.plans.network_scoring import player_lookup_verdicts
from gamewatch.schema import FEATURES, LOOKUP_SCHEMA
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_event_burst,
    event,
    make_events_df,
    make_df,
    to_matrix,
    compute_numpy_errors,
    make_random_autoencoder,
    read_report,
    records,
    to_tuples,
    make_vectors_df,
)

# Reconstructs every vector as the baseline, so the error is the mean of the squared z-scores.
ZERO_WEIGHT_NETWORK = make_random_autoencoder(scale=0)

RAW_FEATURES = np.random.default_rng(3).normal(
    [27.8, 5e4, 1, 1e5], [40, 9e4, 3, 2e5], (500, 4)
)


def test_reconstruction_errors_match_numpy_forward_pass(spark):
    vectors_df = make_vectors_df(
        spark, [*RAW_FEATURES.tolist(), [None, math.nan, -1.0, 1e15]]
    )
    scored_rows = records(
        add_reconstruction_error(vectors_df, make_random_autoencoder())
    )
    expected = compute_numpy_errors(
        make_random_autoencoder(), to_matrix(scored_rows, FEATURES)
    )
    assert to_matrix(scored_rows, ["mse"]).ravel() == pytest.approx(expected, rel=1e-12)


def test_threshold_is_exact_99th_percentile(spark):
    errors = compute_numpy_errors(make_random_autoencoder(), RAW_FEATURES)
    expected = (500, errors.mean(), errors.max(), np.quantile(errors, 0.99))
    actual = calibrate(
        make_vectors_df(spark, RAW_FEATURES.tolist()), make_random_autoencoder()
    )
    assert tuple(actual) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    ("vector", "score", "verdict"),
    [
        ((28, 50_000, 1, 100_000), 0.0, "NORMAL"),
        ((1, 1, 1, None), 4.36, "NORMAL"),
        ((1, 1, 1, math.nan), 4.36, "NORMAL"),
        ((91, 54_000, 1, 100_000), 10.0, "NORMAL"),
        ((91, 55_000, 1, 100_000), 10.0, "ANOMALY"),
        ((4746, 50_000, 1, 100_000), 55653.52, "ANOMALY"),
    ],
)
def test_verdict_uses_unrounded_score(spark, vector, score, verdict):
    [record] = records(
        add_verdicts(make_vectors_df(spark, [vector]), ZERO_WEIGHT_NETWORK).select(
            *VERDICT_COLUMNS
        )
    )
    assert record == {
        "player_metrics": {"apm": vector[0], "volume": vector[1]},
        "baseline_metrics": {"apm": 27.8, "volume": 50_000},
        "anomaly_score": score,
        "threshold": 10,
        "verdict": verdict,
    }


def test_only_anomalies_are_explained(spark):
    vectors_df = make_vectors_df(spark, [(27.8, 5e4, 1, 9e5), (30, 5e4, 1, 1e5)])
    explanations_df = explain_anomalies(vectors_df, ZERO_WEIGHT_NETWORK, keys=[]).drop(
        "mse"
    )
    assert to_tuples(explanations_df) == [("avg_price", 9e5, 1e5, 1.0)]


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(
        spark,
        [
            *make_event_burst(300),
            *make_event_burst(2, start=600),
            event(None),
            event(player=None),
        ],
    )


def test_every_lookup_returns_a_verdict_and_ids_match_exactly(spark, events):
    player_ids = ["a", "a", "A", "a ", "_", None]
    lookups_df = make_df(
        spark,
        [(n, timestamp_at(0), player_id) for n, player_id in enumerate(player_ids)],
        LOOKUP_SCHEMA,
    )
    verdicts_df = get_peak_minute_verdicts(
        lookups_df, events, ZERO_WEIGHT_NETWORK
    ).select("player_id", "apm", "verdict")
    unmatched_rows = [(player_id, None, "NOT_FOUND") for player_id in player_ids[2:]]
    assert_same_rows(verdicts_df, [("a", 300, "ANOMALY")] * 2 + unmatched_rows)


def test_as_of_lookup_uses_latest_minute_completed_by_request_time(spark, events):
    expected_minutes = {
        -5: None,
        59.999999: None,
        60: timestamp_at(0),
        630: timestamp_at(0),
        660: timestamp_at(600),
        9999: timestamp_at(600),
    }
    lookups_df = make_df(
        spark,
        [
            (n, timestamp_at(request_seconds), "a")
            for n, request_seconds in enumerate(expected_minutes)
        ],
        LOOKUP_SCHEMA,
    )
    verdicts_df = get_as_of_verdicts(lookups_df, events, ZERO_WEIGHT_NETWORK).select(
        "requested_at", "minute_window"
    )
    assert_same_rows(
        verdicts_df,
        [
            (timestamp_at(request_seconds), minute)
            for request_seconds, minute in expected_minutes.items()
        ],
    )


@pytest.mark.parametrize(
    ("player", "verdict"), [("bot", "ANOMALY"), ("' OR ''='", "NOT_FOUND")]
)
def test_single_player_lookup_writes_nested_record(
    spark, odd_dir, tmp_path, player, verdict
):
    result = player_lookup_verdicts(
        spark, odd_dir, player_id=player, output_dir=str(tmp_path)
    )
    [record] = read_report(tmp_path, "lookup_verdicts")
    assert to_tuples(result.select("player_id", "verdict")) == [(player, verdict)]
    assert list(record) == ["lookup_id", "player_id", *VERDICT_COLUMNS]
