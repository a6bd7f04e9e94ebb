"""Check that every deterministic job returns the same result as its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from gamewatch.cli import all_jobs
from gamewatch.errors import EmptyHistoryError
from tests.helpers import (
    assert_same_rows,
    run_sql,
    run_time_options,
    settings,
    get_reference_sql,
)

JOBS = all_jobs()

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(JOBS[name])]

JOBS_REQUIRING_HISTORY = [
    "autoencoder_training",
    "player_autoencoder_anomalies",
    "stream_distance_alerts",
    "train_deploy_investigate",
]

JOBS_WITH_JOINS = [
    "anomaly_player_attribution",
    "ban_evidence_events",
    "ban_list_late_upsert",
    "cluster_event_type_mix",
    "duplication_damage",
    "feature_store_late_merge",
    "outlier_cluster_events",
    "player_lookup_latest_verdicts",
    "player_lookup_verdicts",
    "player_peak_late_upsert",
    "player_risk_board",
    "price_dumps",
    "rolling_rate_evasion",
    "volume_spikes",
]


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir", "empty_dir"])
def data(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, data) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job. Jobs run concurrently as they mostly idle on small data."""
    data_dir = request.getfixturevalue(data)
    selected_tests = request.session.items
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case["name"]: pool.submit(run_job, spark, case["name"], data_dir)
            for case in cases
            if case["data"] == data
        }
        pool.shutdown(cancel_futures=True)


def run_job(spark, name: str, data_dir: str) -> pa.Table:
    return JOBS[name](spark, data_dir, **run_time_options(JOBS[name])).toArrow()


def assert_matches_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, get_reference_sql(JOBS[name]))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_edge_case_and_empty_data(
    request, results, data, name
):
    if data == "empty_dir" and name in JOBS_REQUIRING_HISTORY:
        assert isinstance(results[name].exception(), EmptyHistoryError)
        return
    actual = results[name].result()
    assert_matches_sql(actual, name, request.getfixturevalue(data))
    assert actual.num_rows > 0 or data == "empty_dir"


@pytest.mark.parametrize("name", JOBS_REQUIRING_HISTORY)
def test_job_raises_when_required_history_is_empty(spark, empty_dir, name):
    with pytest.raises(EmptyHistoryError, match="no history"):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_sql_with_broadcast_disabled(spark, odd_dir, name):
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(run_job(spark, name, odd_dir), name, odd_dir)
