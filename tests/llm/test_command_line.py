"""Tests for running the corpus jobs through the CLI."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import gamewatch
from gamewatch.llm import __main__ as command_line
from tests.conftest import FAST_STARTUP_JVM_OPTIONS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


@pytest.mark.parametrize(
    ("job", "column"),
    [("document_fingerprints", "fingerprint"), ("training_sequences", "input_ids")],
)
def test_job_saves_result_as_parquet(small_dir, tmp_path, job, column):
    assert command_line.main([job, small_dir, "--save", str(tmp_path / "result")]) == 0
    values = pq.read_table(tmp_path / "result")[column].to_pylist()
    assert values and all(0 < len(value) <= 2048 for value in values)


def test_missing_table_reports_read_error(tmp_path, capsys):
    assert command_line.main(["source_mix", str(tmp_path)]) == 1
    assert "cannot read" in capsys.readouterr().err


def test_all_jobs_run_without_package_on_executors(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(gamewatch.__file__).parents[1])!r})
from gamewatch.llm.__main__ import JOBS, build_session
spark = build_session("local[2]", {{"spark.driver.extraJavaOptions": {FAST_STARTUP_JVM_OPTIONS!r}}})
spark.sparkContext.setCheckpointDir("shared")
assert all(job(spark, {small_dir!r}).collect() for job in JOBS)
"""
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=clean_env,
        check=True,
        timeout=600,
    )
