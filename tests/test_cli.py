"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from gamewatch import cli
from gamewatch.plans.inputs import Tables
from gamewatch.plans.rate_rule import ban_list
from tests.helpers import assert_same_rows, timestamp_at


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name, job in cli.all_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "option", "value"),
    [
        ("ban_list data", "threshold", 2000),
        ("volume_spikes data --factor 2.5", "factor", 2.5),
        ("stream_rate_alerts data --lateness-seconds 30", "lateness_seconds", 30),
        (
            "feature_scaler data --as-of 2025-03-10T02:00+02:00",
            "as_of",
            timestamp_at(0),
        ),
        (
            "feature_store_backfill data --rebuild 2025-03-04",
            "rebuild",
            [date(2025, 3, 4)],
        ),
        ("approx_error_thresholds data --percents 5 10", "percents", [5, 10]),
        ("deploy_model data --serving-preset", "serving_preset", True),
        ("ban_list data --conf a=b=c", "conf", [("a", "b=c")]),
    ],
)
def test_options_are_parsed_to_job_parameter_types(line, option, value):
    assert getattr(cli.build_parser().parse_args(line.split()), option) == value


def test_prints_result(run, odd_dir, capsys):
    assert run("ban_list", odd_dir) == 0
    assert "copied" in capsys.readouterr().out


def test_saves_result_with_table_path_override(run, spark, odd_dir, tmp_path):
    late_events_path = f"{odd_dir}/late_events.parquet"
    output_path = str(tmp_path / "bans")
    assert (
        run(
            "ban_list",
            tmp_path,
            "--table",
            f"game_events={late_events_path}",
            "--save",
            output_path,
        )
        == 0
    )
    expected = ban_list(spark, Tables(odd_dir, {"game_events": late_events_path}))
    assert_same_rows(spark.read.parquet(output_path), expected)
    assert expected.first().player_id == "newcomer"


def test_unreadable_input_prints_error_and_exits_nonzero(run, tmp_path, capsys):
    assert run("ban_list", tmp_path) == 1
    assert "gamewatch: cannot read" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.all_jobs() if f"| `{name}` |" not in readme] == []
