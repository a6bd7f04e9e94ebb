"""Tests for reading input tables and writing tables, JSON records and intermediate results."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gamewatch.errors import ConfigurationError, SourceError
from gamewatch.plans.inputs import EVENT_LOG, Tables
from gamewatch.plans.live import stream_rate_alerts
from gamewatch.plans.rate_rule import ban_list
from gamewatch.schema import EVENT_COLUMNS, EVENT_SCHEMA
from gamewatch.session import get_shared_folder
from gamewatch.sources.catalog import list_columns, save_table
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.json_records import (
    read_json_records,
    to_json_records,
    write_json_records,
)
from gamewatch.sources.scratch import materialize, materialized, scratch_scope
from gamewatch.sources.tables import read_events, read_stream
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_event_burst,
    event,
    make_events_df,
    to_tuples,
)

EDGE_CASE_EVENTS = [
    event(0.000001, 'a"\\\n\U0001f600', quantity=2**63 - 1, price=0.1),
    (None,) * 7,
]


def read_event_stream(spark, location: str):
    return read_stream(spark, location, EVENT_SCHEMA)


def test_read_ignores_extra_columns_and_column_order(spark, tmp_path):
    events = make_events_df(spark, EDGE_CASE_EVENTS)
    events.selectExpr("1 AS extra", *reversed(EVENT_COLUMNS)).write.parquet(
        str(tmp_path / "log")
    )
    assert_same_rows(read_events(spark, str(tmp_path / "log")), EDGE_CASE_EVENTS)


@pytest.mark.parametrize("read", [read_events, read_event_stream])
def test_reports_all_schema_mismatches(spark, tmp_path, read):
    events = make_events_df(spark, [event()]).drop("player_id")
    events.withColumn("quantity", events.quantity * 0.5).write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(
        SourceError, match="player_id is missing; quantity is double instead of"
    ):
        read(spark, str(tmp_path / "log"))


@pytest.mark.parametrize("read", [read_events, read_event_stream])
def test_missing_table_error_includes_location(spark, tmp_path, read):
    for location in (str(tmp_path / "absent"), "absent"):
        with pytest.raises(SourceError, match="cannot read .*absent"):
            read(spark, location)


def test_upsert_table_supports_batch_but_not_streaming_reads(spark, tmp_path):
    table = DeliveryTable(spark, str(tmp_path), EVENT_SCHEMA, key=["player_id"])
    table.commit("1", make_events_df(spark, EDGE_CASE_EVENTS))
    assert_same_rows(read_events(spark, str(tmp_path)), EDGE_CASE_EVENTS)
    with pytest.raises(SourceError, match="replaces rows"):
        read_event_stream(spark, str(tmp_path))


def test_save_table_creates_schema_and_overwrites_existing_table(spark):
    save_table(spark.range(5), "fresh_schema.numbers")
    assert to_tuples(save_table(spark.range(1).toDF("n"), "fresh_schema.numbers")) == [
        (0,)
    ]
    assert to_tuples(list_columns(spark, "fresh_schema.numbers")) == [
        ("n", 1, "bigint")
    ]


@pytest.mark.parametrize("job", [ban_list, stream_rate_alerts])
def test_reads_event_log_from_catalog_table(spark, tmp_path, job):
    save_table(make_events_df(spark, make_event_burst(4)), "game.log")
    source = Tables(str(tmp_path), {EVENT_LOG: "game.log"})
    assert to_tuples(job(spark, source, threshold=3)) == [("a", 1, timestamp_at(0), 4)]


def test_json_records_preserve_nulls_precision_and_microseconds(spark, tmp_path):
    events = make_events_df(spark, EDGE_CASE_EVENTS)
    write_json_records(events, str(tmp_path / "records"))
    lines = read_json_records(spark, str(tmp_path / "records"), EVENT_SCHEMA)

    assert_same_rows(lines.drop("json_line"), EDGE_CASE_EVENTS)
    assert_same_rows(lines.select("json_line"), to_json_records(events))
    row, null_row = (json.loads(line) for (line,) in to_tuples(to_json_records(events)))
    assert (row["event_timestamp"], row["quantity"]) == (
        "2025-03-10T00:00:00.000001Z",
        2**63 - 1,
    )
    assert null_row == dict.fromkeys(EVENT_COLUMNS)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_scratch_scope_cleans_up_only_its_own_files_even_on_error(spark):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with scratch_scope():
        outer = materialize(spark.range(3))
        with pytest.raises(KeyError), scratch_scope():
            inner = materialize(outer)
            raise KeyError
        assert exists(outer) and not exists(inner)
    assert not exists(outer) and exists(materialize(spark.range(3)))


def test_materialized_keeps_result_and_deletes_intermediate_files(spark):
    files = []

    @materialized
    def double_ids():
        df = materialize(spark.range(3))
        files.extend(df.inputFiles())
        return df.selectExpr("2 * id AS id")

    assert_same_rows(double_ids(), [(0,), (2,), (4,)])
    assert files and not any(Path(urlparse(uri).path).exists() for uri in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
