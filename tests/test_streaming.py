"""Tests for streaming jobs across multiple deliveries, restarts and crashes."""

import json
import os
import random
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gamewatch.functions.time import format_utc
from gamewatch.models import Cluster, ClusterModel, Scaler
from gamewatch.operators.features import item_minute_stats
from gamewatch.plans import ingestion, inputs, live, live_sql
from gamewatch.plans.inputs import BEHAVIOR_MODEL, GameData, Tables
from gamewatch.schema import FEATURES, MESSAGE_SCHEMA
from gamewatch.sources.deliveries import DeliveryTable
from gamewatch.sources.documents import Document
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.model_store import ModelRegistry, load_model
from gamewatch.sources.tables import read_stream
from gamewatch.stores.enforcement import BlockStore
from gamewatch.stores.feed import (
    FeedSeriesStore,
    LiveDetectionStore,
    MessageStore,
    ResponseStore,
)
from gamewatch.streaming.centroids import PRIOR_WEIGHT, AdaptiveClusters
from gamewatch.streaming.ingest import ingest_events
from gamewatch.streaming.sinks import STREAM_DEFAULTS
from tests import odd_data
from tests.helpers import (
    DAY,
    assert_same_rows,
    timestamp_at,
    make_event_burst,
    crash_at,
    event,
    make_events_df,
    to_matrix,
    make_message,
    make_random_autoencoder,
    records,
    run_sql,
    get_reference_sql,
    to_tuples,
    write_parquet,
)


class StreamingHarness:
    """Writes input files to a data directory and runs jobs on it with a shared output directory."""

    def __init__(self, spark, base_dir, models_from: str) -> None:
        self.data_dir = odd_data.write_tables(base_dir / "data", models_from)
        self.output_dir = base_dir / "output"
        self._spark = spark
        self._folder = base_dir / "data"
        self._numbers = count(1)

    def add(self, rows: list[tuple], table: str = "game_events") -> Path:
        path = self._folder / f"{table}.parquet" / f"part-{next(self._numbers)}.parquet"
        write_parquet(path, rows, odd_data.SCHEMAS[table])
        return path

    def run(self, job, **options):
        return job(
            self._spark, self.data_dir, output_dir=str(self.output_dir), **options
        )


@pytest.fixture
def arrivals(spark, tmp_path, small_dir) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path, small_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (live.stream_rate_alerts, "game_events"),
        (live.stream_cluster_scoring, "game_events"),
        (live.stream_player_peaks, "game_events"),
        (live.stream_ban_enforcement, "game_events"),
        (live.stream_request_scoring, "score_requests"),
        (live.stream_feed_minute_totals, "event_messages"),
        (ingestion.ingest_event_messages, "event_messages"),
    ],
)
def test_result_is_independent_of_ordering_batching_and_crashes(
    arrivals, odd_dir, job, table
):
    rows = to_tuples(pq.read_table(f"{odd_dir}/{table}.parquet"))
    random.Random(1).shuffle(rows)
    arrivals.add(rows[::2], table)
    arrivals.run(job)

    arrivals.add(rows[1::2], table)
    last_commit = 1 if job is live.stream_request_scoring else 2
    with crash_at(Document, "write", last_commit):
        arrivals.run(job)
    assert_same_rows(arrivals.run(job), run_sql(odd_dir, get_reference_sql(job)))


def test_live_detection_matches_batch_jobs_over_log_and_feed(spark, arrivals, odd_dir):
    messages = to_tuples(pq.read_table(f"{odd_dir}/event_messages.parquet"))
    arrivals.add(
        [
            *odd_data.random_events(random.Random(2), 300),
            *make_event_burst(2000, player="edge"),
        ]
    )
    arrivals.add(messages[::2], "event_messages")
    with crash_at(Document, "write", 12):
        arrivals.run(live.live_feed_detection)
    arrivals.add([*messages[1::2], make_message(-1, player="edge")], "event_messages")
    players_df = arrivals.run(live.live_feed_detection)
    assert_same_rows(
        players_df, run_sql(arrivals.data_dir, live_sql.LIVE_FEED_DETECTION_SQL)
    )

    store = LiveDetectionStore(
        spark, str(arrivals.output_dir / "live_detection"), make_random_autoencoder()
    )
    features_df = item_minute_stats(store.log.table.read())
    assert_same_rows(store.features.read().drop("merge_status"), features_df)
    assert [row[:4] for row in to_tuples(store.bans.read())] == [
        ("edge", 1, timestamp_at(0), 2001)
    ]


def test_features_bans_and_players_derive_from_one_aggregate_table(spark, tmp_path):
    log_events = [
        event(player=player, place=place) for player in ("a", None) for place in (1, 2)
    ]
    log_events += [event(player="b", place=place) for place in (1, 2, None)]
    feed_events = [event(place=3), event(item=2), event(player=None), event(player="b")]
    store = LiveDetectionStore(
        spark, str(tmp_path), make_random_autoencoder(), threshold=2
    )
    store.load("log", make_events_df(spark, log_events))
    store.load("feed", make_events_df(spark, feed_events), from_feed=True)

    count_columns = [
        "player_id",
        "event_count",
        "feed_events",
        "violations",
        "transaction_count",
    ]
    assert_same_rows(
        store.players.read().select(count_columns),
        [("a", 4, 2, 1, 4), ("b", 4, 1, 1, 4)],
    )
    bans_df = store.bans.read().select(
        "player_id", "actions_per_minute", "merge_status"
    )
    assert_same_rows(
        bans_df, [("a", 3, "inserted"), (None, 3, "inserted"), ("b", 4, "updated")]
    )
    features_df = item_minute_stats(make_events_df(spark, log_events + feed_events))
    assert_same_rows(store.features.read().drop("merge_status"), features_df)
    assert len(list(tmp_path.glob("*/tallies"))) == 1


def test_late_event_backdates_block_and_quarantines_previously_allowed_events(
    spark, arrivals
):
    def run_enforcement(*rows: tuple) -> list[tuple]:
        arrivals.add(list(rows))
        return to_tuples(arrivals.run(live.stream_ban_enforcement, threshold=2))

    subsequent_events = [
        event(15, item=2, quantity=-3),
        event(20),
        event(DAY, price=None),
    ]
    assert run_enforcement(event(10), event(10), *subsequent_events) == [
        ("a", timestamp_at(20), 4, 1, 1, 0.0)
    ]
    assert run_enforcement(event(5), event(DAY)) == [
        ("a", timestamp_at(10), 3, 4, 0, -1.0)
    ]
    blocked_events = BlockStore(
        spark, str(arrivals.output_dir / "live_blocks")
    ).blocked_events
    assert_same_rows(
        blocked_events.read().drop("delivery_id"), [*subsequent_events, event(DAY)]
    )


def test_running_scorer_picks_up_newly_deployed_model(spark, arrivals, monkeypatch):
    registry = ModelRegistry(spark, str(arrivals.output_dir / "registry"))
    strict_model = replace(make_random_autoencoder("strict"), threshold=0.0)
    address = registry.deploy(
        "live", registry.publish(replace(strict_model, threshold=1e30))
    )
    original_apply = ResponseStore.apply

    def apply_then_deploy(*args):
        original_apply(*args)
        registry.deploy("live", registry.publish(strict_model))

    monkeypatch.setattr(ResponseStore, "apply", apply_then_deploy)
    monkeypatch.setattr(inputs, "read_stream", partial(read_stream, batch_bytes=1))
    first_request, second_request = (
        (request_id, timestamp_at(0), 1.0, 1.0, 1.0, 1.0) for request_id in (1, 2)
    )
    os.utime(Path(arrivals.data_dir, "score_requests.parquet", "part-0.parquet"))
    os.utime(arrivals.add([first_request], "score_requests"), (0, 0))
    arrivals.add([first_request, second_request], "score_requests")
    responses_df = arrivals.run(live.stream_request_scoring, model=address)
    assert_same_rows(
        responses_df.select("request_id", "verdict"), [(1, "NORMAL"), (2, "ANOMALY")]
    )


def test_minute_window_is_appended_once_when_watermark_closes_it(arrivals, caplog):
    def run_and_get_closed_windows() -> list[tuple]:
        features_df = arrivals.run(live.stream_item_features)
        return to_tuples(
            features_df.select("minute_window", "transaction_count", "unique_players")
        )

    arrivals.add([event(10, "a"), event(179.999999, "a"), event(None)])
    assert run_and_get_closed_windows() == []

    arrivals.add([event(20, "b"), event(21, "a"), event(22, None), event(180, "a")])
    assert run_and_get_closed_windows() == [(timestamp_at(0), 4, 2)]

    arrivals.add([event(40, "too late"), event(130, "in time"), event(600, "a")])
    assert_same_rows(
        run_and_get_closed_windows(),
        [(timestamp_at(0), 4, 2), (timestamp_at(120), 2, 2), (timestamp_at(180), 1, 1)],
    )
    assert "dropped 1 tallies" in caplog.text


def test_event_with_null_player_advances_watermark(arrivals):
    arrivals.add(make_event_burst(200))
    assert arrivals.run(live.stream_player_verdicts).isEmpty()
    arrivals.add([*make_event_burst(100, start=30), event(180, player=None)])
    verdicts_df = arrivals.run(live.stream_player_verdicts).drop("anomaly_score")
    assert to_tuples(verdicts_df) == [("a", timestamp_at(0), 300, 300, "ANOMALY")]


@pytest.mark.parametrize(("lateness_seconds", "final_count"), [(None, 6), (120, 5)])
def test_alert_is_emitted_immediately_and_updated_by_later_batches(
    arrivals, lateness_seconds, final_count
):
    def run_rate_alerts(rows: list[tuple]) -> list[tuple]:
        arrivals.add(rows)
        options = {"threshold": 3, "lateness_seconds": lateness_seconds}
        return to_tuples(arrivals.run(live.stream_rate_alerts, **options))

    assert run_rate_alerts(
        [*make_event_burst(4), *make_event_burst(3, player="edge")]
    ) == [("a", 1, timestamp_at(0), 4)]
    assert run_rate_alerts([event(1), event(DAY)]) == [("a", 1, timestamp_at(0), 5)]
    assert run_rate_alerts([event(2)]) == [("a", 1, timestamp_at(0), final_count)]


@pytest.mark.parametrize("lateness_seconds", [None, 120])
def test_backlog_exceeding_batch_size_drops_no_alerts(
    arrivals, monkeypatch, lateness_seconds
):
    monkeypatch.setattr(live, "BATCH_BYTES", 1)
    for rows in (
        [event(DAY)],
        [event(2 * DAY)],
        make_event_burst(2),
        make_event_burst(2),
    ):
        arrivals.add(rows)
    alerts_df = arrivals.run(
        live.stream_rate_alerts, threshold=3, lateness_seconds=lateness_seconds
    )
    assert to_tuples(alerts_df) == [("a", 1, timestamp_at(0), 4)]


def test_new_file_with_old_modification_time_is_processed(arrivals):
    arrivals.add(make_event_burst(3))
    arrivals.run(live.stream_rate_alerts, threshold=3)
    os.utime(arrivals.add([event()]), (0, 0))
    assert to_tuples(arrivals.run(live.stream_rate_alerts, threshold=3)) == [
        ("a", 1, timestamp_at(0), 4)
    ]


def test_replay_of_batch_committed_to_sink_still_updates_state(arrivals, monkeypatch):
    original_commit = DeliveryTable.commit
    options = {"threshold": 3, "lateness_seconds": 120}

    def commit_then_crash(*args):
        original_commit(*args)
        raise RuntimeError("simulated crash")

    arrivals.add(make_event_burst(4))
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="simulated crash"
    ):
        patched.setattr(DeliveryTable, "commit", commit_then_crash)
        arrivals.run(live.stream_rate_alerts, **options)
    arrivals.add([event(5)])
    assert to_tuples(arrivals.run(live.stream_rate_alerts, **options)) == [
        ("a", 1, timestamp_at(0), 5)
    ]


def test_distance_alerts_resume_with_stored_calibration(arrivals):
    arrivals.add([event(60 * minute, quantity=minute) for minute in range(40)])
    initial_alerts = to_tuples(arrivals.run(live.stream_distance_alerts))

    arrivals.add([event(3000, item=99, price=6e5), event(3600)])
    alerts = to_tuples(arrivals.run(live.stream_distance_alerts))
    assert [row[0] for row in set(alerts) - set(initial_alerts)] == [99]
    assert len({row[-1] for row in alerts}) == 1


def test_each_message_is_written_exactly_once_to_events_or_quarantine(spark, arrivals):
    # The second payload is synthetic and deliberately malformed.
    valid_message = make_message(1)
    invalid_message = (2, timestamp_at(0), '{"quantity": "many"}')
    for delivery in (
        [valid_message, invalid_message, invalid_message],
        [valid_message, invalid_message, make_message(3)],
    ):
        arrivals.add(delivery, "event_messages")
        events_df = arrivals.run(ingestion.ingest_event_messages)

    assert_same_rows(events_df, [(1, *event()), (3, *event())])
    quarantine = MessageStore(spark, str(arrivals.output_dir / "ingested")).quarantine
    rejected_df = quarantine.read().select(*quarantine.schema.names)
    assert to_tuples(rejected_df) == [
        (2, timestamp_at(0), "bad_field", "quantity", invalid_message[2])
    ]


def test_detection_consumes_ingested_events_across_crash_and_compaction(
    spark, arrivals
):
    ingested_dir = arrivals.output_dir / "ingested"
    source = Tables(arrivals.data_dir, {"game_events": str(ingested_dir / "events")})

    def run_rate_alerts() -> list[tuple]:
        options = {"threshold": 2, "output_dir": str(arrivals.output_dir)}
        return to_tuples(live.stream_rate_alerts(spark, source, **options))

    arrivals.add(
        [make_message(message_id) for message_id in (1, 2, 3, 3)], "event_messages"
    )
    arrivals.run(ingestion.ingest_event_messages)
    assert run_rate_alerts() == [("a", 1, timestamp_at(0), 3)]

    arrivals.add([make_message(message_id) for message_id in (3, 4)], "event_messages")
    with crash_at(Document, "write"):
        arrivals.run(ingestion.ingest_event_messages)
    arrivals.run(ingestion.ingest_event_messages)
    MessageStore(spark, str(ingested_dir)).events.compact()
    assert run_rate_alerts() == [("a", 1, timestamp_at(0), 4)]


def test_ingestion_handles_extreme_but_valid_timestamps(arrivals):
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "1582-10-10T12:00:00Z",
        "9999-12-31T23:59:59-05:00",
    ]
    messages = [
        (n, timestamp_at(0), json.dumps({"event_timestamp": t}))
        for n, t in enumerate(timestamps)
    ]
    for _ in range(2):
        arrivals.add(messages, "event_messages")
        events_df = arrivals.run(ingestion.ingest_event_messages)
    assert_same_rows(
        events_df.select(format_utc("event_timestamp")),
        [
            ("0000-12-31 23:00:00",),
            ("1582-10-10 12:00:00",),
            ("+10000-01-01 04:59:59",),
        ],
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, arrivals
):
    arrivals.run(live.stream_item_features)
    offsets_path = (
        arrivals.output_dir / "checkpoints" / "live_features" / "offsets" / "0"
    )
    assert "RocksDBStateStoreProvider" in offsets_path.read_text()
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_message_lateness_is_based_on_its_own_publish_time(spark, arrivals):
    on_time_message = make_message(1, 180, quantity=5)
    late_message = make_message(2, 180.000001, player="b")
    arrivals.add(
        [late_message, on_time_message, make_message(3, 999, seconds=60)],
        "event_messages",
    )
    assert_same_rows(
        arrivals.run(live.stream_feed_minute_totals),
        [(timestamp_at(0), 1, 1, 5, 1, 1.0), (timestamp_at(60), 0, 1, None, 0, None)],
    )
    late_table = FeedSeriesStore(
        spark, str(arrivals.output_dir / "live_minute_totals")
    ).late
    assert_same_rows(late_table.read().select("message_id"), [(2,), (3,)])


def test_stream_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    sink_dir = str(tmp_path / "sink")
    feed_dir.mkdir()
    query = ingest_events(
        spark, str(feed_dir), sink_dir, str(tmp_path / "checkpoint"), "100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            write_parquet(
                tmp_path / "draft.parquet", [make_message(file_number)], MESSAGE_SCHEMA
            )
            (tmp_path / "draft.parquet").rename(feed_dir / f"{file_number}.parquet")
            deadline = time.monotonic() + 60
            while (
                MessageStore(spark, sink_dir).quarantine.manifest().delivery_count
                < file_number
            ):
                assert query.isActive and time.monotonic() < deadline
                query.processAllAvailable()
    finally:
        query.stop()
    assert MessageStore(spark, sink_dir).events.read().count() == 2


def test_centroid_updates_decay_old_minutes_and_ignore_replays(spark, tmp_path):
    initial_model = ClusterModel(
        Scaler(("x",), (0.0,), (1.0,)), (Cluster(4, (0.0,)), Cluster(6, (99.0,)))
    )

    def apply_delivery(delivery_id: str, seconds: int, x: float) -> ClusterModel:
        clusters = AdaptiveClusters(
            spark, str(tmp_path), initial_model, timedelta(days=1), prior_weight=1
        )
        vectors_df = create_local_df(
            spark, [(timestamp_at(seconds), x)], "minute_window timestamp, x double"
        )
        clusters.apply(delivery_id, vectors_df)
        return load_model(spark, clusters.model_path, ClusterModel)

    def make_expected_model(x: float) -> ClusterModel:
        return replace(
            initial_model, clusters=(Cluster(4, (x,)), initial_model.clusters[1])
        )

    assert apply_delivery("1", 0, 8.0) == make_expected_model(4.0)
    assert apply_delivery("1", 0, 8.0) == make_expected_model(4.0)
    # After one half-life, the prior and the first row together weigh as much as the new row.
    assert apply_delivery("2", DAY, 10.0) == make_expected_model(7.0)


def test_streaming_centroids_are_time_decayed_means_of_closed_windows(spark, odd_dir):
    initial_model = GameData(spark, odd_dir).cluster_model(BEHAVIOR_MODEL)
    closed_windows = records(run_sql(odd_dir, live_sql.STREAM_ITEM_FEATURES_SQL))
    features = to_matrix(closed_windows, FEATURES)
    features = np.where(np.isnan(features), initial_model.scaler.means, features)
    seconds = np.array([row["minute_window"].timestamp() for row in closed_windows])
    decay_weights = 0.5 ** ((seconds.max() - seconds) / (7 * DAY))
    centroids = np.array([cluster.centroid for cluster in initial_model.clusters])
    labels = np.linalg.norm(
        (features[:, None] - centroids) / initial_model.scaler.stds, axis=2
    ).argmin(axis=1)

    result = records(live.stream_centroid_updates(spark, odd_dir))
    for label, row in enumerate(result):
        members = np.vstack([centroids[label], features[labels == label]])
        weights = [PRIOR_WEIGHT * decay_weights.min(), *decay_weights[labels == label]]
        assert to_matrix([row], FEATURES)[0] == pytest.approx(
            np.average(members, 0, weights)
        )
        assert (row["centroid_id"], row["member_count"]) == (
            initial_model.ids[label],
            len(members) - 1,
        )
