"""Stored results match a single batch run, regardless of delivery order or failure point."""

import random

import pytest

from gamewatch.errors import ReconciliationError
from gamewatch.models import Autoencoder
from gamewatch.operators.features import (
    item_minute_stats,
    peak_minutes,
    player_minute_stats,
)
from gamewatch.operators.rates import find_rate_violations
from gamewatch.plans.feature_store import (
    feature_store_late_merge,
    player_peak_late_upsert,
)
from gamewatch.plans.ingestion import event_log_load
from gamewatch.plans.inputs import EVENT_LOG, Tables
from gamewatch.plans.network_training import nightly_recalibration, recalibration_run
from gamewatch.plans.rate_rule import ban_list, ban_list_late_upsert
from gamewatch.sources.documents import Document
from gamewatch.sources.model_store import load_model
from gamewatch.sources.tables import open_table
from gamewatch.stores import backfill
from gamewatch.stores.backfill import DailyFeatureTable
from gamewatch.stores.event_log import EventLog
from gamewatch.stores.incremental import (
    BanListStore,
    FeatureStore,
    PlayerPeakStore,
    PurgedFeatureStore,
)
from gamewatch.stores.nightly import NightlyRuns
from tests.helpers import (
    DAY,
    assert_same_rows,
    timestamp_at,
    make_event_burst,
    crash_at,
    event,
    make_events_df,
    run_sql,
    get_reference_sql,
    to_tuples,
)
from tests.odd_data import random_events, write_tables

EVENTS = random_events(random.Random(11), 1500)

# Each store's factory, paired with the batch computation its results must match.
STORES = {
    "features": (FeatureStore, item_minute_stats),
    "bans": (
        lambda *args: BanListStore(*args, 1),
        lambda events: find_rate_violations(events, 1),
    ),
    "peaks": (
        PlayerPeakStore,
        lambda events: peak_minutes(player_minute_stats(events)),
    ),
}


def assert_equals_batch(spark, store, batch_fn, rows) -> None:
    expected = batch_fn(make_events_df(spark, rows))
    assert_same_rows(store.read().select(*expected.columns), expected)


@pytest.mark.parametrize("name", STORES)
def test_incremental_merge_matches_batch_and_is_idempotent(spark, tmp_path, name):
    open_store, batch_fn = STORES[name]
    store = open_store(spark, str(tmp_path))
    deliveries = {
        "bulk": EVENTS[:900],
        "overlap": EVENTS[800:1400],
        "nothing": [],
        "rest": EVENTS[1400:],
    }
    for delivery_id, rows in deliveries.items():
        if delivery_id == "rest":
            store.compact()
        assert store.apply(delivery_id, make_events_df(spark, rows))
    assert_equals_batch(spark, store, batch_fn, EVENTS + EVENTS[800:900])

    before = to_tuples(store.read())
    assert not store.apply("overlap", make_events_df(spark, deliveries["overlap"]))
    assert_same_rows(store.read(), before)


@pytest.mark.parametrize("name", STORES)
def test_rerun_completes_merge_after_crash_at_any_commit(spark, tmp_path, name):
    open_store, batch_fn = STORES[name]
    open_store(spark, str(tmp_path)).apply("bulk", make_events_df(spark, EVENTS[:1200]))
    late_df = make_events_df(spark, EVENTS[1200:])
    for commit_number in (1, 2):
        with crash_at(Document, "write", commit_number):
            open_store(spark, str(tmp_path)).apply("late", late_df)

    store = open_store(spark, str(tmp_path))
    assert_equals_batch(spark, store, batch_fn, EVENTS[:1200])
    assert store.apply("late", late_df)
    assert_equals_batch(spark, store, batch_fn, EVENTS)


def test_late_events_can_push_rate_over_ban_threshold(spark, tmp_path):
    store = BanListStore(spark, str(tmp_path), threshold=3)
    log_events = [
        *make_event_burst(3, player="edge"),
        *make_event_burst(4, player="again"),
        *make_event_burst(4, player=None),
    ]
    late_events = [
        event(player="edge"),
        event(player="again"),
        *make_event_burst(4, player="new"),
        event(),
    ]
    store.apply("log", make_events_df(spark, log_events))
    store.apply("late", make_events_df(spark, late_events))
    assert_same_rows(
        store.read().drop("item_id", "minute_window"),
        [
            ("edge", 4, 3, "inserted"),
            ("again", 5, 4, "updated"),
            ("new", 4, 0, "inserted"),
            (None, 4, 4, "unchanged"),
        ],
    )


def test_peak_minute_changes_only_on_higher_count_or_earlier_tie(spark, tmp_path):
    cases = {
        "earlier tie": (0, 2, "moved"),
        "later tie": (120, 2, "unchanged"),
        "later lead": (120, 3, "moved"),
        "same minute": (60, 1, "updated"),
    }
    log_events = [
        row for player in cases for row in make_event_burst(2, 60, player=player)
    ]
    late_events = [
        row
        for p, (start, size, _) in cases.items()
        for row in make_event_burst(size, start, player=p)
    ]
    store = PlayerPeakStore(spark, str(tmp_path))
    store.apply("log", make_events_df(spark, log_events))
    store.apply("late", make_events_df(spark, [*late_events, event(player="new")]))

    statuses = dict(to_tuples(store.read().select("player_id", "merge_status")))
    assert statuses == {
        "new": "inserted",
        **{player: case[2] for player, case in cases.items()},
    }


def test_offender_purge_recovers_from_crash_and_is_idempotent(spark, tmp_path):
    offender_events = [
        *make_event_burst(4, player="bot"),
        event(DAY, "bot", quantity=9),
        event(None, "bot"),
    ]
    retained_events = [
        *make_event_burst(4, 60, player=None),
        *make_event_burst(3, 120),
        event(DAY, quantity=None, price=None),
    ]
    store = PurgedFeatureStore(spark, str(tmp_path))
    store.apply("log", make_events_df(spark, offender_events + retained_events))
    with crash_at(Document, "write", 2):
        store.purge_offenders("first", threshold=3)
    for purge_id in ("first", "first", "second"):
        store.purge_offenders(purge_id, threshold=3)

    expected = item_minute_stats(make_events_df(spark, retained_events))
    purged_df = open_table(spark, str(tmp_path / "results"))
    assert_same_rows(purged_df.select(*expected.columns), expected)
    assert sum(row[-1] for row in to_tuples(store.removed_events())) == len(
        offender_events
    )


def test_nightly_job_skips_completed_runs_and_rerun_overwrites_only_its_date(
    spark, tmp_path, small_dir
):
    rows = [
        event(day * DAY + 60 * n, quantity=n * 10**day)
        for day in range(3)
        for n in range(5)
    ]
    data_dir = write_tables(tmp_path, small_dir, game_events=rows)
    options = {"output_dir": str(tmp_path)}
    runs = NightlyRuns(spark, str(tmp_path / "nightly"))
    assert recalibration_run(
        spark, data_dir, as_of=timestamp_at(DAY), **options
    ).isEmpty()
    [second_run] = to_tuples(
        recalibration_run(spark, data_dir, as_of=timestamp_at(2 * DAY), **options)
    )

    nightly_df = nightly_recalibration(spark, data_dir, **options)
    assert_same_rows(
        nightly_df, run_sql(data_dir, get_reference_sql(nightly_recalibration))
    )
    third_run = runs.finished(timestamp_at(3 * DAY))
    assert runs.finished(timestamp_at(2 * DAY)) == second_run
    assert (
        spark.read.parquet(f"{third_run.folder}/anomalies").count()
        == third_run.anomaly_rows
        > 0
    )
    assert (
        load_model(spark, f"{third_run.folder}/model", Autoencoder).threshold
        == third_run.threshold
    )

    recalibration_run(spark, data_dir, as_of=timestamp_at(2 * DAY), **options)
    assert (
        runs.finished(timestamp_at(2 * DAY)) != second_run
        and runs.finished(timestamp_at(3 * DAY)) == third_run
    )


def files_by_day(table_dir) -> dict[str, set]:
    return {
        partition.name: set(partition.glob("*.parquet"))
        for partition in table_dir.rglob("*_day=*")
    }


def test_resumed_backfill_builds_only_incomplete_days(spark, tmp_path):
    events_df = make_events_df(spark, EVENTS)
    table = DailyFeatureTable(spark, str(tmp_path))
    with crash_at(Document, "write", 2):
        table.backfill(events_df, days_per_step=3)
    completed_days = set(table.finished_days())
    assert (
        len(completed_days)
        == table.read().select("feature_day").distinct().count()
        == 3
    )

    built_days = table.backfill(events_df)
    assert None in built_days and not completed_days & set(built_days)
    assert_same_rows(table.read().drop("feature_day"), item_minute_stats(events_df))
    assert table.backfill(events_df) == []


def test_backfill_rebuilds_only_stale_or_requested_partitions(spark, tmp_path):
    table = DailyFeatureTable(spark, str(tmp_path))
    table.backfill(make_events_df(spark, EVENTS))
    files_before = files_by_day(tmp_path)

    updated_df = make_events_df(spark, [*EVENTS, event(DAY)])
    assert table.backfill(updated_df, rebuild=[timestamp_at(0).date()]) == [
        timestamp_at(0).date(),
        timestamp_at(DAY).date(),
    ]
    rebuilt_partitions = {
        day
        for day, files in files_by_day(tmp_path).items()
        if files != files_before[day]
    }
    assert rebuilt_partitions == {"feature_day=2025-03-10", "feature_day=2025-03-11"}
    assert_same_rows(table.read().drop("feature_day"), item_minute_stats(updated_df))


def test_day_failing_reconciliation_is_not_marked_complete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        backfill, "item_minute_stats", lambda df: item_minute_stats(df.limit(1))
    )
    table = DailyFeatureTable(spark, str(tmp_path))
    with pytest.raises(ReconciliationError, match="cover 1 events, the log has 3"):
        table.backfill(make_events_df(spark, make_event_burst(3)))
    assert table.finished_days() == {}


@pytest.mark.parametrize(("days", "files_per_day"), [(2, 2), (30, 1)])
def test_delivery_is_repartitioned_by_day_only_when_spanning_many_days(
    spark, tmp_path, days, files_per_day
):
    rows = [event(day * DAY) for day in range(days)]
    single_partition_df = make_events_df(spark, rows).coalesce(1)
    single_partition_df.write.parquet(str(tmp_path / "delivery"))
    single_partition_df.write.mode("append").parquet(str(tmp_path / "delivery"))

    log = EventLog(spark, str(tmp_path / "log"))
    log.apply("delivery", spark.read.parquet(str(tmp_path / "delivery")))
    assert [len(files) for files in files_by_day(tmp_path).values()] == [
        files_per_day
    ] * days
    assert_same_rows(log.table.read().select(*single_partition_df.columns), rows * 2)


@pytest.mark.parametrize(
    "job",
    [
        event_log_load,
        feature_store_late_merge,
        ban_list_late_upsert,
        player_peak_late_upsert,
    ],
)
def test_deliveries_with_numeric_suffixes_are_applied_in_any_order(spark, odd_dir, job):
    files = {
        "drop#2": f"{odd_dir}/game_events.parquet",
        "drop#1": f"{odd_dir}/late_events.parquet",
    }
    result = job(
        spark, Tables(odd_dir, files), deliveries=("drop#2", "drop#1", "drop#2")
    )
    assert_same_rows(result, run_sql(odd_dir, get_reference_sql(job)))


def test_loaded_event_log_is_usable_by_downstream_jobs(spark, odd_dir, tmp_path):
    first_load = to_tuples(event_log_load(spark, odd_dir, output_dir=str(tmp_path)))
    assert_same_rows(
        event_log_load(spark, odd_dir, output_dir=str(tmp_path)), first_load
    )

    bans_df = ban_list(spark, Tables(odd_dir, {EVENT_LOG: str(tmp_path / "event_log")}))
    assert_same_rows(
        bans_df, ban_list_late_upsert(spark, odd_dir).select(*bans_df.columns)
    )
