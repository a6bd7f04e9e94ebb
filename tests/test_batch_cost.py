"""Check that the rows read per batch scale with the batch size, not with the day's total."""

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

import pytest

from gamewatch.schema import MESSAGE_SCHEMA
from gamewatch.session import build_session
from gamewatch.sources.manifest import BatchId
from gamewatch.stores.feed import MessageStore
from gamewatch.stores.incremental import BanListStore, LivePeakStore
from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.helpers import event, make_events_df, make_df, make_message, to_tuples

BATCHES, PLAYERS = 20, 500


def events_of(spark, minute: int):
    return make_events_df(
        spark, [event(60 * minute, f"{minute}/{n}") for n in range(PLAYERS)]
    )


def messages_of(spark, minute: int):
    rows = [
        make_message(minute * PLAYERS + n, seconds=60 * minute) for n in range(PLAYERS)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def open_stores(spark, folder: Path) -> dict:
    return {
        "bans": BanListStore(spark, str(folder / "bans"), threshold=1),
        "peaks": LivePeakStore(spark, str(folder / "peaks")),
        "feed": MessageStore(spark, str(folder / "feed")),
    }


def deliver_a_day(folder: Path) -> None:
    """Apply one batch per minute, then a late batch, to each store with Spark event logging on."""
    settings = {
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("local[3]", settings) as spark:

        def apply_batches(name: str, store) -> None:
            make_batch = messages_of if name == "feed" else events_of
            for batch_number, minute in enumerate([*range(BATCHES), 3]):
                spark.sparkContext.setJobGroup(f"{name} {batch_number}", "one batch")
                store.apply(
                    BatchId(name, batch_number), make_batch(spark, minute).coalesce(1)
                )

        stores = open_stores(spark, folder)
        with ThreadPoolExecutor() as pool:
            list(pool.map(apply_batches, stores, stores.values()))


def rows_read_by_job_group(event_log: Path) -> Counter:
    group_by_stage, rows_read = {}, Counter()
    with event_log.open() as lines:
        for entry in map(json.loads, lines):
            if entry["Event"] == "SparkListenerJobStart":
                group = entry["Properties"].get("spark.jobGroup.id")
                group_by_stage |= dict.fromkeys(entry["Stage IDs"], group)
            elif metrics := entry.get("Task Metrics"):
                rows_read[group_by_stage[entry["Stage ID"]]] += metrics[
                    "Input Metrics"
                ]["Records Read"]
    return rows_read


def test_rows_read_per_batch_stay_constant_and_late_rows_are_counted(spark, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as process_pool:
        process_pool.submit(deliver_a_day, tmp_path).result()

    stores = open_stores(spark, tmp_path)
    rows_read = rows_read_by_job_group(*tmp_path.glob("local-*"))
    for name in stores:
        # Drop the largest count, which comes from the batch that also compacts earlier commits.
        counts = sorted(
            rows_read[f"{name} {batch_number}"] for batch_number in range(1, BATCHES)
        )[:-1]
        assert (
            counts == pytest.approx([counts[0]] * len(counts), rel=0.1)
            and counts[0] >= PLAYERS
        )
    assert to_tuples(stores["bans"].read().groupBy("actions_per_minute").count()) == [
        (2, PLAYERS)
    ]
    assert stores["peaks"].read().filter("transaction_count = 2").count() == PLAYERS
    assert stores["feed"].events.read().count() == BATCHES * PLAYERS
