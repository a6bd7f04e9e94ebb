"""Tests for the rate rule, covering threshold boundaries and evasion patterns."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from gamewatch.operators import rates
from gamewatch.operators.rolling import find_rolling_rate_peaks
from gamewatch.plans.rate_rule import ban_list
from tests.helpers import (
    DAY,
    assert_same_rows,
    timestamp_at,
    make_event_burst,
    event,
    make_events_df,
    records,
    to_tuples,
)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        *make_event_burst(4746, player="bot"),
        *make_event_burst(2001, player="over"),
        *make_event_burst(2000, player="edge"),
        *make_event_burst(1000, player="skilled"),
        *make_event_burst(999, player="quick"),
        *make_event_burst(1500, player="two_items", item=1),
        *make_event_burst(1500, player="two_items", item=2),
        *make_event_burst(1100, player="two_places", place=10),
        *make_event_burst(1100, player="two_places", place=20),
        *make_event_burst(3000, start=45, player="straddle"),
    ]
    return make_events_df(spark, rows)


def test_flags_only_rates_strictly_above_threshold(events):
    assert to_tuples(rates.rank_top_violations(events)) == [
        (1, "bot", 1, "2025-03-10 00:00:00", 4746),
        (2, "two_places", 1, "2025-03-10 00:00:00", 2200),
        (3, "over", 1, "2025-03-10 00:00:00", 2001),
    ]


def test_high_skill_band_bounds_are_inclusive(events):
    band = rates.classify_rate(F.col(rates.RATE_COLUMN))
    bands = dict(rates.compute_action_rates(events).select("player_id", band).collect())
    assert [bands[player] for player in ("quick", "skilled", "edge", "over")] == [
        "normal",
        "high_skill",
        "high_skill",
        "ban",
    ]


def test_tied_violations_sort_by_player_code_point_with_nulls_last(spark):
    players = ["", "B", "a", "～", "\U0001f600", None]
    df = make_events_df(spark, [event(player=player) for player in reversed(players)])
    assert [
        row["player_id"] for row in records(rates.rank_top_violations(df, 0, n=9))
    ] == players


def test_ban_list_is_sorted_by_rate_descending(spark, odd_dir):
    ban_rates = [
        row[rates.RATE_COLUMN] for row in records(ban_list(spark, odd_dir, threshold=3))
    ]
    assert len(set(ban_rates)) > 5 and ban_rates == sorted(ban_rates, reverse=True)


def test_sweep_counts_rate_for_every_threshold_it_exceeds(events):
    assert_same_rows(
        rates.sweep_thresholds(rates.compute_action_rates(events), step=1000, steps=5),
        [
            (1000, 8, 6, 16947),
            (2000, 3, 3, 8947),
            (3000, 1, 1, 4746),
            (4000, 1, 1, 4746),
            (5000, 0, 0, 0),
        ],
    )


def test_audit_identifies_bans_caused_by_duplicate_events(spark):
    rows = [
        *[event(player="echo", price=None)] * 4,
        *make_event_burst(4, player="real"),
        event(player="real"),
    ]
    assert_same_rows(
        rates.audit_duplicate_events(make_events_df(spark, rows), threshold=3),
        [
            ("echo", 1, timestamp_at(0), 4, 1, 3, False),
            ("real", 1, timestamp_at(0), 5, 4, 1, True),
        ],
    )


def test_counts_player_as_first_time_offender_only_once(spark):
    rows = [
        *make_event_burst(3),
        *make_event_burst(3, DAY),
        *make_event_burst(4, DAY, player="b"),
        *make_event_burst(9, 2 * DAY, player=None),
    ]
    report = rates.summarize_daily_detections(
        rates.compute_action_rates(make_events_df(spark, rows)), 2, 2
    )
    assert_same_rows(
        report.select("event_day", "ban_rates", "first_time_players", "top_player_id"),
        [
            (timestamp_at(0).date(), 1, 1, "a"),
            (timestamp_at(DAY).date(), 2, 1, "b"),
            (timestamp_at(2 * DAY).date(), 1, 0, None),
        ],
    )


def test_rolling_window_detects_rate_rule_evasion(events):
    assert_same_rows(
        find_rolling_rate_peaks(events).drop("peak_time"),
        [
            ("bot", 4746, 4746, False),
            ("over", 2001, 2001, False),
            ("two_places", 2200, 2200, False),
            ("two_items", 3000, 1500, True),
            ("straddle", 3000, 1500, True),
        ],
    )


def test_rolling_window_excludes_events_exactly_one_minute_old(spark):
    rows = [event(1, "out"), event(61, "out"), event(1, "in"), event(60.999999, "in")]
    peaks = find_rolling_rate_peaks(make_events_df(spark, rows), threshold=1)
    assert to_tuples(peaks) == [("in", 2, timestamp_at(60.999999), 1, True)]


def test_rolling_peaks_match_brute_force_counts(spark):
    rng, rows, expected = random.Random(3), [], []
    for player in map(str, range(150)):
        step = rng.choice([0.000001, 0.25, 1, 20, 60])
        times = sorted(
            timestamp_at(rng.uniform(0, 400) // step * step)
            for _ in range(rng.randrange(60))
        )
        rows += [(time, *event(player=player)[1:]) for time in times]
        minute = timestamp_at(60) - timestamp_at(0)
        counts = [
            bisect_right(times, t) - bisect_right(times, t - minute) for t in times
        ]
        if max(counts, default=0) > 7:
            expected.append((player, max(counts), times[counts.index(max(counts))]))

    peaks = find_rolling_rate_peaks(make_events_df(spark, rows), threshold=7)
    assert len(expected) > 50
    assert_same_rows(peaks.select("player_id", "peak_actions", "peak_time"), expected)
