"""Check that each exploit detector flags a synthetic offender and ignores near misses."""

import random

from gamewatch.operators import exploits
from tests.helpers import (
    DAY,
    assert_same_rows,
    timestamp_at,
    make_event_burst,
    event,
    make_events_df,
    to_tuples,
)


def busy_minutes(minutes, count=28, **fields) -> list[tuple]:
    return [
        row
        for minute in minutes
        for row in make_event_burst(count, 60 * minute, **fields)
    ]


def test_solo_run_spans_midnight_but_ends_at_gap_or_other_player(spark):
    rows = [
        *busy_minutes([-2, -1, 0, 2, 3], item=1),
        event(-30, player=None, item=1),
        *busy_minutes(range(5), item=2),
        event(150, player="visitor", item=2),
        *busy_minutes(range(5), count=27, item=3),
        *busy_minutes([0, 1], item=4),
        *busy_minutes([2, 3], item=4, player="relief"),
    ]
    runs_df = exploits.detect_solo_runs(make_events_df(spark, rows))
    assert to_tuples(runs_df) == [
        (1, 10, timestamp_at(-120), timestamp_at(0), "a", 3, 85, 85, 29)
    ]


def test_low_dispersion_flags_fixed_intervals_but_not_random_or_bursty_activity(spark):
    rng = random.Random(2)
    rows = [
        *make_event_burst(180, gap=1, player="timer"),
        *make_event_burst(120, gap=1, player="brief"),
        *make_event_burst(36, gap=5, player="slow"),
        *busy_minutes(range(3), count=60, player="bursty"),
        *[
            event(rng.uniform(0, 180), f"human {n}")
            for n in range(50)
            for _ in range(180)
        ],
    ]
    assert to_tuples(
        exploits.detect_low_dispersion_players(make_events_df(spark, rows))
    ) == [("timer", 3, 180, 60, 0)]


def test_low_dispersion_flags_fixed_intervals_at_any_start_offset(spark):
    schedules = {
        f"{gap} from {start}": (start, gap) for start in range(60) for gap in (0.2, 1)
    }
    runs = [
        make_event_burst(int(240 / gap), start, gap, player=p)
        for p, (start, gap) in schedules.items()
    ]
    rows = [row for run in runs for row in run]
    flagged_df = exploits.detect_low_dispersion_players(
        make_events_df(spark, rows)
    ).select("player_id")
    assert {player for (player,) in to_tuples(flagged_df)} == set(schedules)


def duplication_events(spark):
    baseline_events = [
        event(60 * minute, quantity=10, price=2.0) for minute in range(9)
    ]
    return make_events_df(
        spark,
        [
            *baseline_events,
            event(600, "edge", quantity=1000),
            event(660, "duper", quantity=900),
            event(661, "helper", quantity=101),
            event(720, None, place=None, quantity=5000),
            *[
                event(60 * n, item=2, quantity=units)
                for n, units in enumerate([0, 0, 9])
            ],
        ],
    )


def test_quantity_spike_must_exceed_100x_positive_median(spark):
    assert_same_rows(
        exploits.detect_quantity_spikes(duplication_events(spark)),
        [
            (1, 10, timestamp_at(660), 1001, 10.0, 100.1, "duper", 900),
            (1, None, timestamp_at(720), 5000, 10.0, 500.0, None, None),
        ],
    )


def test_spike_impact_counts_only_players_own_quantity(spark):
    impact_df = exploits.estimate_spike_impact(duplication_events(spark))
    assert to_tuples(impact_df) == [
        ("duper", 1, 1, timestamp_at(660), timestamp_at(660), 900.0, 2.0, 1800.0)
    ]


def test_daily_supply_tracks_creation_and_destruction_but_not_trades(spark):
    rows = [
        event(0, kind="mine", quantity=10),
        event(1, kind="sell", quantity=500),
        event(2 * DAY, kind="loot", quantity=50),
        event(2 * DAY, kind="destroy", quantity=20),
    ]
    assert_same_rows(
        exploits.compute_daily_supply(make_events_df(spark, rows)),
        [
            (1, timestamp_at(0).date(), 10, 0, 10, None),
            (1, timestamp_at(2 * DAY).date(), 50, 20, 40, 3.0),
        ],
    )


def test_underpriced_transfers_exclude_null_prices_and_low_value_items(spark):
    rows = [
        *[event(price=price) for price in (100.0, 100.0, 100.0, 200.0)],
        event(player="seller", quantity=3, price=1.0),
        event(player="seller", quantity=2, price=0.0),
        event(player="seller", quantity=None, price=0.5),
        event(player="giver", price=None),
        event(player="junk dealer", item=2, price=1.0),
    ]
    underpriced_df = exploits.detect_underpriced_transfers(make_events_df(spark, rows))
    assert to_tuples(underpriced_df) == [("seller", 1, 3, 5, 100.0, 497.0)]


def test_null_timestamp_events_count_toward_market_share_but_not_minutes(spark):
    rows = [
        event(0, "b"),
        event(1, "a"),
        event(60, "b"),
        event(None, "a"),
        event(120, None),
    ]
    assert to_tuples(exploits.compute_market_shares(make_events_df(spark, rows))) == [
        (1, 10, 4, 2, 2, 1, "a", 0.5)
    ]
