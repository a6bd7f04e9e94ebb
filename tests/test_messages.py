"""Tests for payload validation. All payloads, including the invalid ones, are synthetic."""

import pytest

from gamewatch.operators.messages import (
    compute_daily_publish_delays,
    parse_messages,
    get_rejected_messages,
)
from gamewatch.schema import EVENT_COLUMNS, MESSAGE_SCHEMA
from tests.helpers import timestamp_at, make_df, make_message, records, to_tuples

ACCEPTED = {
    "{}": {},
    ' {\n"quantity" :\t-7 }\r\n': {"quantity": -7},
    '{"player_id": null, "event_type": ""}': {"event_type": ""},
    '{"player_id": "null"}': {"player_id": "null"},
    r'{"player_id": " é\"\\ 😀"}': {"player_id": ' é"\\ \U0001f600'},
    '{"item_id": 9223372036854775807}': {"item_id": 2**63 - 1},
    '{"location_id": -9223372036854775808}': {"location_id": -(2**63)},
    '{"price_per_item": 3}': {"price_per_item": 3.0},
    '{"price_per_item": 1.5e-3}': {"price_per_item": 0.0015},
    '{"price_per_item": 0.30000000000000004}': {"price_per_item": 0.1 + 0.2},
    '{"price_per_item": 100000000000000000000}': {"price_per_item": 1e20},
    '{"Quantity": "x", "client": {"quantity": "x"}, "tags": [1, {}]}': {},
    '{"event_timestamp": "2025-03-10T00:00:01Z"}': {"event_timestamp": timestamp_at(1)},
    '{"event_timestamp": "2025-03-10T05:30:00.25+05:30"}': {
        "event_timestamp": timestamp_at(0.25)
    },
    '{"event_timestamp": "2025-03-09T23:00:00.123456789-0100"}': {
        "event_timestamp": timestamp_at(0.123456)
    },
    '{"event_timestamp": "2025-03-10T00:01Z"}': {"event_timestamp": timestamp_at(60)},
    '{"event_timestamp": "2025-03-10T02+01"}': {"event_timestamp": timestamp_at(3600)},
    '{"event_timestamp": "2025-03-10T00:00:00,5Z"}': {
        "event_timestamp": timestamp_at(0.5)
    },
    '{"event_timestamp": "20250310T000102Z"}': {"event_timestamp": timestamp_at(62)},
    '{"event_timestamp": "2025-069T00:00:03Z"}': {"event_timestamp": timestamp_at(3)},
    '{"event_timestamp": "2024366T0000Z"}': {
        "event_timestamp": timestamp_at(-69 * 86_400)
    },
    '{"event_timestamp": "2025-W10-7T23:00:04-01:00"}': {
        "event_timestamp": timestamp_at(4)
    },
    '{"event_timestamp": "2025W011T00Z"}': {
        "event_timestamp": timestamp_at(-70 * 86_400)
    },
    '{"event_timestamp": "2026-W53-1T00Z"}': {
        "event_timestamp": timestamp_at(94 * 7 * 86_400)
    },
    '{"quantity": 3, "item_id": null, "meta": {"k": 1, "k": 2}}': {"quantity": 3},
    '{"note": 1, "price_per_item": 0.5, "note": [{"quantity": 1}]}': {
        "price_per_item": 0.5
    },
}

EMPTY = [None, "", " \t\r\n", " "]

MALFORMED = [
    "heartbeat",
    "null",
    "7",
    '"{}"',
    "[]",
    "[{}]",
    "{}]",
    "{},{}",
    "{} {}",
    "{}, 1",
    '{"quantity": 1} trailing',
    '{"quantity": 1,}',
    '{"quantity": 01}',
    "{'quantity': 1}",
    "{quantity: 1}",
    '{"price_per_item": NaN}',
    '{"player_id": "cut',
    '{"player_id": "raw\nbreak"}',
    '{"quantity": 1, "quantity": 2}',
    '{"k": 1, "k": 2} trailing',
    '{"k": 1, "k": 2}, {}',
    '[{"k": 1, "k": 2}]',
    '{"k": 1, "k": NaN}',
    '{}], "values": [{}',
]

BAD_FIELDS = {
    '{"event_timestamp": 1741564800}': "event_timestamp",
    '{"event_timestamp": "2025-02-30T10:00:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-03-10T25:00:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-03-10T10:00:00"}': "event_timestamp",
    '{"event_timestamp": "2025-03-10"}': "event_timestamp",
    '{"player_id": 5}': "player_id",
    '{"item_id": "5"}': "item_id",
    '{"item_id": 9223372036854775808}': "item_id",
    '{"location_id": {"id": 1}}': "location_id",
    '{"event_type": ["buy"]}': "event_type",
    '{"quantity": 2.0}': "quantity",
    '{"quantity": 1e3}': "quantity",
    '{"quantity": true}': "quantity",
    '{"quantity": 2.0, "k": 1, "k": 2}': "quantity",
    '{"event_timestamp": "2025-0310T10:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-366T10:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-000T10:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-W53-1T10:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-W11-8T10:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-W111T10:00Z"}': "event_timestamp",
    '{"event_timestamp": "2025-W11-1T10:00"}': "event_timestamp",
    '{"price_per_item": 1e999}': "price_per_item",
    '{"price_per_item": "1.5"}': "price_per_item",
    '{"price_per_item": "x", "player_id": false}': "player_id",
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    payloads = [*ACCEPTED, *EMPTY, *MALFORMED, *BAD_FIELDS]
    messages = make_df(
        spark, [(1, timestamp_at(0), payload) for payload in payloads], MESSAGE_SCHEMA
    )
    return {row["payload"]: row for row in records(parse_messages(messages))}


def get_rejection_details(row: dict) -> tuple:
    return row["reason"], row["field_name"]


@pytest.mark.parametrize("payload", ACCEPTED)
def test_parses_valid_payloads(parsed, payload):
    row = parsed[payload]
    assert get_rejection_details(row) == (None, None)
    assert {c: row[c] for c in EVENT_COLUMNS if row[c] is not None} == ACCEPTED[payload]


@pytest.mark.parametrize("payload", EMPTY)
def test_rejects_empty_payloads(parsed, payload):
    assert get_rejection_details(parsed[payload]) == ("empty", None)


@pytest.mark.parametrize("payload", MALFORMED)
def test_rejects_malformed_payloads(parsed, payload):
    assert get_rejection_details(parsed[payload]) == ("malformed", None)


@pytest.mark.parametrize("payload", BAD_FIELDS)
def test_reports_first_invalid_field(parsed, payload):
    assert get_rejection_details(parsed[payload]) == ("bad_field", BAD_FIELDS[payload])


def test_deduplicates_rejected_messages(spark):
    messages = make_df(
        spark,
        [
            (1, timestamp_at(0), None),
            (1, timestamp_at(0), None),
            (2, timestamp_at(0), "{}"),
        ],
        MESSAGE_SCHEMA,
    )
    assert to_tuples(get_rejected_messages(messages)) == [
        (1, timestamp_at(0), "empty", None, None, 2)
    ]


def test_publish_delays_exclude_redeliveries(spark):
    delays = {1: -2, 2: 120, 3: 220}
    rows = [
        make_message(id_, published=10 + delay, seconds=10)
        for id_, delay in delays.items()
    ]
    messages = make_df(
        spark, [*rows, *rows[2:] * 5, (4, timestamp_at(9), "{}")], MESSAGE_SCHEMA
    )
    assert to_tuples(compute_daily_publish_delays(messages)) == [
        (timestamp_at(0).date(), 9, 4, 3, 1, 120.0, 218.0, 220.0)
    ]
