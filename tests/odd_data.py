"""Generate a small test dataset with many edge cases. All rows are synthetic."""

import json
import math
import random
import shutil
from datetime import timedelta, timezone
from itertools import product
from pathlib import Path

from gamewatch.schema import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    LOOKUP_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)
from tests.helpers import DAY, timestamp_at, make_event_burst, event, write_parquet

SCHEMAS = {
    "game_events": EVENT_SCHEMA,
    "late_events": EVENT_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "player_lookups": LOOKUP_SCHEMA,
}

# Distinct IDs that expose normalization and sort-order bugs. The last two sort differently by
# code point and by UTF-16 code unit.
PLAYERS = ["ann", "Ann", "ann ", "", "é", "é", "o'neil\\", "%", "～", "\U0001f600"]

REQUEST_PLAYERS = [*PLAYERS, None, "ANN", "a_n", "bot", "bot", "untimed"]
REQUEST_TIMES = [-9 * DAY, 5, 3659.999999, 3660, 9 * DAY]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\n",
    "heartbeat",
    "null",
    "[{}]",
    '{"player_id": "cut',
    '{"quantity": 1} trailing',
    '{"quantity": 2.5, "price_per_item": "1"}',
    '{"item_id": 9223372036854775808}',
    '{"event_timestamp": "2025-02-30T10:00:00Z"}',
    '{"event_timestamp": "2025-03-10T10:00:00"}',
    '{"event_timestamp": "2025-03-04T10:00Z", "quantity": 5, "meta": {"k": 1, "k": 2}}',
    '{"event_timestamp": "2025-03-04T10:00:00,5Z"}',
    '{"event_timestamp": "20250304T100000Z"}',
    '{"event_timestamp": "2025-03-04T10:00:00Z", "price_per_item": 1e999}',
]


def write_tables(data_dir: Path, models_from: str, **rows_by_table: list[tuple]) -> str:
    """Write the given rows as Parquet tables, leave the rest empty, and copy the stored models."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            data_dir / f"{name}.parquet" / "part-0.parquet",
            rows_by_table.get(name, []),
            schema,
        )
    for path in Path(models_from).glob("model_*.parquet"):
        shutil.copyfile(path, data_dir / path.name)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, models_from: str) -> str:
    """Write a dataset with nulls in every event column, duplicates, ties and boundary values."""
    rng = random.Random(7)
    events = random_events(rng, 3000) + _make_edge_case_events()
    events += rng.sample(events[:3000], 200)
    rng.shuffle(events)
    return write_tables(
        data_dir,
        models_from,
        game_events=events,
        late_events=random_events(rng, 300)
        + rng.sample(events, 50)
        + _make_edge_case_late_events(),
        event_messages=_make_messages(rng),
        score_requests=_make_requests(rng),
        player_lookups=[
            (lookup_id, timestamp_at(second), player_id)
            for lookup_id, (second, player_id) in enumerate(
                product(REQUEST_TIMES, REQUEST_PLAYERS)
            )
        ],
    )


def random_events(rng: random.Random, count: int) -> list[tuple]:
    """Generate events within a few minutes of day boundaries, with fields randomly set to null."""

    def make_random_event() -> tuple:
        midnight = rng.choice([-1, 0, 1, 6, 7]) * DAY
        second = rng.choice([0, 59.999999, rng.uniform(0, 60)])
        fields = (
            timestamp_at(midnight + rng.randrange(-4, 4) * 60 + second),
            rng.choice(PLAYERS),
            rng.choice([0, 1, 2, 3, -5]),
            rng.choice([0, 10, 2**40]),
            rng.choice(["buy", "BUY", "sell ", "", "mine", "Mine", "destroy"]),
            rng.choice([0, -3, 1, rng.randrange(500), rng.randrange(50_000)]),
            rng.choice([0.0, 1.0, 7.25, rng.uniform(1, 100), rng.uniform(1, 5e6)]),
        )
        return tuple(None if rng.random() < 0.08 else value for value in fields)

    return [make_random_event() for _ in range(count)]


def _make_edge_case_events() -> list[tuple]:
    return [
        *make_event_burst(2000, 3600, player="edge"),
        *make_event_burst(2001, 3600, player="bot", item=7),
        *make_event_burst(2001, DAY + 3600, player="bot", item=None, place=None),
        *make_event_burst(2001, DAY + 3600, player="～", item=8),
        *make_event_burst(2001, DAY + 3600, player="\U0001f600", item=9),
        *make_event_burst(2100, 7200, player=None),
        *make_event_burst(2050, 7500, gap=0, player="copied", item=11),
        *make_event_burst(3000, 9045, player="straddle", item=12),
        *[event(None, player="untimed", quantity=None, price=None)] * 2002,
        *make_event_burst(180, 3 * DAY - 180, gap=2, player="farmer", item=13),
        *make_event_burst(60, 3 * DAY + 240, gap=2, player="farmer", item=13),
        event(2 * DAY, player="duper", quantity=4_000_000_000),
        event(2 * DAY + 1, player=None, item=2, quantity=3_000_000_000),
        event(4 * DAY, player="idle", quantity=None),
        event(7 * DAY + 300, player=None),
    ]


def _make_edge_case_late_events() -> list[tuple]:
    return [
        event(3659, player="edge"),
        event(None, player="untimed"),
        event(4 * DAY - 60, player="idle"),
        *make_event_burst(2001, 5 * DAY, player="newcomer"),
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    messages = [
        (timestamp_at(i), payload) for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    messages.append((timestamp_at(20 * DAY), "{}"))
    for row in random_events(rng, 400):
        fields = {
            k: v
            for k, v in zip(EVENT_COLUMNS, row)
            if v is not None or rng.random() < 0.5
        }
        event_time = row[0] or timestamp_at(0)
        if row[0]:
            tz = timezone(timedelta(hours=rng.choice([0, 2, -5.5])))
            fields["event_timestamp"] = event_time.astimezone(tz).isoformat()
        delay = rng.choice([-1, 120, 180, 180.000001, rng.uniform(0, 400)])
        payload = json.dumps(
            {**fields, "client": {"quantity": "x"}}, indent=rng.choice([None, 1])
        )
        messages.append((event_time + timedelta(seconds=delay), payload))
    rows = [
        (message_id, *message)
        for message_id, message in enumerate(messages + messages[-5:])
    ]
    return rows + rows[::7]


def _make_requests(rng: random.Random) -> list[tuple]:
    def sample_feature(baseline: float) -> float | None:
        return rng.choice(
            [None, math.nan, -0.0, -baseline, 1e12, *[baseline * rng.uniform(0, 3)] * 9]
        )

    requests = [
        (
            request_id,
            timestamp_at(request_id * 999),
            *map(sample_feature, [27.8, 5e4, 1.0, 1e5]),
        )
        for request_id in range(200)
    ]
    return requests + requests[::9]
