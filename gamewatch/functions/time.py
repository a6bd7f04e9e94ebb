"""UTC time bucketing and conversion helpers.

These use epoch microseconds rather than calendar fields, so results do not depend on the session
time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAIN_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_floor(timestamp: Column | str, grain: str = "minute") -> Column:
    """Truncate ``timestamp`` to the start of its UTC second, minute, hour or day."""
    if grain not in GRAIN_MICROS:
        raise ValueError(
            f"grain must be one of {', '.join(GRAIN_MICROS)}, not {grain!r}"
        )
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(GRAIN_MICROS[grain])))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = F.expr("INTERVAL '1' SECOND") * F.unix_seconds(timestamp)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / GRAIN_MICROS["second"]


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return F.timestamp_micros(F.lit((as_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


def in_time_range(
    timestamp: str, start: datetime | None, end: datetime | None
) -> Column:
    """Return true if ``timestamp`` is in ``[start, end)``. With no bounds, nulls also match."""
    start_filter = (
        F.col(timestamp) >= timestamp_literal(start) if start else F.lit(True)
    )
    return (
        start_filter & (F.col(timestamp) < timestamp_literal(end))
        if end
        else start_filter
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)
