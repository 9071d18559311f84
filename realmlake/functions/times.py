"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH) // timedelta(microseconds=1)


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / {SECOND}D)"


def plus_micros(timestamp: str, micros: str | int) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + ({micros}))"


def truncate_timestamp(timestamp: str, unit: int) -> str:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {DAY})) div {DAY}))"


def to_local_time(timestamp: str, time_zone: str = "'UTC'") -> str:
    """Convert a timestamp to local time in the given time zone, as a ``TIMESTAMP_NTZ``."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"convert_timezone('UTC', {time_zone}, {utc_ntz})"


def parse_iso(text: str) -> str:
    """Parse an ISO 8601 timestamp, truncated to microseconds. The offset defaults to UTC; invalid input yields null."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_ISO_TIME}(Z|[+-][0-9]{{2}}:[0-9]{{2}})\\z' THEN {text}
        WHEN {text} RLIKE r'{_ISO_TIME}\\z' THEN concat({text}, 'Z') END AS timestamp)"""


def format_iso(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 in UTC with microsecond precision."""
    options = "map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSXXX')"
    return f"""btrim(to_json(array({timestamp}), {options}), '["]')"""
