"""Date and timestamp helpers that are independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def week_start(date_expr: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({date_expr}, 'week')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(cast(floor(unix_seconds({timestamp}) / 86400) AS int))"


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds, matching ``unix_micros``."""
    return (timestamp - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Inverse of :func:`to_micros`."""
    return _EPOCH + micros * _MICROSECOND
