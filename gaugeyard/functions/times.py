"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeyard.functions.columns import ColumnLike
from gaugeyard.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NULL_TS_HOUR = 0


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp. Senders use 0 for "unset", which maps to null."""
    return when(nanos > 0, timestamp_micros(call_function("div", nanos, lit(1000))))


def period_index(ts: ColumnLike, interval: timedelta) -> Column:
    """Return the number of whole periods of length ``interval`` between the epoch and ``ts``."""
    return floor_div(unix_micros(ts), to_micros(interval))


def period_start(ts: ColumnLike, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its period of length ``interval``."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def hour_start(ts: ColumnLike) -> Column:
    """Truncate ``ts`` to the hour, aliased as ``hour_start``."""
    return period_start(ts, HOUR).alias("hour_start")


def hour_of_day(ts: ColumnLike) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(ts, HOUR), lit(24)).cast("int")


def utc_date(ts: ColumnLike) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def partition_day(ts: ColumnLike) -> Column:
    """Return the day partition value for ``ts``; null timestamps map to 1970-01-01."""
    return coalesce(utc_date(ts), lit(EPOCH.date()))


def partition_hour(ts: ColumnLike) -> Column:
    """Return the hour partition value (hours since the epoch); null timestamps map to 0."""
    return coalesce(period_index(ts, HOUR), lit(NULL_TS_HOUR))
