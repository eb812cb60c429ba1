"""Epoch conversion, date keys and time buckets. All times are in UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_format,
    dayofweek,
    expr,
    hour,
    lit,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
UNKNOWN_DAY = "unknown"

# Feed epochs are read as seconds up to MAX_EPOCH_SECONDS, then as milliseconds up to
# MAX_EPOCH_MILLIS, which is the last millisecond of the year 9999.
MAX_EPOCH_SECONDS = 10_000_000_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not local time."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp literal, or the query's current timestamp if it is None."""
    return current_timestamp() if dt is None else lit(as_utc(dt))


def epoch_to_time(epoch: str) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp; null if negative or out of range."""
    return expr(f"""
        CASE WHEN {epoch} < 0 THEN NULL
             WHEN {epoch} <= {MAX_EPOCH_SECONDS} THEN timestamp_seconds({epoch})
             WHEN {epoch} <= {MAX_EPOCH_MILLIS} THEN timestamp_millis({epoch}) END
    """)


def date_key(time_col: Column | str = "event_time") -> Column:
    """Format a timestamp as yyyyMMdd, or 'unknown' if it is null."""
    return _day_part(time_col, "yyyyMMdd")


def day_partition_columns(time_col: Column | str = "event_time") -> dict[str, Column]:
    """Derive the year, month and day partition columns from a timestamp."""
    patterns = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {name: _day_part(time_col, pattern) for name, pattern in patterns.items()}


def time_features(time_col: str = "event_time") -> dict[str, Column]:
    """Derive the date key, hour (0 to 23) and day of week ('1' for Sunday to '7')."""
    return {
        "date_key": date_key(time_col),
        "hour_of_day": hour(time_col),
        "day_of_week": dayofweek(time_col).cast("string"),
    }


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(
    time_col: str, width: timedelta, shift: timedelta = timedelta()
) -> Column:
    """Return the index of the epoch-aligned ``width`` bucket containing ``time_col + shift``."""
    micros = f"(unix_micros({time_col}) + {to_micros(shift)})"
    return expr(
        f"({micros} - pmod({micros}, {to_micros(width)})) div {to_micros(width)}"
    )


def _day_part(time_col: Column | str, pattern: str) -> Column:
    return coalesce(date_format(time_col, pattern), lit(UNKNOWN_DAY))
