"""Wall-clock arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert such timestamps through the
session time zone, which shifts them around DST transitions. These expressions avoid that.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DURATION_EXPR = "(dropoff_datetime - pickup_datetime)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, converting a timezone-aware datetime to UTC first."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})")


def from_epoch_nanos(nanos: str) -> Column:
    """Convert epoch nanoseconds to a TIMESTAMP_NTZ, floored to the microsecond."""
    micros = f"{nanos} div 1000 - int({nanos} % 1000 < 0)"
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated to an integer."""
    return F.expr(f"bigint({end} - {start})")


def time_bucket_index(timestamp: str, bucket_seconds: int) -> Column:
    """Return a timestamp's fixed-width bucket index from the epoch; non-decreasing over time."""
    return F.call_function(
        "div", seconds_between(_EPOCH, timestamp), F.lit(bucket_seconds)
    )


def minute_of_day(timestamp: str) -> Column:
    """Return the minutes since midnight, from 0 to 1439."""
    return F.expr(f"hour({timestamp}) * 60 + minute({timestamp})")


def pickup_date() -> Column:
    """Return the calendar date on which a trip started."""
    return F.expr("date(pickup_datetime) AS pickup_date")


def duration_seconds() -> Column:
    """Return a trip's duration in seconds, truncated to an integer."""
    return F.expr(f"bigint({_DURATION_EXPR})")


def duration_micros() -> Column:
    """Return a trip's exact duration in microseconds."""
    return F.expr(f"bigint(cast({_DURATION_EXPR} AS decimal(18,6)) * 1000000)")


def duration_minutes() -> Column:
    """Return a trip's duration in fractional minutes."""
    return duration_micros() / 60_000_000
