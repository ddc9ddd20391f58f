"""Timestamp, time zone and date helpers.

Absolute times use ``timestamp``; local wall-clock times use ``timestamp_ntz``. No conversion here depends
on the session time zone, so results are the same regardless of the cluster's setting.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    sequence,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

BUSINESS_ZONE = "Asia/Kolkata"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a ``timestamp``, applying its UTC offset."""
    return _to_column(text).cast("timestamp")


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse a string as a ``timestamp_ntz``, ignoring any time zone suffix."""
    return _to_column(text).cast("timestamp_ntz")


def is_near_date_range(
    text: Column | str, start: date | None, end: date | None
) -> Column:
    """Check whether an ISO 8601 string is dated within a day of a range, allowing for offsets and clock corrections.

    Compares the raw strings so that the predicate can be pushed down to the file scan.
    """
    predicate = _to_column(text).isNotNull()
    if start is not None and start > date.min:
        predicate &= (
            _to_column(text) >= date.fromordinal(start.toordinal() - 1).isoformat()
        )
    if end is not None and (date.max - end).days > 1:
        predicate &= (
            _to_column(text) < date.fromordinal(end.toordinal() + 2).isoformat()
        )
    return predicate


def to_local_timestamp(ts: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Convert a ``timestamp`` to the local ``timestamp_ntz`` in ``zone``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(from_utc_timestamp(ts, zone)), _epoch()
    )


def to_local_date(ts: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Convert a ``timestamp`` to the local date in ``zone``."""
    local_seconds = unix_seconds(from_utc_timestamp(ts, zone))
    return date_from_unix_date(floor(local_seconds / DAY).cast("int"))


def from_local_timestamp(ts_ntz: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Convert a local ``timestamp_ntz`` in ``zone`` to a ``timestamp``."""
    seconds = (_to_column(ts_ntz) - _epoch()).cast("decimal(18, 6)")
    return to_utc_timestamp(timestamp_seconds(seconds), zone)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds between NTZ timestamps. ``timestamp_diff`` would include the session zone's DST shifts."""
    return (_to_column(end) - _to_column(start)).cast("long")


def ntz_to_epoch_seconds(ts_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00."""
    return seconds_between(_epoch(), ts_ntz)


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; the inverse of :func:`ntz_to_epoch_seconds`."""
    return timestamp_add("SECOND", seconds, _epoch())


def time_bucket(seconds: Column | str, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``seconds``."""
    return floor(_to_column(seconds) / width)


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed between two NTZ timestamps, e.g. one from 10:00:59 to 10:01:00."""
    return time_bucket(ntz_to_epoch_seconds(end), MINUTE) - time_bucket(
        ntz_to_epoch_seconds(start), MINUTE
    )


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(_to_column(date_col).cast("date"), "month")


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return transform(epoch_days, date_from_unix_date)
