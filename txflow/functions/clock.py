"""Wall-clock (``timestamp_ntz``) arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def minutes_interval(minutes: int) -> Column:
    """Return an interval of the given minutes that can be added to a ``timestamp_ntz``."""
    return make_dt_interval(mins=lit(minutes))


def midnight(day: date) -> Column:
    """Return the start of `day` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_date_range(
    time: Column, first_date: date | None, last_date: date | None
) -> Column:
    """Check whether a date or ``timestamp_ntz`` is in an inclusive date range; None is unbounded.

    The column is compared directly with literals to allow predicate pushdown.
    """
    condition = time.isNotNull()
    if first_date:
        condition &= time >= midnight(first_date)
    if last_date:
        condition &= time < midnight(last_date + timedelta(days=1))
    return condition


def time_bucket_start(time: Column, bucket_minutes: int) -> Column:
    """Return the start of the bucket containing `time`. Buckets restart at midnight each day."""
    minute_of_day = hour(time) * 60 + minute(time)
    return _day_start(time) + make_dt_interval(
        mins=minute_of_day - minute_of_day % bucket_minutes
    )


def hour_start(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return _day_start(time) + make_dt_interval(hours=hour(time))


def month_start(time: Column) -> Column:
    """Return the first day of the month for a date or ``timestamp_ntz``."""
    return trunc(time.cast("date"), "month")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in fractional minutes."""
    return _seconds_between(start, end).cast("double") / 60


def ntz_to_utc_instant(time: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant. Watermarks only work on instants."""
    return timestamp_seconds(_seconds_between(expr(_EPOCH), time))


def utc_instant_to_ntz(instant: Column) -> Column:
    """Convert `instant` to a ``timestamp_ntz`` in UTC; the inverse of `ntz_to_utc_instant`."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def _day_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz")


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
