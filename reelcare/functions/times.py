"""Date and TIMESTAMP_NTZ helpers. Unix timestamps are always interpreted as UTC."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Create a TIMESTAMP_NTZ literal. A plain date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def unix_midnight(day: date) -> int:
    """Return the start of ``day`` in Unix seconds."""
    return (day - _EPOCH).days * SECONDS_PER_DAY


def unix_between(
    seconds: Column, start_date: date = date.min, end_date: date = date.max
) -> Column:
    """Check whether Unix seconds fall between ``start_date`` and ``end_date``, inclusive.

    Comparing the raw column with literals allows predicate pushdown to the file scan.
    """
    return seconds.between(
        unix_midnight(start_date), unix_midnight(end_date) + SECONDS_PER_DAY - 1
    )


def time_between(instant: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls between ``start_date`` and ``end_date``, inclusive."""
    return instant.between(
        timestamp_ntz_literal(start_date),
        timestamp_ntz_literal(datetime.combine(end_date, time.max)),
    )


def utc_time(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        unix_between(seconds),
        timestamp_ntz_literal(_EPOCH) + seconds * F.expr("INTERVAL '1' SECOND"),
    )


def utc_date(seconds: Column) -> Column:
    """Convert Unix seconds to a date, or null outside the years 1 to 9999."""
    return F.when(
        unix_between(seconds),
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")),
    )


def micros_since_epoch(instant: Column) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return (
        (instant - timestamp_ntz_literal(_EPOCH)).cast("decimal(19,6)") * 1_000_000
    ).cast("bigint")


def add_minutes(instant: Column, minutes: Column) -> Column:
    """Add ``minutes`` to a timestamp."""
    return instant + F.make_dt_interval(mins=minutes)


def month_of(instant: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(instant.cast("date"), "month")


def months(start_date: date, end_date: date) -> Column:
    """Return an array with the first day of every month from ``start_date`` to ``end_date``, inclusive."""
    return F.sequence(
        F.lit(start_date.replace(day=1)), F.lit(end_date), F.expr("INTERVAL 1 MONTH")
    )


def time_text(instant: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``.

    Avoids ``date_format``, which applies the session time zone and shifts timestamps in a daylight-saving gap.
    """
    return F.substring_index(instant.cast("string"), ".", 1)


def form_time_text(instant: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM``, as used in form fields."""
    return F.translate(F.substring_index(instant.cast("string"), ":", 2), " ", "T")
