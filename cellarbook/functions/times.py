"""Column expressions for ``timestamp_ntz`` values. All are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    quarter,
    sequence,
    substring,
    transform,
    translate,
    trunc,
    when,
)

from cellarbook.functions.text import regexp_extract_or_null

EPOCH = datetime(1970, 1, 1)

# yyyy-MM-dd HH:mm:ss, with a space or T separator and optional fractional seconds. Year 0 is rejected.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
# A hyphen- or slash-separated date, then an optional time with optional seconds and UTC offset.
LENIENT_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)"
    r"(?:[ T](\d\d:\d\d)(:\d\d(?:\.\d{1,6})?)?(?:Z|([+-])(\d\d):?([0-5]\d))?)?\z"
)
MAX_UTC_OFFSET_HOURS = 18


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a timestamp matching ``TIMESTAMP_PATTERN``. Other formats and invalid dates return null."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_spelled_time(text: Column) -> Column:
    """Parse any ``LENIENT_TIMESTAMP_PATTERN`` format to UTC. Missing parts default to 0; invalid input returns null."""

    def extract(group: int, default: str | None = None) -> Column:
        return coalesce(
            regexp_extract_or_null(text, LENIENT_TIMESTAMP_PATTERN, group), lit(default)
        )

    local_time = parse_time(
        concat(
            translate(extract(1), "/", "-"),
            lit(" "),
            extract(2, "00:00"),
            extract(3, ":00"),
        )
    )
    offset_minutes = extract(5, "0").cast("int") * 60 + extract(6, "0").cast("int")
    signed_offset = when(extract(4) == "-", -offset_minutes).otherwise(offset_minutes)
    return when(
        offset_minutes <= MAX_UTC_OFFSET_HOURS * 60,
        local_time - make_dt_interval(mins=signed_offset),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch, including fractional seconds."""
    return seconds_between(timestamp_literal(EPOCH), timestamp)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return floor(epoch_seconds(timestamp) / duration.total_seconds())


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def to_day(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week."""
    return trunc(to_day(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(to_day(timestamp), "month")


def month_label(timestamp: Column) -> Column:
    """Format the calendar month, e.g. ``2024-01``."""
    return substring(to_day(timestamp).cast("string"), 1, 7)


def quarter_label(timestamp: Column) -> Column:
    """Format the calendar quarter, e.g. ``2024Q1``. Labels sort chronologically."""
    year = lpad(F.year(timestamp).cast("string"), 4, "0")
    return concat(year, lit("Q"), quarter(timestamp).cast("string"))


def week_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` through ``end`` in 7-day steps, or null if ``end`` is earlier."""
    return when(start <= end, sequence(start, end, expr("INTERVAL 7 DAYS")))


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from ``start`` through ``end``, or null if ``end`` is earlier."""
    offsets = sequence(lit(0), _month_index(end) - _month_index(start))
    return when(
        start <= end, transform(offsets, lambda offset: add_months(start, offset))
    )


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + month(date)
