"""Helpers for timezone-naive timestamps (TIMESTAMP_NTZ) and yyyymmdd date keys."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    to_date,
    transform,
    trunc,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from sirenhouse.functions.reuse import built_once
from sirenhouse.functions.text import canonical

_YEAR = r"(?!0000)\d{4}"
_MINUTE_SECOND = r":[0-5]\d(?::[0-5]\d)?"
_ROUNDS_PAST_YEAR_9999 = r"9999-12-31.23:59:59\.[5-9]"

# Timestamp formats accepted in the feed. The patterns expect trimmed, uppercased input.
YEAR_FIRST_PATTERN = (
    rf"^(?!{_ROUNDS_PAST_YEAR_9999}){_YEAR}-\d\d-\d\d"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,3})?)?\z"
)
MONTH_FIRST_PATTERN = (
    rf"^\d\d?/\d\d?/{_YEAR}"
    rf"(?: (?:[01]?\d|2[0-3]){_MINUTE_SECOND}| (?:0?[1-9]|1[0-2]){_MINUTE_SECOND} [AP]M)?\z"
)


def read_time(text: Column | str) -> Column:
    """Parse `text` as a timestamp rounded half up to whole seconds, or return null if it is invalid."""
    return _parse_timestamp(canonical(text))


def parse_timestamps(*cols: Column | str) -> Column:
    """Parse each column as `read_time` does and return the timestamps as an array.

    All columns share one parser expression. Repeating it per column pushes the generated method past the JVM's
    JIT compilation size limit, which nearly doubles the type conversion time per row.
    """
    return transform(array(*map(canonical, cols)), _parse_timestamp)


def is_time(text: Column | str) -> Column:
    """Return true if `read_time` can parse `text`. Never returns null."""
    return _parse_base_timestamp(canonical(text)).isNotNull()


def _parse_base_timestamp(value: Column) -> Column:
    """Parse a timestamp in a supported format, ignoring fractional seconds and the AM/PM marker.

    Spark's cast alone is too permissive: it accepts a bare year or a time zone, for example. A regex validates the
    format first, so the cast only has to reject invalid dates. This is also much faster than trying each format
    in turn, where every failed attempt throws an exception.
    """
    reordered = regexp_replace(value, r"^(\d+)/(\d+)/(\d+)([ \d:]*).*", "$3-$1-$2$4")
    year_first = when(value.rlike(YEAR_FIRST_PATTERN), value.substr(1, 19)).when(
        value.rlike(MONTH_FIRST_PATTERN), reordered
    )
    return year_first.try_cast("timestamp_ntz")


def _parse_timestamp(value: Column) -> Column:
    is_hour_12 = value.contains(" 12:")
    adjustment = (
        when(value.endswith("PM") & ~is_hour_12, expr("INTERVAL 12 HOURS"))
        .when(value.endswith("AM") & is_hour_12, expr("INTERVAL -12 HOURS"))
        .when(
            value.contains(".") & (value.substr(21, 1) >= "5"),
            expr("INTERVAL 1 SECOND"),
        )
        .otherwise(expr("INTERVAL 0 SECONDS"))
    )
    return _parse_base_timestamp(value) + adjustment


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so all tasks and retries see the same value."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def to_whole_seconds(time: str) -> Column:
    """Return whole wall-clock seconds since 0001-01-01. Differences ignore daylight saving time."""
    return (col(time) - timestamp_literal(date.min)).cast("long")


def to_microseconds(time: str) -> Column:
    """Return wall-clock microseconds since 0001-01-01."""
    return (
        (col(time) - timestamp_literal(date.min)).cast("decimal(18, 6)") * 1_000_000
    ).cast("long")


def day_start(time: Column | str) -> Column:
    """Truncate a timestamp to midnight. Unlike `date_trunc`, this never converts through the session time zone."""
    return to_date(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    return day_start(time) + make_dt_interval(hours=hour(time))


def month_start(time: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(to_date(time), "month")


def month_key(time: Column | str) -> Column:
    """Return the yyyymm integer key for a date or timestamp."""
    return F.year(time) * 100 + F.month(time)


def date_key(time: Column | str) -> Column:
    """Return the yyyymmdd integer key for a date or timestamp."""
    return F.year(time) * 10000 + F.month(time) * 100 + F.day(time)


@built_once
def key_date(key: str) -> Column:
    """Convert a yyyymmdd key to a date, or null if it is not a valid date in years 1 to 9999."""
    key_col, zero = col(key), lit(0)
    year = (key_col / 10000).cast("int")
    month = (key_col / 100).cast("int") % 100
    day = key_col % 100
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(key_col.between(1_01_01, 9999_12_31), midnight.cast("date"))


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5


def day_name(date_col: Column | str) -> Column:
    return date_format(date_col, "EEEE")
