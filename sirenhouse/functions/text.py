"""String parsing and normalization. Trimming removes only leading and trailing U+0020 spaces; tabs are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    md5,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

from sirenhouse import feed


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim the string, returning null if the result is empty."""
    return empty_to_null(trim(text))


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return null_to_empty(trim(text)) == ""


def canonical(text: Column | str) -> Column:
    """Trim and uppercase the string."""
    return upper(trim(text))


def read_minutes(text: Column | str) -> Column:
    """Parse an optionally signed 32-bit integer. Return null for anything else, such as 12.5 or 1e2."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("int"))


def parse_flag(text: Column | str, fallback: str | None = None) -> Column:
    """Parse a flag case-insensitively to Y or N. Return null if blank and `fallback` if unrecognized."""
    flag = canonical(text)
    return (
        when(flag.isin(*feed.TRUE_VALUES), "Y")
        .when(flag.isin(*feed.FALSE_VALUES), "N")
        .when(flag != "", fallback)
    )


def is_invalid_flag(text: Column | str) -> Column:
    """Return true if the string is neither blank nor a recognized flag value. Never returns null."""
    return ~null_to_empty(canonical(text)).isin(
        "", *feed.TRUE_VALUES, *feed.FALSE_VALUES
    )


def count_yes(flag_col: str) -> Column:
    """Return an aggregate expression counting rows where the parsed `flag_col` is Y."""
    return count_if(col(flag_col) == "Y")


def name_guid(name: Column | str) -> Column:
    """Generate a lowercase, name-based (version 3) GUID that is deterministic across task retries."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
