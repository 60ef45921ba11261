"""Row-level type conversion, validation and fingerprinting of raw records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    encode,
    sha2,
    to_date,
    trim,
    upper,
    when,
)

from sirenhouse import feed
from sirenhouse.functions.reuse import built_once
from sirenhouse.functions.text import (
    blank_to_null,
    is_invalid_flag,
    is_blank,
    null_to_empty,
    parse_flag,
    read_minutes,
)
from sirenhouse.functions.times import is_time, parse_timestamps


def with_typed_values(raw_df: DataFrame, bad_flag: str | None = None) -> DataFrame:
    """Convert the 22 raw fields to typed columns and add `incident_date`.

    Blank or unparseable values become null, except that unrecognized non-blank flags become `bad_flag`.
    """
    time_cols = {
        column: col("_times")[index]
        for index, column in enumerate(feed.TIMESTAMP_COLUMNS)
    }
    time_cols["incident_date"] = to_date(time_cols["incident_dttm"])
    return (
        raw_df.withColumns(_type_conversions(bad_flag))
        .withColumns(time_cols)
        .drop("_times", *feed.TIME_FIELDS)
    )


@built_once
def _type_conversions(bad_flag: str | None) -> dict[str, Column]:
    return {
        **{field: blank_to_null(field) for field in feed.ATTRIBUTE_FIELDS},
        **{field: read_minutes(field) for field in feed.MINUTE_FIELDS},
        **{field: parse_flag(field, bad_flag) for field in feed.FLAG_FIELDS},
        "_times": parse_timestamps(*feed.TIME_FIELDS),
    }


@built_once
def fails_rule(field: str) -> Column:
    """Return true if `field` is invalid: timestamps must parse, flags be blank or recognized, and text be non-blank."""
    if field in feed.TIME_FIELDS:
        return ~is_time(field)
    return is_invalid_flag(field) if field in feed.FLAG_FIELDS else is_blank(field)


@built_once
def error_type() -> Column:
    """Return the error type of the first failed validation rule, or null for a valid row."""
    return coalesce(
        *(when(fails_rule(field), error) for error, field in feed.RULE_FIELDS.items())
    )


def is_valid() -> Column:
    return error_type().isNull()


@built_once
def content() -> Column:
    """Concatenate the trimmed, uppercased feed fields, treating nulls as empty and excluding lineage columns."""
    return upper(
        concat_ws(
            "|", *(null_to_empty(trim(field)) for field in feed.FINGERPRINT_FIELDS)
        )
    )


def fingerprint(encoding: str = "UTF-16LE") -> Column:
    """Return the SHA-256 hash of the row's `content`. The feed has no encounter ID, so this is the only record key.

    The hash depends on the encoding: all stored hashes use UTF-16LE.
    """
    # The hash is never null. Marking it non-nullable stops joins from recomputing it for a null check.
    return null_to_empty(upper(sha2(encode(content(), encoding), 256)))
