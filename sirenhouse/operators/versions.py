"""Type 2 history of a slowly changing dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    equal_null,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

# Sentinel effective dates for versions with no known start or end.
OPEN_START = date(1900, 1, 1)
OPEN_END = date(9999, 12, 31)


def rebuild_scd2_versions(
    existing: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Rebuild SCD2 versions from `observations`, which must hold each key's full history, including late arrivals.

    `observations` must have at most one row per key and `as_of` date, so each window partition has at most one row
    per day. A new version starts whenever `tracked_columns` change; a key's first version starts at `OPEN_START`.
    A version with the same start date and values as an `existing` one keeps its `version_key`; the rest get null.
    """
    tracked_values = struct(*tracked_columns).alias("values")
    window = Window.partitionBy(*keys).orderBy("as_of")
    change_points = (
        observations.select(*keys, "as_of", tracked_values)
        .withColumn("earlier", lag("values").over(window))
        .filter(~equal_null("values", "earlier"))
    )
    next_start = lead("as_of").over(window)
    versions = change_points.select(
        *keys,
        when(isnull("earlier"), lit(OPEN_START))
        .otherwise(col("as_of"))
        .alias("effective_start"),
        coalesce(date_sub(next_start, 1), lit(OPEN_END)).alias("effective_end"),
        "values",
        next_start.isNull().alias("is_current"),
    )
    existing_keys = existing.select(
        *keys, "effective_start", tracked_values, "version_key"
    )
    keyed = versions.join(existing_keys, [*keys, "effective_start", "values"], "left")
    return keyed.select(
        *keys,
        "effective_start",
        "effective_end",
        "values.*",
        "is_current",
        "version_key",
    )
