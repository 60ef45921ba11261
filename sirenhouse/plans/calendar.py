"""Date dimension: one row for each distinct date in the encounter timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    date_format,
    day,
    dayofweek,
    month,
    quarter,
    to_date,
    year,
)

from sirenhouse.functions.times import date_key, day_name, is_weekend, key_date
from sirenhouse.operators.dedupe import exclude_existing_keys
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import DATE_KEYS, DIM_DATE, FACT


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build date dimension rows from the dates in all columns of `df`, in a single scan. `day_of_week` 1 is Sunday."""
    dates = (
        df.unpivot([], df.columns, "role", "full_date")
        .select("full_date")
        .dropna()
        .distinct()
    )
    return dates.withColumns(
        {
            "date_key": date_key("full_date"),
            "cal_year": year("full_date"),
            "cal_quarter": quarter("full_date"),
            "cal_month": month("full_date"),
            "cal_day": day("full_date"),
            "day_of_week": dayofweek("full_date"),
            "day_name": day_name("full_date"),
            "month_name": date_format("full_date", "MMMM"),
            "is_weekend": is_weekend("full_date"),
        }
    )


def stage_calendar(
    warehouse: Warehouse, clean: DataFrame, afresh: bool = False
) -> StagedChange:
    """Stage the dates in `clean` that are missing from the date dimension, or overwrite it if `afresh` is set.

    The first incremental load also backfills the dates of any existing facts, so their date keys stay valid.
    """
    dates = clean.select(
        *(
            to_date(timestamp_column).alias(key)
            for timestamp_column, key in DATE_KEYS.items()
        )
    )
    if not afresh and not warehouse.pieces(DIM_DATE):
        dates = dates.union(
            warehouse.read(FACT).select(*map(key_date, DATE_KEYS.values()))
        )
    date_rows = build_date_dimension(dates)
    if afresh:
        return warehouse.stage_replace(DIM_DATE, date_rows)
    return warehouse.stage_append(
        DIM_DATE,
        exclude_existing_keys(date_rows, warehouse.read(DIM_DATE), ["full_date"]),
    )
