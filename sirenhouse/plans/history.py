"""SCD Type 2 history of each agency's service level.

The feed reports a service level on every row but has no change events. The monthly level of an agency (county,
structure and service) is therefore inferred as the one it reported most often in that month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, min_by, struct, when

from sirenhouse.functions.times import month_start, timestamp_literal
from sirenhouse.operators.ordering import with_surrogate_keys
from sirenhouse.operators.versions import OPEN_START, rebuild_scd2_versions
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import AGENCY_KEY, AGENCY_HISTORY, AGENCY_MONTHS, CLEAN

SERVICE_LEVEL_COLUMN = "provider_type_service_level"


def monthly_service_levels(clean: DataFrame) -> DataFrame:
    """Return each agency's most frequent service level for every `month` with rows; ties go to the lowest value.

    The level is null if no row in the month reports one, or if the month is before `OPEN_START`.
    """
    level_counts = (
        clean.dropna(subset=[*AGENCY_KEY, "incident_dttm"])
        .withColumn("month", month_start("incident_dttm"))
        .withColumn(
            SERVICE_LEVEL_COLUMN,
            when(col("month") >= OPEN_START, col(SERVICE_LEVEL_COLUMN)),
        )
        .groupBy(*AGENCY_KEY, "month", SERVICE_LEVEL_COLUMN)
        .count()
    )
    sort_key = struct(isnull(SERVICE_LEVEL_COLUMN), -col("count"), SERVICE_LEVEL_COLUMN)
    return level_counts.groupBy(*AGENCY_KEY, "month").agg(
        min_by(SERVICE_LEVEL_COLUMN, sort_key).alias(SERVICE_LEVEL_COLUMN)
    )


def merge_months(
    warehouse: Warehouse, since: date | None = None, before: date | None = None
) -> None:
    """Run `merge_history` on clean incidents from the month of `since` up to, but excluding, the month of `before`."""
    clean = warehouse.read(CLEAN)
    if since:
        clean = clean.filter(
            col("incident_dttm") >= timestamp_literal(since.replace(day=1))
        )
    if before:
        clean = clean.filter(
            col("incident_dttm") < timestamp_literal(before.replace(day=1))
        )
    merge_history(warehouse, clean)


def merge_history(warehouse: Warehouse, clean: DataFrame) -> None:
    """Merge complete months of clean rows into the stored history. Months can be merged in any order.

    Incidents can arrive months late, so a reprocessed month may have a different level. Monthly levels are
    therefore stored and used to rebuild the history of each agency in `clean`. A version whose start date and level
    are unchanged keeps its surrogate key, even when it is closed. The merge is idempotent.
    """
    incoming_levels = materialize(
        monthly_service_levels(clean).filter(isnotnull(SERVICE_LEVEL_COLUMN))
    )
    months_change = warehouse.stage_upsert(
        AGENCY_MONTHS, incoming_levels, [*AGENCY_KEY, "month"]
    )
    timelines = warehouse.read(AGENCY_MONTHS, [months_change]).join(
        incoming_levels, list(AGENCY_KEY), "left_semi"
    )
    existing = warehouse.read(AGENCY_HISTORY)
    versions = materialize(
        rebuild_scd2_versions(
            existing,
            timelines.withColumnRenamed("month", "as_of"),
            AGENCY_KEY,
            [SERVICE_LEVEL_COLUMN],
        )
    )

    new_versions = with_surrogate_keys(
        versions.filter(isnull("version_key")),
        identity=[*AGENCY_KEY, "effective_start"],
        name="version_key",
        above=warehouse.last_id(AGENCY_HISTORY),
    )
    rebuilt = versions.filter(isnotnull("version_key")).unionByName(new_versions)
    warehouse.commit(
        months_change,
        warehouse.stage_upsert(
            AGENCY_HISTORY, rebuilt, AGENCY_KEY, replacing=incoming_levels
        ),
    )
