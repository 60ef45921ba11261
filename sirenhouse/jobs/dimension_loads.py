"""Jobs that load individual dimensions from the clean table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sirenhouse.operators.frames import union_all
from sirenhouse.plans.calendar import stage_calendar
from sirenhouse.plans.dimensions import extract_candidate_members, stage_members
from sirenhouse.plans.history import merge_months
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import (
    COMPLAINT,
    COUNTY,
    DESTINATION_TYPE,
    DISPOSITION,
    PROVIDER,
    SYMPTOM,
    Dimension,
)
from sirenhouse.tables import AGENCY_HISTORY, CLEAN, DIM_DATE


def dim_date_load(spark: SparkSession, location: str) -> DataFrame:
    """Add the dates from all six encounter timestamps to the date dimension and return it."""
    warehouse = Warehouse.sandbox(spark, location, (CLEAN, DIM_DATE))
    warehouse.commit(stage_calendar(warehouse, warehouse.read(CLEAN)))
    return warehouse.read(DIM_DATE)


def dim_lookup_load(spark: SparkSession, location: str) -> DataFrame:
    """Insert new counties, dispositions and destination types, and return all members of these dimensions."""
    members_df = _run_dimension_load(
        spark, location, COUNTY, DISPOSITION, DESTINATION_TYPE
    )
    return members_df.select(
        "dim_name", "prior_key", "member_name", "member_key", "unknown_flag"
    )


def dim_complaint_load(spark: SparkSession, location: str) -> DataFrame:
    """Insert new (dispatch complaint, anatomic location) pairs and return the dimension."""
    members_df = _run_dimension_load(spark, location, COMPLAINT)
    return members_df.select(
        "prior_key", *COMPLAINT.value_columns, "complaint_key", "unknown_flag"
    )


def dim_symptom_load(spark: SparkSession, location: str) -> DataFrame:
    """Insert new (symptom, impression) pairs, regardless of cardinality or length, and return the dimension."""
    members_df = _run_dimension_load(spark, location, SYMPTOM)
    return members_df.select(
        "prior_key", *SYMPTOM.value_columns, "symptom_key", "unknown_flag"
    )


def dim_provider_load(spark: SparkSession, location: str) -> DataFrame:
    """Insert provider types with no current row, leave expired rows unchanged, and return the dimension."""
    members_df = _run_dimension_load(spark, location, PROVIDER)
    scd_columns = ("effective_start", "effective_end", "is_current")
    return members_df.select(
        "prior_key",
        *PROVIDER.value_columns,
        "provider_key",
        *scd_columns,
        "unknown_flag",
    )


def provider_scd2_history(
    spark: SparkSession, location: str, second_load_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Build the SCD Type 2 history of agency service levels in two loads and return it.

    The first load writes the months before `second_load_from`; the second merges in the remaining months.
    """
    warehouse = Warehouse.sandbox(spark, location, [CLEAN])
    merge_months(warehouse, before=second_load_from)
    merge_months(warehouse, since=second_load_from)
    return warehouse.read(AGENCY_HISTORY)


def _run_dimension_load(
    spark: SparkSession, location: str, *dimensions: Dimension
) -> DataFrame:
    """Load `dimensions` and return their shared table. `prior_key` is null for newly inserted members."""
    table = dimensions[0].table
    key_column = dimensions[0].key_column
    warehouse = Warehouse.sandbox(spark, location, (CLEAN, table))
    existing_df = warehouse.read(table).withColumn("prior_key", col(key_column))
    staged = stage_members(
        warehouse,
        extract_candidate_members(warehouse.read(CLEAN), dimensions),
        dimensions,
    )
    warehouse.commit(*staged.changes)
    return union_all([existing_df, *map(warehouse.read_change, staged.changes)])
