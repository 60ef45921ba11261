"""Explicit schemas for the warehouse tables. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sirenhouse import feed

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table's name and column types."""

    name: str
    columns: Mapping[str, DataType] = field(compare=False)
    # Column of monotonically increasing ids.
    id_column: str | None = None
    # Sort column within each file, so that Parquet page statistics allow data skipping on it.
    sorted_by: str | None = None
    # Timestamp column used to partition the table by month.
    monthly_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(column, data_type)
                for column, data_type in self.columns.items()
            ]
        )


# Maps each timestamp column to its yyyymmdd date key in the fact table.
DATE_KEYS = {
    "incident_dttm": "incident_date_key",
    "unit_notified_by_dispatch_dttm": "unit_notified_date_key",
    "unit_arrived_on_scene_dttm": "arrived_scene_date_key",
    "unit_arrived_to_patient_dttm": "arrived_patient_date_key",
    "unit_left_scene_dttm": "left_scene_date_key",
    "patient_arrived_destination_dttm": "arrived_destination_date_key",
}
MEMBER_KEYS = (
    "county_key",
    "complaint_key",
    "symptom_key",
    "provider_key",
    "disposition_ed_key",
    "disposition_hospital_key",
    "destination_type_key",
)
AGENCY_KEY = ("incident_county", "provider_type_structure", "provider_type_service")

# Maps each error type to the column that counts it per load hour.
ERROR_COUNTS = {
    "INVALID_INCIDENT_DT": "bad_incident_dt",
    "MISSING_COUNTY": "missing_county",
    "INVALID_INJURY_FLG": "bad_injury_flg",
    "INVALID_NALOXONE_FLG": "bad_naloxone_flg",
    "INVALID_MED_GIVEN_FLG": "bad_medication_flg",
}

_LINEAGE_COLUMNS = {
    "run_id": TEXT,
    "file_name": TEXT,
    "load_utc": TIME,
    "source_row_num": BIGINT,
}
_DAILY_TOTAL_COLUMNS = {
    "incident_date": DATE,
    "incident_county": TEXT,
    "total_incidents": BIGINT,
    "injury_yes": BIGINT,
    "naloxone_yes": BIGINT,
}

# Bronze

FEED_LINES = Table(
    "feed_lines", {"file_name": TEXT, "line_no": BIGINT, "line_text": TEXT}
)
RAW = Table(
    "ems_raw",
    {"bronze_id": BIGINT, **_LINEAGE_COLUMNS, **dict.fromkeys(feed.RAW_FIELDS, TEXT)},
    id_column="bronze_id",
)
RAW_ARCHIVE = Table(
    "ems_raw_archive", RAW.columns, id_column="bronze_id", monthly_by="load_utc"
)

# Silver. An export may omit incident_date and bronze_id, which are then read as null.

CLEAN = Table(
    "ems_clean",
    {
        "silver_id": BIGINT,
        **_LINEAGE_COLUMNS,
        "incident_dttm": TIME,
        **dict.fromkeys(feed.ATTRIBUTE_FIELDS, TEXT),
        **dict.fromkeys(feed.MINUTE_FIELDS, INT),
        **dict.fromkeys(feed.TIMESTAMP_COLUMNS[1:], TIME),
        **dict.fromkeys(feed.FLAG_FIELDS, TEXT),
        "record_hash": TEXT,
        "incident_date": DATE,
        "bronze_id": BIGINT,
    },
    id_column="silver_id",
    sorted_by="incident_dttm",
)
REJECT = Table(
    "ems_reject",
    {
        "reject_id": BIGINT,
        **_LINEAGE_COLUMNS,
        "error_type": TEXT,
        "error_message": TEXT,
        **dict.fromkeys(feed.REJECT_SNAPSHOT_FIELDS, TEXT),
        "bronze_id": BIGINT,
    },
    id_column="reject_id",
)

# Gold

FACT = Table(
    "fact_encounter",
    {
        "encounter_key": BIGINT,
        **dict.fromkeys(DATE_KEYS.values(), INT),
        **dict.fromkeys(MEMBER_KEYS, BIGINT),
        **dict.fromkeys(feed.MINUTE_FIELDS, INT),
        **dict.fromkeys(feed.FLAG_FIELDS, TEXT),
        "run_id": TEXT,
        "file_name": TEXT,
        "source_row_number": BIGINT,
        "record_hash": TEXT,
        # The incident month (yyyymm) that the hash implies; null if an export supplied the hash.
        "record_month": INT,
    },
    id_column="encounter_key",
    sorted_by="incident_date_key",
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": INT,
        "full_date": DATE,
        "cal_year": INT,
        "cal_quarter": INT,
        "cal_month": INT,
        "cal_day": INT,
        "day_of_week": INT,
        "day_name": TEXT,
        "month_name": TEXT,
        "is_weekend": BOOLEAN,
    },
)
DIM_LOOKUP = Table(
    "dim_lookup",
    {"member_key": BIGINT, "dim_name": TEXT, "member_name": TEXT, "unknown_flag": INT},
)
DIM_COMPLAINT = Table(
    "dim_complaint",
    {
        "complaint_key": BIGINT,
        "chief_complaint_dispatch": TEXT,
        "chief_complaint_anatomic_loc": TEXT,
        "unknown_flag": INT,
    },
)
DIM_SYMPTOM = Table(
    "dim_symptom",
    {
        "symptom_key": BIGINT,
        "primary_symptom": TEXT,
        "provider_impression_primary": TEXT,
        "unknown_flag": INT,
    },
)
DIM_PROVIDER = Table(
    "dim_provider",
    {
        "provider_key": BIGINT,
        "provider_type_structure": TEXT,
        "provider_type_service": TEXT,
        "provider_type_service_level": TEXT,
        "effective_start": DATE,
        "effective_end": DATE,
        "is_current": BOOLEAN,
        "unknown_flag": INT,
    },
)
AGENCY_HISTORY = Table(
    "agency_history",
    {
        **dict.fromkeys(AGENCY_KEY, TEXT),
        "effective_start": DATE,
        "effective_end": DATE,
        "provider_type_service_level": TEXT,
        "is_current": BOOLEAN,
        "version_key": BIGINT,
    },
    id_column="version_key",
)
AGENCY_MONTHS = Table(
    "agency_months",
    {
        **dict.fromkeys(AGENCY_KEY, TEXT),
        "month": DATE,
        "provider_type_service_level": TEXT,
    },
)
SYMPTOM_MAPPING = Table(
    "symptom_mapping",
    {
        "primary_symptom": TEXT,
        "encounters": BIGINT,
        "standard_symptom": TEXT,
        "method": TEXT,
    },
)
DAILY_SUMMARY = Table(
    "ems_daily_summary", {"run_id": TEXT, **_DAILY_TOTAL_COLUMNS, "load_utc": TIME}
)

# Live metrics, maintained by streaming queries

LIVE_TOTALS = Table(
    "live_daily_totals", {**_DAILY_TOTAL_COLUMNS, "last_load_utc": TIME}
)
HOURLY_REJECTS = Table(
    "hourly_rejects",
    {
        "load_hour": TIME,
        "rows_in": BIGINT,
        **dict.fromkeys(ERROR_COUNTS.values(), BIGINT),
        "reject_rate": DOUBLE,
        "alert": BOOLEAN,
    },
)

# Audit and control tables

RUN_AUDIT = Table(
    "run_audit",
    {
        "run_id": TEXT,
        "started_utc": TIME,
        "ended_utc": TIME,
        "run_status": TEXT,
        "file_name": TEXT,
        "rows_bronze": BIGINT,
        "rows_rejected": BIGINT,
        "error_message": TEXT,
    },
)
STEP_LOG = Table(
    "run_step_log",
    {
        "step_log_id": BIGINT,
        "run_id": TEXT,
        "step_name": TEXT,
        "started_utc": TIME,
        "ended_utc": TIME,
        "step_status": TEXT,
        "rows_in": BIGINT,
        "rows_out": BIGINT,
        "rows_reject": BIGINT,
        "error_message": TEXT,
    },
    id_column="step_log_id",
)
LOAD_BOOKMARKS = Table(
    "load_marks", {"job_name": TEXT, "last_bronze_id": BIGINT, "updated_utc": TIME}
)
RUN_REQUESTS = Table(
    "run_requests",
    {
        "request_id": BIGINT,
        "run_id": TEXT,
        "action": TEXT,
        "requested_utc": TIME,
        "reason": TEXT,
    },
)
WITHDRAWN_RUNS = Table("withdrawn_runs", {"run_id": TEXT, "withdrawn_utc": TIME})

SILVER_TABLES = (CLEAN, REJECT, LOAD_BOOKMARKS, WITHDRAWN_RUNS)
DIMENSION_TABLES = (DIM_LOOKUP, DIM_COMPLAINT, DIM_SYMPTOM, DIM_PROVIDER)
STAR_TABLES = (FACT, *DIMENSION_TABLES, DIM_DATE, DAILY_SUMMARY)
LAYER_TABLES = (RAW, *SILVER_TABLES, *STAR_TABLES)
ALL_TABLES = (
    *(FEED_LINES, *LAYER_TABLES, RAW_ARCHIVE),
    *(AGENCY_HISTORY, AGENCY_MONTHS, SYMPTOM_MAPPING, LIVE_TOTALS, HOURLY_REJECTS),
    *(RUN_AUDIT, STEP_LOG, RUN_REQUESTS),
)
