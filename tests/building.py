"""Builders for small test rows, files and exports. All encounters, places and values are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sirenhouse import feed
from sirenhouse.tables import (
    CLEAN,
    DIM_LOOKUP,
    DIM_SYMPTOM,
    FACT,
    FEED_LINES,
    LOAD_BOOKMARKS,
    MEMBER_KEYS,
    DIMENSION_TABLES,
    RAW,
    RAW_ARCHIVE,
    REJECT,
    RUN_AUDIT,
    RUN_REQUESTS,
    STEP_LOG,
    Table,
)

EXPORTED_TABLES = (
    *(FEED_LINES, RAW, RAW_ARCHIVE, CLEAN, REJECT, FACT, *DIMENSION_TABLES),
    *(LOAD_BOOKMARKS, RUN_AUDIT, STEP_LOG, RUN_REQUESTS),
)
NON_EXPORTED_COLUMNS = {
    CLEAN: ["incident_date", "bronze_id"],
    REJECT: ["bronze_id"],
    FACT: ["record_month"],
}
HEADER = ",".join(feed.RAW_FIELDS).upper()
LOAD_TIME = datetime(2025, 3, 2, 6)

VALID_FIELDS = {
    "incident_dt": "2025-03-01 10:00:00",
    "incident_county": "Alder",
    "chief_complaint_dispatch": "Fall",
    "primary_symptom": "Hip pain",
    "disposition_ed": "Admitted",
    "injury_flg": "Y",
    "naloxone_given_flg": "N",
    "provider_type_structure": "County",
    "provider_type_service": "Ground",
    "provider_type_service_level": "Basic",
    "provider_to_scene_mins": "7",
    "unit_notified_by_dispatch_dt": "2025-03-01 10:01:00",
}


def make_csv_line(**fields: str) -> str:
    """Build a CSV line for a valid encounter, with `fields` overriding the defaults."""
    return ",".join((VALID_FIELDS | fields).get(name, "") for name in feed.RAW_FIELDS)


def write_landing_file(
    landing_dir: Path, file_name: str, *lines: str, header: str = HEADER
) -> str:
    """Write a file to `landing_dir` and return the directory's path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / file_name).write_bytes(
        "".join(f"{line}\r\n" for line in (header, *lines)).encode()
    )
    return str(landing_dir)


def raw_row(bronze_id: int, **values) -> dict:
    """Build a valid raw row, with `values` overriding the defaults."""
    lineage = {
        "run_id": "run-a",
        "file_name": "a.csv",
        "load_utc": LOAD_TIME,
        "source_row_num": bronze_id,
    }
    return {"bronze_id": bronze_id} | lineage | VALID_FIELDS | values


def clean_row(silver_id: int, **values) -> dict:
    lineage = {
        "run_id": "run-a",
        "file_name": "a.csv",
        "load_utc": LOAD_TIME,
        "source_row_num": silver_id,
    }
    defaults = {"incident_dttm": datetime(2025, 3, 1, 10), "incident_county": "Alder"}
    return (
        {"silver_id": silver_id, "record_hash": f"{silver_id:064X}"}
        | lineage
        | defaults
        | values
    )


def fact_row(encounter_key: int, **values) -> dict:
    lineage = {
        "run_id": "run-a",
        "file_name": "a.csv",
        "source_row_number": encounter_key,
    }
    foreign_keys = {"incident_date_key": 20250301} | dict.fromkeys(MEMBER_KEYS, 1)
    return (
        {"encounter_key": encounter_key, "record_hash": f"{encounter_key:064X}"}
        | lineage
        | foreign_keys
        | values
    )


def record_hash(fields: dict) -> str:
    """Compute the record hash of raw `fields` without Spark."""
    content = "|".join(
        (fields.get(name) or "").strip(" ").upper() for name in feed.FINGERPRINT_FIELDS
    )
    return hashlib.sha256(content.encode("utf-16-le")).hexdigest().upper()


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given `columns` (all by default) as tuples, sorted ascending with nulls first."""
    records = map(tuple, rows.select(*columns or rows.columns).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def write_export(output_dir: Path, **rows: Iterable[dict]) -> str:
    """Write an export from `rows`, keyed by table name, and return its path. The other tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in EXPORTED_TABLES:
        arrow_table = make_arrow_table(table, rows.get(table.name, ()))
        pq.write_table(
            arrow_table.drop_columns(NON_EXPORTED_COLUMNS.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def read_rows(export_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(Path(export_dir, f"{table.name}.parquet")).to_pylist()


# Deliberately invalid and extreme values. Each entry produces a separate row.
EDGE_CASE_VALUES = {
    RAW: [
        {"incident_dt": "0001-01-01", "unit_left_scene_dt": "12/31/9999 11:59:59 pm"},
        {"incident_dt": "1582-10-10 00:00:00", "provider_to_scene_mins": "-2147483648"},
        {"incident_dt": "3/9/2025 2:30", "load_utc": datetime(2025, 3, 9, 2, 30)},
        {
            "incident_dt": "2025-02-30",
            "unit_notified_by_dispatch_dt": "2/28/2025 12:00 AM",
            "injury_flg": "\tY",
        },
        {
            "incident_county": "UNKNOWN",
            "primary_symptom": "UNKNOWN",
            "provider_impression_primary": "UNKNOWN",
        },
        {"incident_county": "\N{AMBULANCE} it's", "primary_symptom": "ache " * 2000},
        dict.fromkeys(feed.RAW_FIELDS),
    ],
    CLEAN: [
        {
            "incident_dttm": datetime.min,
            "unit_left_scene_dttm": datetime(9999, 12, 31, 23, 59, 59),
        },
        {"incident_dttm": datetime(1582, 10, 10), "provider_to_scene_mins": 2**31 - 1},
        {
            "incident_dttm": datetime(2024, 3, 10, 1, 59),
            "unit_notified_by_dispatch_dttm": datetime(2024, 3, 10, 2, 30),
        },
        {"unit_arrived_on_scene_dttm": datetime(1969, 12, 31, 23, 59, 59, 600_000)},
        dict.fromkeys(feed.ATTRIBUTE_FIELDS, "UNKNOWN"),
        dict.fromkeys(feed.ATTRIBUTE_FIELDS, "unknown "),
        dict.fromkeys(feed.ATTRIBUTE_FIELDS, ""),
        dict.fromkeys(feed.TYPED_COLUMNS),
        {"injury_flg": "y", "record_hash": "not a hash", "file_name": " "},
    ],
    FACT: [
        {"incident_date_key": 1_01_01, "left_scene_date_key": 9999_12_31},
        {
            "incident_date_key": -(2**31),
            "left_scene_date_key": 2**31 - 1,
            "arrived_scene_date_key": 1231,
        },
        {"provider_to_scene_mins": 2**31 - 1, "provider_to_destination_mins": -(2**31)},
        dict.fromkeys(MEMBER_KEYS, -(2**63)),
    ],
}
# Non-nullable columns, in addition to the ids and member keys.
_NON_NULL_COLUMNS = {
    *(
        "run_id",
        "file_name",
        "load_utc",
        "source_row_num",
        "source_row_number",
        "record_hash",
    ),
    *("error_type", "error_message", "started_utc", "step_name", "step_status"),
}


def make_dirty_export(sample_dir: Path, output_dir: Path) -> str:
    """Copy the export in `sample_dir`, injecting nulls, duplicates, skew, extreme values and other data quality issues."""
    rng = random.Random(7)
    tables = {table: read_rows(sample_dir, table) for table in EXPORTED_TABLES}

    for table in (RAW, CLEAN, REJECT, FACT, STEP_LOG):
        rows = tables[table]
        nullable_columns = sorted(
            rows[0].keys() - _NON_NULL_COLUMNS - {table.id_column, *MEMBER_KEYS}
        )
        hash_reset = {"record_hash": None} if "record_hash" in rows[0] else {}
        extra_rows = [
            rng.choice(rows) | hash_reset | values
            for values in EDGE_CASE_VALUES.get(table, ())
        ]
        extra_rows += [
            row | dict.fromkeys(rng.sample(nullable_columns, 2))
            for row in rng.sample(rows, len(rows) // 5)
        ]
        extra_rows += [rows[-1]] * (len(rows) * 2 // 3)
        max_id = max(row[table.id_column] for row in rows)
        for row_number, row in enumerate(extra_rows, start=1):
            hash_override = (
                {"record_hash": row["record_hash"] or f"{row_number:064X}"}
                if hash_reset
                else {}
            )
            rows.append(
                row | hash_override | {table.id_column: max_id + row_number * 100_000}
            )
        rng.shuffle(rows)

    audit_by_run_id = {row["run_id"]: row for row in tables[RUN_AUDIT]}
    case_variants = [
        row | {"run_id": run_id.swapcase(), "rows_bronze": 0}
        for run_id, row in list(audit_by_run_id.items())[::3]
    ]
    tables[RUN_AUDIT] += [
        row for row in case_variants if row["run_id"] not in audit_by_run_id
    ]
    tables[DIM_SYMPTOM] = [
        row for row in tables[DIM_SYMPTOM] if not row["unknown_flag"]
    ]
    tables[DIM_LOOKUP].append(
        {
            "member_key": 1,
            "dim_name": "retired",
            "member_name": "Old",
            "unknown_flag": 0,
        }
    )
    edge_case_files = {
        "_ü +%20/=.csv": ["", "\N{BYTE ORDER MARK}" + make_csv_line(), "", ",,"],
        "wide header.csv": ["x" * 99, make_csv_line()],
    }
    edge_case_files["выгрузка станции скорой помощи за январь.csv" * 3] = [
        HEADER,
        make_csv_line(incident_county="Birch"),
    ]
    for file_name, lines in edge_case_files.items():
        tables[FEED_LINES] += [
            {"file_name": file_name, "line_no": (index - 1) * 10**9, "line_text": line}
            for index, line in enumerate(lines)
        ]
    return write_export(
        output_dir, **{table.name: rows for table, rows in tables.items()}
    )
