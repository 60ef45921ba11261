"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark code independently.

Each statement is a `.sql` file in the `sql` directory next to the query's code, and reads views named after the
tables. A `$name` placeholder expands to the contents of `name.sql`, so statements can share common fragments.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}

# Implementation-dependent columns (generated ids, surrogate keys, timestamps) that each load's reference SQL omits.
UNSPECIFIED_COLUMNS = {
    "bronze_load": ("run_id", "bronze_id"),
    "dim_complaint_load": ("complaint_key",),
    "dim_lookup_load": ("member_key",),
    "dim_provider_load": ("provider_key",),
    "dim_symptom_load": ("symptom_key",),
    "fact_key_repair": ("new_key",),
    "gold_full_refresh": ("member_key",),
    "load_retry_step_log": ("error_message", "started_utc", "ended_utc"),
    "provider_scd2_history": ("version_key",),
    "stream_bronze_ingest": ("run_id",),
    "stream_gold_publish": ("encounter_key",),
    "stream_warehouse_load": ("run_id",),
    "warehouse_load": ("run_id",),
}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def plain_sql(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$([a-z_]+)", lambda match: plain_sql(match[1]), sql)
