"""Bronze (raw) load: appends landed files unchanged, with one run per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, struct, when

from sirenhouse.functions.text import name_guid
from sirenhouse.functions.times import utc_now
from sirenhouse.operators.ordering import with_position
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.plans.bookmark import read_bookmarks
from sirenhouse.plans.steps import format_error, noting_failure
from sirenhouse.scratch import materialize
from sirenhouse.sources.landing import LandedFiles, open_files, unread_files
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import RAW, RUN_AUDIT


def load_bronze(
    warehouse: Warehouse,
    lines: DataFrame,
    load_id: str,
    leave_open: bool = False,
    landing: str | None = None,
) -> DataFrame:
    """Append the files in `lines` (see `scan_lines`) to the raw table in file name order, and audit them.

    A file with a field that exceeds its maximum width is skipped and audited as FAILED; the others still load. Run
    ids are derived from `load_id` and the file path, so reusing a `load_id` is an idempotent retry that skips files
    already loaded, while a new `load_id` loads them again.

    If `landing`, the source directory of `lines`, is given, its empty and hidden files are also audited as FAILED.
    With `leave_open`, loaded runs stay RUNNING until gold has published them. Returns the run_id of each run whose
    rows are stored and that had not already ended in SUCCESS.
    """
    skipped_files = unread_files(warehouse.spark, landing) if landing else None
    with open_files(lines) as landed:
        files = (
            landed.files()
            if skipped_files is None
            else landed.files().unionByName(skipped_files)
        )
        runs, last_id = run_concurrently(
            warehouse.spark,
            lambda: materialize(_plan_runs(warehouse, files, load_id)),
            lambda: _last_raw_id(warehouse),
        )
        pending_runs = runs.filter(~col("is_stored"))
        warehouse.commit(
            _stage_audit(warehouse, pending_runs, run_status=lit("RUNNING"))
        )
        version_before_load = warehouse.version
        try:
            changes = run_concurrently(
                warehouse.spark,
                lambda: _stage_raw_rows(warehouse, landed, pending_runs, last_id),
                lambda: _stage_audit(
                    warehouse, pending_runs, **_audit_outcome_columns(leave_open)
                ),
            )
            warehouse.commit(*changes)
        except Exception as error:
            # Do not overwrite the audit once the rows are committed: it prevents a retry from loading duplicates.
            if warehouse.version == version_before_load:
                with noting_failure():
                    failure_columns = {
                        "run_status": lit("FAILED"),
                        "error_message": lit(format_error(error)),
                    }
                    warehouse.commit(
                        _stage_audit(warehouse, pending_runs, **failure_columns)
                    )
            raise
    return runs.filter(col("is_stored") | isnull("fault")).select("run_id")


def delivery_run_id(load_id: str) -> Column:
    return name_guid(concat_ws("/", lit(load_id), "delivery"))


def _plan_runs(warehouse: Warehouse, files: DataFrame, load_id: str) -> DataFrame:
    audited_runs = warehouse.read(RUN_AUDIT).select(
        "run_id", "run_status", "rows_bronze"
    )
    unfinished_runs = (
        files.withColumn("run_id", delivery_run_id(load_id))
        .join(audited_runs, "run_id", "left")
        .filter(~col("run_status").eqNullSafe("SUCCESS"))
    )
    runs_with_sort_key = unfinished_runs.withColumn(
        "order", struct("file_name", "delivery")
    )
    return with_position(runs_with_sort_key, "order", weight="row_count").select(
        "run_id",
        "delivery",
        "file_name",
        "row_count",
        "fault",
        isnotnull("rows_bronze").alias("is_stored"),
        (col("position") - col("row_count")).alias("rows_before"),
        utc_now().alias("started_utc"),
    )


def _last_raw_id(warehouse: Warehouse) -> int:
    """Return the highest id across the raw table and all bookmarks.

    After archiving, a bookmark can exceed every raw id. New ids must start above it or their rows would be skipped.
    """
    return max(warehouse.last_id(RAW), *read_bookmarks(warehouse).values())


def _stage_raw_rows(
    warehouse: Warehouse, landed: LandedFiles, runs: DataFrame, last_id: int
) -> StagedChange:
    rows = landed.rows(
        of=runs.filter(isnull("fault")).select("delivery", "run_id", "rows_before")
    )
    lineage = {
        "bronze_id": col("rows_before") + col("source_row_num") + last_id,
        "load_utc": utc_now(),
    }
    return warehouse.stage_append(RAW, rows.withColumns(lineage))


def _audit_outcome_columns(leave_open: bool) -> dict[str, Column]:
    is_valid = isnull("fault")
    return {
        "run_status": when(is_valid, "RUNNING" if leave_open else "SUCCESS").otherwise(
            "FAILED"
        ),
        "rows_bronze": when(is_valid, col("row_count")),
        "error_message": col("fault"),
    }


def _stage_audit(
    warehouse: Warehouse, runs: DataFrame, **overrides: Column
) -> StagedChange:
    defaults = dict.fromkeys(
        ("rows_bronze", "rows_rejected", "error_message"), lit(None)
    )
    ended_utc = when(col("run_status") != "RUNNING", utc_now())
    audit_rows = runs.withColumns(defaults | overrides).withColumn(
        "ended_utc", ended_utc
    )
    return warehouse.stage_upsert(RUN_AUDIT, audit_rows, ["run_id"])
