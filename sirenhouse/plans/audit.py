"""The run audit table (one row per file load) and per-run summaries of the step log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from sirenhouse.functions.times import utc_now
from sirenhouse.operators.frames import count_by
from sirenhouse.plans.bookmark import read_increment
from sirenhouse.plans.steps import GOLD_STEP, SILVER_STEP, format_error
from sirenhouse.sources.indexes import read_runs
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import REJECT, RUN_AUDIT, STEP_LOG, Table


def read_with_normalized_run_ids(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read `table` with lowercase run ids. Older audit and log rows store them in uppercase."""
    return warehouse.read(table).withColumn("run_id", lower("run_id"))


def summarize_steps_by_run(warehouse: Warehouse) -> DataFrame:
    """Return each run's latest `silver` and `gold` attempt (status and message), and totals over all attempts."""

    def latest_attempt(step_name: str) -> Column:
        attempt = struct("started_utc", "step_log_id", "step_status", "error_message")
        return F.max(when(col("step_name") == step_name, attempt))

    status = col("step_status")
    attempts = read_with_normalized_run_ids(warehouse, STEP_LOG)
    return attempts.groupBy("run_id").agg(
        latest_attempt(SILVER_STEP).alias("silver"),
        latest_attempt(GOLD_STEP).alias("gold"),
        bool_or((col("step_name") == SILVER_STEP) & (status == "SUCCESS")).alias(
            "silver_has_run"
        ),
        F.max("ended_utc").alias("steps_ended_utc"),
        count("*").alias("attempts"),
        count_if(status == "FAILED").alias("failed_attempts"),
    )


def read_audited_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the raw row count (`rows_bronze`) recorded in the audit for each run."""
    return (
        read_with_normalized_run_ids(warehouse, RUN_AUDIT)
        .groupBy("run_id")
        .agg(F.max("rows_bronze").alias("rows_bronze"))
    )


def read_open_runs(warehouse: Warehouse) -> DataFrame:
    """Return the audit rows of runs that have loaded their raw rows but have not completed silver and gold."""
    has_failed_step = (col("run_status") == "FAILED") & isnotnull("rows_rejected")
    is_unfinished = (col("run_status") == "RUNNING") | has_failed_step
    return warehouse.read(RUN_AUDIT).filter(isnotnull("rows_bronze") & is_unfinished)


def read_silver_complete_runs(warehouse: Warehouse) -> DataFrame:
    """Return the runs from `read_open_runs` whose raw rows have all been processed by silver."""
    pending_runs = (
        read_increment(warehouse)
        .select(lower("run_id").alias("waiting_run"))
        .distinct()
    )
    return read_open_runs(warehouse).join(
        pending_runs, lower("run_id") == col("waiting_run"), "left_anti"
    )


def stage_run_completion(
    warehouse: Warehouse, runs: DataFrame, error: Exception | None = None
) -> StagedChange:
    """Stage an audit upsert that sets the final status, end time, reject count and any error for `runs`."""
    reject_counts = (
        read_runs(warehouse, REJECT, runs).groupBy(lower("run_id").alias("run")).count()
    )
    completed = runs.join(
        reject_counts, lower("run_id") == col("run"), "left"
    ).withColumns(
        {
            "run_status": lit("FAILED" if error else "SUCCESS"),
            "ended_utc": utc_now(),
            "rows_rejected": zeroifnull("count"),
            "error_message": lit(format_error(error) if error else None),
        }
    )
    return warehouse.stage_upsert(RUN_AUDIT, completed, ["run_id"], replacing=runs)


def complete_audit(warehouse: Warehouse) -> None:
    """Backfill reject counts, step failures and actual end times on audit rows closed right after the raw load."""
    reject_counts = count_by(
        "run_id", rejects=read_with_normalized_run_ids(warehouse, REJECT)
    )
    outcomes = (
        summarize_steps_by_run(warehouse)
        .join(reject_counts, "run_id", "left")
        .withColumnRenamed("run_id", "run")
    )
    failure = coalesce(
        *(
            when(col(step)["step_status"] == "FAILED", col(step))
            for step in ("silver", "gold")
        )
    )
    completed = (
        warehouse.read(RUN_AUDIT)
        .join(outcomes, lower("run_id") == col("run"), "left")
        .withColumns(
            {
                "ended_utc": greatest("ended_utc", "steps_ended_utc"),
                "run_status": coalesce(failure["step_status"], "run_status"),
                "rows_rejected": coalesce(
                    when(col("silver_has_run"), zeroifnull("rejects")), "rows_rejected"
                ),
                "error_message": when(failure.isNull(), col("error_message")).otherwise(
                    failure["error_message"]
                ),
            }
        )
    )
    warehouse.commit(warehouse.stage_replace(RUN_AUDIT, completed))
