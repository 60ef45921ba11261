"""Scheduler entry points: `run_load` for silver and gold, `load_files` for all three layers."""

from __future__ import annotations

from collections.abc import Callable
from uuid import UUID, uuid4

from pyspark.sql import DataFrame

from sirenhouse.plans.audit import read_open_runs, stage_run_completion
from sirenhouse.plans.bronze import load_bronze
from sirenhouse.plans.gold import load_gold
from sirenhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from sirenhouse.plans.silver import load_silver
from sirenhouse.plans.steps import (
    GOLD_STEP,
    SILVER_STEP,
    StepAttempt,
    logged_step,
    noting_failure,
    retry,
)
from sirenhouse.sources.landing import scan_lines
from sirenhouse.sources.warehouse import Warehouse


def run_load(
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
) -> str:
    """Run the silver and gold loads on stored data, close the completed runs, and return `run_id`.

    Steps are logged under the audited runs they process, falling back to `run_id` (a GUID in any format,
    generated by default). It is used only for logging: rows keep the run id of their source file.
    """
    run_id = str(uuid4() if run_id is None else UUID(run_id.strip()))
    _run_steps(warehouse, run_id, options)
    return run_id


def load_files(
    warehouse: Warehouse,
    landing_path: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    load_id: str | None = None,
) -> DataFrame:
    """Load the files under `landing_path` through all three layers and return their runs (run_id).

    A file's audit row is closed only after gold, so SUCCESS means that its records can be queried. Loads are
    idempotent per `load_id`: reusing one skips the files already ingested. Without one, all files are
    loaded as new runs. Any later load completes the runs that an earlier one left open.
    """
    return load_lines(
        warehouse,
        scan_lines(warehouse.spark.read, landing_path),
        options,
        load_id or str(uuid4()),
        landing_path,
    )


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    options: LoadOptions,
    load_id: str,
    landing_path: str | None = None,
) -> DataFrame:
    """Load the files in `lines`, such as a streaming micro-batch, in the same way as `load_files`."""
    runs = load_bronze(warehouse, lines, load_id, leave_open=True, landing=landing_path)
    try:
        run_load(warehouse, options)
    except Exception as error:
        with noting_failure():
            warehouse.commit(
                stage_run_completion(
                    warehouse,
                    read_open_runs(warehouse).join(runs, "run_id", "left_semi"),
                    error,
                )
            )
        raise
    return runs


def _run_steps(warehouse: Warehouse, run_id: str, options: LoadOptions) -> None:
    def run_step(
        step_name: str, step: Callable[[Warehouse, LoadOptions, StepAttempt], None]
    ) -> None:
        def run_attempt() -> None:
            with logged_step(warehouse, step_name, run_id) as attempt:
                step(warehouse, options, attempt)

        retry(run_attempt, options.attempts, options.first_wait_secs)

    if not options.gold_only:
        run_step(SILVER_STEP, load_silver)
    if not options.silver_only:
        run_step(GOLD_STEP, load_gold)
    warehouse.compact()
