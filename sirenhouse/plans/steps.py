"""Logging of step attempts and retries for transient failures."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from time import sleep
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, lower, struct, zeroifnull

from sirenhouse.functions.times import utc_now
from sirenhouse.operators.frames import count_by, single_row_df, union_all
from sirenhouse.operators.ordering import with_surrogate_keys, with_position
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.sources.warehouse import StagedChange, Watermarks, Warehouse
from sirenhouse.tables import RUN_AUDIT, STEP_LOG

SILVER_STEP = "SILVER_LOAD"
GOLD_STEP = "GOLD_LOAD"
ROW_COUNT_METRICS = ("rows_in", "rows_out", "rows_reject")

# Substrings of a failed Spark job's error message that indicate a retryable failure.
TRANSIENT_ERROR_PATTERNS = (
    "java.net.ConnectException",
    "java.net.SocketException",
    "java.net.SocketTimeoutException",
    "ExecutorLostFailure",
    "FetchFailedException",
)

log = logging.getLogger(__name__)


class CountedRows(NamedTuple):
    """Rows read or written by a step, with their row count."""

    rows: DataFrame
    total: int


class StepAttempt:
    """Track one attempt at a step and write its step log entries.

    If the warehouse audits its runs, each batch logs one entry per run, with that run's row counts. Entries are
    closed in the commit that completes the batch, so the log stays consistent with the tables if a load is
    interrupted. Without auditing, or with no runs to process, the whole attempt has one entry under its `label`.
    """

    def __init__(self, warehouse: Warehouse, step_name: str, label: str):
        self._warehouse = warehouse
        self._step_name = step_name
        self._label = label
        self.by_run = bool(warehouse.pieces(RUN_AUDIT))
        self._started: StagedChange | None = None
        self._has_ended = False
        self._totals: Counter[str] = Counter()
        self._batch: dict[str, DataFrame] = {}
        self._ahead: DataFrame | None = None
        self._starts: Mapping[int, StagedChange] = {}
        self._successes: Mapping[int, StagedChange] = {}
        if not self.by_run:
            self._start_under_label()

    def work_on(self, *dfs: DataFrame) -> None:
        """Log the start of a batch for each run in `dfs`."""
        if self.by_run:
            runs = union_all(
                df.select(lower("run_id").alias("run_id")) for df in dfs
            ).distinct()
            self._start(
                with_surrogate_keys(
                    runs,
                    ["run_id"],
                    "step_log_id",
                    above=self._warehouse.last_id(STEP_LOG),
                )
            )
            if not self._started:
                self._start_under_label()

    def count(self, **metrics: CountedRows) -> None:
        """Record counts for the current batch's already committed rows."""
        self._totals.update({name: metric.total for name, metric in metrics.items()})
        self._batch = {name: metric.rows for name, metric in metrics.items()}

    def complete_batch(
        self,
        stage_changes: Callable[[], list[StagedChange]],
        watermarks: Watermarks | None = None,
        **metrics: CountedRows,
    ) -> None:
        """Commit the final changes of a batch. `metrics` are recorded only if the commit succeeds."""
        rows_by_metric = self._batch | {
            name: metric.rows for name, metric in metrics.items()
        }
        if self.by_run:
            stage_success = partial(
                self._stage_end,
                self._with_run_counts(rows_by_metric),
                "SUCCESS",
                None,
                utc_now(),
            )
            changes, entries = run_concurrently(
                self._warehouse.spark, stage_changes, stage_success
            )
            self._warehouse.commit(*changes, entries, marks=watermarks)
            self._started, self._has_ended = None, True
        else:
            self._warehouse.commit(*stage_changes(), marks=watermarks)
        self.count(**metrics)
        self._batch = {}

    def work_ahead(self, rows: DataFrame) -> None:
        """Stage the STARTED entries for every `batch_no` in `rows`, and commit those of the first batch."""
        if self.by_run:
            numbered = with_position(_batch_run_keys(rows).distinct(), "entry")
            step_log_id = col("position") + self._warehouse.last_id(STEP_LOG)
            self._ahead = self._as_started(
                numbered.select("entry", "entry.*", step_log_id.alias("step_log_id"))
            )
            self._starts = self._warehouse.stage_batches(STEP_LOG, self._ahead)
            self._commit_start(self._starts[1])

    def count_ahead(self, **metrics: DataFrame) -> None:
        """Stage the SUCCESS entries for the batches from `work_ahead`, counting each metric per `batch_no` and run."""
        if self.by_run:
            counts = count_by(
                "entry",
                **{name: _batch_run_keys(metrics[name]) for name in ROW_COUNT_METRICS},
            )
            entries = self._ahead.drop(*ROW_COUNT_METRICS).join(counts, "entry")
            self._successes = self._warehouse.stage_batches(
                STEP_LOG, _finalize_log_entries(entries, "SUCCESS", None, utc_now())
            )

    def store_batch(
        self,
        batch_no: int,
        changes: list[StagedChange],
        final_change: StagedChange,
        **metrics: CountedRows,
    ) -> None:
        """Commit a staged batch in order: STARTED entries, `changes`, then `final_change` with the SUCCESS entries."""
        if self.by_run and not self._started:
            self._commit_start(self._starts[batch_no])
        self._warehouse.commit(*changes)
        self.count(**metrics)
        if self.by_run:
            self._warehouse.commit(
                final_change,
                replace(self._successes[batch_no], replaces=self._started.pieces),
            )
            self._started, self._has_ended = None, True
        else:
            self._warehouse.commit(final_change)
        self._batch = {}

    def end(self, error: Exception | None = None) -> None:
        """Close any open log entries. An error is logged even if no entry is open."""
        status = "FAILED" if error else "SUCCESS"
        log.info("%s %s: %s", self._step_name, status, dict(self._totals))
        if (
            not self._started
            or self._started.pieces.keys() - self._warehouse.pieces(STEP_LOG).keys()
        ):
            if self._has_ended and not error:
                return
            self._totals.clear()
            self._start_under_label()
        if self.by_run:
            entries = self._with_run_counts(self._batch)
        else:
            entries = self._entries().withColumns(
                {name: lit(self._totals[name]) for name in ROW_COUNT_METRICS}
            )
        self._warehouse.commit(
            self._stage_end(
                entries, status, format_error(error) if error else None, utc_now()
            )
        )

    def _start_under_label(self) -> None:
        self.by_run = False
        step_log_id = self._warehouse.last_id(STEP_LOG) + 1
        self._start(
            single_row_df(
                self._warehouse.spark, run_id=self._label, step_log_id=step_log_id
            )
        )

    def _start(self, runs: DataFrame) -> None:
        self._commit_start(
            self._warehouse.stage_append(STEP_LOG, self._as_started(runs))
        )

    def _as_started(self, runs: DataFrame) -> DataFrame:
        start_columns = {
            "step_name": lit(self._step_name),
            "step_status": lit("STARTED"),
            "started_utc": utc_now(),
        }
        null_columns = dict.fromkeys(
            ("ended_utc", *ROW_COUNT_METRICS, "error_message"), lit(None)
        )
        return runs.withColumns(start_columns | null_columns)

    def _commit_start(self, change: StagedChange) -> None:
        if change.rows:
            self._warehouse.commit(change)
            self._started = change

    def _entries(self) -> DataFrame:
        return self._warehouse.read_change(self._started).drop(*ROW_COUNT_METRICS)

    def _with_run_counts(self, rows_by_metric: dict[str, DataFrame]) -> DataFrame:
        entries = self._entries()
        if rows_by_metric:
            runs = {
                name: rows.select(lower("run_id").alias("run_id"))
                for name, rows in rows_by_metric.items()
            }
            entries = entries.join(count_by("run_id", **runs), "run_id", "left")
        return entries.withColumns(
            {
                name: zeroifnull(name) if name in rows_by_metric else lit(0)
                for name in ROW_COUNT_METRICS
            }
        )

    def _stage_end(
        self, entries: DataFrame, status: str, message: str | None, now: Column
    ) -> StagedChange:
        return self._warehouse.stage_replace(
            STEP_LOG,
            _finalize_log_entries(entries, status, message, now),
            self._started.pieces,
        )


def _finalize_log_entries(
    entries: DataFrame, status: str, message: str | None, now: Column
) -> DataFrame:
    status_columns = {"step_status": lit(status), "error_message": lit(message)}
    return entries.withColumns(status_columns).withColumn(
        "ended_utc", greatest("started_utc", now)
    )


def _batch_run_keys(rows: DataFrame) -> DataFrame:
    return rows.select(
        struct("batch_no", lower("run_id").alias("run_id")).alias("entry")
    )


@contextmanager
def logged_step(
    warehouse: Warehouse, step_name: str, label: str
) -> Iterator[StepAttempt]:
    """Log an attempt as STARTED, then as SUCCESS or FAILED with its row counts. Exceptions are re-raised."""
    attempt = StepAttempt(warehouse, step_name, label)
    try:
        yield attempt
    except Exception as error:
        with noting_failure():
            attempt.end(error)
        raise
    attempt.end()


@contextmanager
def noting_failure() -> Iterator[None]:
    """Log and suppress exceptions raised while recording a failure, so they do not mask the original error."""
    try:
        yield
    except Exception:
        log.exception("could not record a failure in the warehouse")


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def is_transient(error: Exception) -> bool:
    return isinstance(error, ConnectionError | TimeoutError) or any(
        pattern in str(error) for pattern in TRANSIENT_ERROR_PATTERNS
    )


def retry(operation: Callable[[], None], attempts: int, first_wait_secs: float) -> None:
    """Call `operation`, retrying transient errors with exponential backoff."""
    for retry_count in range(attempts):
        try:
            operation()
            return
        except Exception as error:
            if retry_count == attempts - 1 or not is_transient(error):
                raise
            wait_secs = first_wait_secs * 2**retry_count
            log.warning(
                "trying again in %.1f s after %s", wait_secs, format_error(error)
            )
            sleep(wait_secs)
