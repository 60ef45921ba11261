"""Silver load: validate raw rows, split them into clean rows and rejects, and drop duplicates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, struct, when

from sirenhouse import feed
from sirenhouse.functions.records import error_type, fingerprint, with_typed_values
from sirenhouse.functions.times import utc_now
from sirenhouse.operators.dedupe import (
    keep_first,
    apply_row_selector,
    exclude_existing_keys,
)
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.operators.sizes import ensure_parallelism
from sirenhouse.operators.spans import IdRange, with_batch_no_from_ranges, with_batch_no
from sirenhouse.plans.archive import read_raw_history
from sirenhouse.plans.audit import read_open_runs
from sirenhouse.plans.bookmark import (
    rebase_bookmark,
    read_increment,
    stage_bookmark,
    stage_bookmarks,
)
from sirenhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from sirenhouse.plans.steps import StepAttempt, CountedRows
from sirenhouse.scratch import materialize
from sirenhouse.sources.indexes import (
    filter_by_runs,
    read_segments_for_runs,
    record_month,
    with_digest,
    exclude_existing_records,
)
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import CLEAN, REJECT, WITHDRAWN_RUNS, Table

# Identifies a raw row in the source system, and so also serves as the key of a reject.
RAW_ROW_KEY = ("run_id", "source_row_num")

# Each pass over raw rows has a fixed overhead of a few seconds plus a history lookup. Small batches
# therefore share a pass, up to these row and batch limits.
ROWS_PER_PASS = 10_000_000
PASS_BATCHES = 256

Staged = TypeVar("Staged")


def load_silver(
    warehouse: Warehouse, options: LoadOptions, attempt: StepAttempt
) -> None:
    """Load the raw rows after the bookmark or, in a full refresh, rebuild silver from the entire raw history.

    The last id to load is fixed at the start. Each batch is committed before the bookmark advances, and existing
    rows are skipped, so a load interrupted at any point is safe to rerun.
    """
    increment = (
        read_raw_history(warehouse)
        if options.full_refresh
        else read_increment(warehouse)
    )
    full_span = IdRange.of(increment, "bronze_id")
    empty_runs = read_open_runs(warehouse).filter(col("rows_bronze") == 0)
    if not full_span.rows and not options.full_refresh:
        attempt.work_on(empty_runs)
        return

    rows_per_commit = options.batch_size * options.batches_per_commit
    spans = full_span.split(increment, rows_per_commit)
    # Load the first batch on its own to fail fast on write errors, before computing later batches.
    first_span = next(spans)
    attempt.work_on(first_span.cut(increment), empty_runs)
    _load_batch(
        warehouse,
        first_span.cut(increment),
        first_span,
        options,
        attempt,
        afresh=options.full_refresh,
    )
    warehouse.compact([CLEAN, REJECT])

    while batches := list(
        islice(spans, min(max(ROWS_PER_PASS // rows_per_commit, 1), PASS_BATCHES))
    ):
        raw = IdRange.over(batches).cut(increment)
        if len(batches) == 1:
            attempt.work_on(raw)
            _load_batch(warehouse, raw, batches[0], options, attempt, afresh=False)
        else:
            _load_batches(warehouse, raw, batches, options, attempt)
        warehouse.compact([CLEAN, REJECT])


def _load_batch(
    warehouse: Warehouse,
    raw: DataFrame,
    span: IdRange,
    options: LoadOptions,
    attempt: StepAttempt,
    afresh: bool,
) -> None:
    (clean, rejects), bookmark = run_concurrently(
        warehouse.spark,
        partial(stage_silver, warehouse, raw, span, options, afresh),
        partial(stage_bookmark, warehouse, span.last_id or 0),
    )
    warehouse.commit(
        clean, rejects, *([stage_bookmark(warehouse, 0)] if afresh else [])
    )
    attempt.count(
        rows_in=CountedRows(raw, span.rows),
        rows_out=CountedRows(warehouse.read_change(clean), clean.rows),
        rows_reject=CountedRows(warehouse.read_change(rejects), rejects.rows),
    )
    attempt.complete_batch(lambda: [rebase_bookmark(warehouse, bookmark)])


def _load_batches(
    warehouse: Warehouse,
    raw: DataFrame,
    batches: Sequence[IdRange],
    options: LoadOptions,
    attempt: StepAttempt,
) -> None:
    """Stage consecutive batches in one pass, then commit each followed by its bookmark, as in `_load_batch`."""
    span = IdRange.over(batches)

    def stage_by_batch(table: Table, rows: DataFrame) -> Mapping[int, StagedChange]:
        return warehouse.stage_batches(
            table,
            with_batch_no_from_ranges(
                _with_load_metadata(warehouse, table, rows, span), batches
            ),
        )

    def read_staged(table: Table, changes: Mapping[int, StagedChange]) -> DataFrame:
        return warehouse.read_pieces(
            table, [path for change in changes.values() for path in change.pieces]
        )

    attempt.work_ahead(with_batch_no_from_ranges(raw, batches))
    (clean, rejects), bookmarks = run_concurrently(
        warehouse.spark,
        partial(
            _stage_clean_and_rejects, warehouse, raw, span, options, stage_by_batch
        ),
        partial(stage_bookmarks, warehouse, [batch.last_id for batch in batches]),
    )
    clean_rows = read_staged(CLEAN, clean)
    reject_rows = read_staged(REJECT, rejects)
    attempt.count_ahead(
        rows_in=with_batch_no_from_ranges(raw, batches),
        rows_out=with_batch_no_from_ranges(clean_rows, batches),
        rows_reject=with_batch_no_from_ranges(reject_rows, batches),
    )
    for batch_no, batch in enumerate(batches, start=1):
        attempt.store_batch(
            batch_no,
            [clean[batch_no], rejects[batch_no]],
            rebase_bookmark(warehouse, bookmarks[batch_no]),
            rows_in=CountedRows(batch.cut(raw), batch.rows),
            rows_out=CountedRows(batch.cut(clean_rows), clean[batch_no].rows),
            rows_reject=CountedRows(batch.cut(reject_rows), rejects[batch_no].rows),
        )


def stage_silver(
    warehouse: Warehouse,
    raw: DataFrame,
    span: IdRange,
    options: LoadOptions = DEFAULT_OPTIONS,
    afresh: bool = False,
) -> list[StagedChange]:
    """Stage the clean rows and rejects from `raw` as appends or, with `afresh`, as full overwrites.

    The raw fields are read, validated and hashed once; both tables are populated from the materialized result.
    """
    return _stage_clean_and_rejects(
        warehouse,
        raw,
        span,
        options,
        partial(stage_rows, warehouse, span=span, afresh=afresh),
        afresh,
    )


def _stage_clean_and_rejects(
    warehouse: Warehouse,
    raw: DataFrame,
    span: IdRange,
    options: LoadOptions,
    stage: Callable[[Table, DataFrame], Staged],
    afresh: bool = False,
) -> list[Staged]:
    validated = materialize(
        validate_raw_rows(
            exclude_withdrawn_runs(warehouse, ensure_parallelism(raw, "bronze_id"))
        )
    )
    valid = validated.filter(isnull("error_type"))
    invalid = validated.filter(isnotnull("error_type"))

    def select_new_records(candidates: DataFrame) -> DataFrame:
        rows = deduplicate_valid_records(candidates, "digest")
        if not afresh:
            incoming = valid.withColumn("record_month", record_month())
            rows = exclude_existing_records(warehouse, CLEAN, rows, incoming, span)
        if options.keep_batch_repeats:
            batch_numbers = with_batch_no(
                raw.select("bronze_id"), "bronze_id", options.batch_size
            )
            rows = _include_batch_duplicates(rows, candidates, batch_numbers)
        return rows

    def stage_clean() -> Staged:
        rows = with_digest(valid)
        return stage(
            CLEAN,
            apply_row_selector(
                rows,
                span,
                select_new_records,
                rows.select("bronze_id", "digest", "error_type"),
            ),
        )

    def stage_rejects() -> Staged:
        existing_rejects = (
            warehouse.read_pieces(REJECT, [])
            if afresh
            else read_segments_for_runs(warehouse, REJECT, invalid)
        )
        return stage(REJECT, find_new_rejects(validated, existing_rejects))

    return run_concurrently(warehouse.spark, stage_clean, stage_rejects)


def stage_rows(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    span: IdRange,
    afresh: bool = False,
) -> StagedChange:
    """Stage rows from the raw id range `span` for a silver table, adding surrogate ids and the load timestamp."""
    rows_with_metadata = _with_load_metadata(warehouse, table, rows, span)
    return (
        warehouse.stage_replace(table, rows_with_metadata)
        if afresh
        else warehouse.stage_append(table, rows_with_metadata)
    )


def _with_load_metadata(
    warehouse: Warehouse, table: Table, rows: DataFrame, span: IdRange
) -> DataFrame:
    return rows.withColumns(
        {
            table.id_column: span.ids_after(warehouse.last_id(table)),
            "load_utc": utc_now(),
        }
    )


def exclude_withdrawn_runs(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Filter out the rows of withdrawn runs. They remain in the raw table for auditing."""
    return (
        filter_by_runs(raw, warehouse.read(WITHDRAWN_RUNS), "left_anti")
        if warehouse.pieces(WITHDRAWN_RUNS)
        else raw
    )


def validate_raw_rows(raw: DataFrame) -> DataFrame:
    """Cast raw rows and add `error_type`, `record_hash` and, for invalid rows, a `snapshot` of raw fields."""
    validated = raw.withColumns(
        {"error_type": error_type(), "record_hash": fingerprint()}
    )
    snapshot = when(isnotnull("error_type"), struct(*feed.REJECT_SNAPSHOT_FIELDS))
    return with_typed_values(validated.withColumn("snapshot", snapshot))


def deduplicate_valid_records(
    validated: DataFrame, key_column: str = "record_hash"
) -> DataFrame:
    """Deduplicate valid rows on `key_column`, keeping the row with the lowest `bronze_id`."""
    valid = validated.filter(isnull("error_type")).drop("error_type", "snapshot")
    return keep_first(valid, [key_column], "bronze_id")


def find_new_rejects(validated: DataFrame, existing_rejects: DataFrame) -> DataFrame:
    """Return invalid rows not yet in `existing_rejects`. Identical content in another run is rejected again."""
    reject_columns = (
        "bronze_id",
        "file_name",
        *RAW_ROW_KEY,
        "error_type",
        "snapshot.*",
    )
    invalid = validated.filter(isnotnull("error_type")).select(*reject_columns)
    new_rejects = exclude_existing_keys(
        keep_first(invalid, RAW_ROW_KEY, "bronze_id"), existing_rejects, RAW_ROW_KEY
    )
    return new_rejects.withColumn(
        "error_message", concat(lit(feed.REJECT_MESSAGE), "bronze_id")
    )


def _include_batch_duplicates(
    deduplicated: DataFrame, valid: DataFrame, batch_numbers: DataFrame
) -> DataFrame:
    """Return the `valid` rows that are in `deduplicated` or duplicate one of its rows within the same batch."""
    batched = materialize(valid.join(batch_numbers.hint("merge"), "bronze_id"))
    retained_keys = batched.join(
        deduplicated.select("bronze_id").hint("merge"), "bronze_id"
    ).select("digest", "batch_no")
    return join_lookup(
        batched,
        materialize(retained_keys),
        ["digest", "batch_no"],
        spread_by=["bronze_id"],
        how="left_semi",
    )
