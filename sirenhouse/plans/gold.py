"""Gold load: publishes clean rows as date dimension rows, dimension members, facts and daily summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from sirenhouse.functions.reuse import built_once
from sirenhouse.functions.times import date_key
from sirenhouse.models.symptoms import with_standard_symptoms
from sirenhouse.operators.dedupe import keep_first, apply_row_selector
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.operators.spans import IdRange
from sirenhouse.plans.audit import read_silver_complete_runs, stage_run_completion
from sirenhouse.plans.calendar import stage_calendar
from sirenhouse.plans.dimensions import (
    extract_candidate_members,
    stage_members,
    with_member_keys,
)
from sirenhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from sirenhouse.plans.steps import StepAttempt, CountedRows
from sirenhouse.plans.summary import stage_incremental_summaries, stage_full_summary
from sirenhouse.scratch import materialize, materialize_observed
from sirenhouse.sources.indexes import (
    record_month,
    max_unindexed_scan_rows,
    with_digest,
    exclude_existing_records,
)
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import CLEAN, DAILY_SUMMARY, DATE_KEYS, FACT, Table

# Key of the watermark that the fact and summary tables each keep for the last clean row they loaded.
SILVER_WATERMARK_KEY = "silver_id"


def load_gold(warehouse: Warehouse, options: LoadOptions, attempt: StepAttempt) -> None:
    """Publish the clean rows added since the last gold load, or rebuild the star schema in a full refresh.

    Dimension members are committed before the facts that reference them. Facts, the summary, their watermarks and
    the audit rows of completed runs are committed atomically. A full refresh is a single commit, so readers never
    see a partially built star schema.
    """
    clean = unpublished_rows(warehouse, FACT, options)
    id_range, finished_runs = run_concurrently(
        warehouse.spark,
        partial(IdRange.of, clean, "silver_id"),
        lambda: _finished_runs(warehouse) if attempt.by_run else [],
    )
    attempt.work_on(clean, *finished_runs)
    watermark = (
        id_range.last_id
        if id_range.rows
        else warehouse.mark(FACT, SILVER_WATERMARK_KEY)
    )
    # The first load seeds the UNKNOWN members even if there are no rows.
    is_up_to_date = (
        not id_range.rows and not options.full_refresh and watermark is not None
    )

    star_changes, summary_changes = run_concurrently(
        warehouse.spark,
        lambda: (
            [] if is_up_to_date else stage_star(warehouse, clean, id_range, options)
        ),
        lambda: _stage_summary(warehouse, id_range, options, watermark),
    )
    watermarks = {(FACT, SILVER_WATERMARK_KEY): watermark}
    if summary_changes:
        watermarks[DAILY_SUMMARY, SILVER_WATERMARK_KEY] = (
            watermark if options.with_summary else None
        )
    fact_change = star_changes[-1] if star_changes else StagedChange(FACT, {})
    attempt.complete_batch(
        lambda: [
            *star_changes,
            *summary_changes,
            *(stage_run_completion(warehouse, runs) for runs in finished_runs),
        ],
        watermarks,
        # Report the full clean row count: the star schema covers the whole table, although only new rows are read.
        rows_in=CountedRows(clean, warehouse.count(CLEAN)),
        rows_out=CountedRows(warehouse.read_change(fact_change), fact_change.rows),
    )


def unpublished_rows(
    warehouse: Warehouse, table: Table, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the clean rows above the watermark of `table` (fact or summary), or all of them in a full refresh."""
    return warehouse.read_above(
        CLEAN,
        None if options.full_refresh else warehouse.mark(table, SILVER_WATERMARK_KEY),
    )


def stage_star(
    warehouse: Warehouse,
    clean: DataFrame,
    span: IdRange,
    options: LoadOptions = DEFAULT_OPTIONS,
    after: Sequence[StagedChange] = (),
) -> list[StagedChange]:
    """Commit the dates and dimension members that `clean` needs, and stage a fact for each unpublished record.

    The fact table change is last in the result and applies on top of the staged changes in `after`. In a full
    refresh nothing is committed, and the returned changes overwrite the whole star schema.
    """
    full_refresh = options.full_refresh
    clean = clean.withColumn("record_month", record_month())
    if options.conform_symptoms:
        clean = with_standard_symptoms(warehouse, clean)
    members, calendar_change, max_key = run_concurrently(
        warehouse.spark,
        lambda: stage_members(
            warehouse,
            extract_candidate_members(clean),
            afresh=full_refresh,
            ignore_case=options.ignore_case,
        ),
        partial(stage_calendar, warehouse, clean, full_refresh),
        partial(warehouse.last_id, FACT),
    )
    # Look up surrogate keys first so the deduplication shuffle moves integers instead of strings.
    keyed = (
        with_member_keys(warehouse, clean, members, options.ignore_case)
        .withColumns(_date_keys())
        .withColumn("encounter_key", span.ids_after(max_key))
        .withColumnRenamed("source_row_num", "source_row_number")
    )

    def select_new_records(candidates: DataFrame) -> DataFrame:
        candidates = with_digest(candidates)
        new_records = keep_first(candidates, ["digest"], "silver_id")
        if not full_refresh:
            new_records = exclude_existing_records(
                warehouse, FACT, new_records, clean, span, after
            )
        if options.keep_batch_repeats:
            new_digests = materialize(new_records.select("digest"))
            new_records = join_lookup(
                candidates,
                new_digests,
                ["digest"],
                spread_by=["silver_id"],
                how="left_semi",
            )
        return new_records

    facts = apply_row_selector(
        keyed, span, select_new_records, clean.select("silver_id", "record_hash")
    )
    if full_refresh:
        return [calendar_change, *members.changes, warehouse.stage_replace(FACT, facts)]
    warehouse.commit(calendar_change, *members.changes)
    return [warehouse.stage_append(FACT, facts)]


def _finished_runs(warehouse: Warehouse) -> list[DataFrame]:
    """Return the audit rows of the runs this load completes as a one-element list, or [] if there are none."""
    runs, metrics = materialize_observed(read_silver_complete_runs(warehouse))
    return [runs] if metrics["rows"] else []


@built_once
def _date_keys() -> dict[str, Column]:
    return {
        key: date_key(timestamp_column) for timestamp_column, key in DATE_KEYS.items()
    }


def _stage_summary(
    warehouse: Warehouse, span: IdRange, options: LoadOptions, watermark: int | None
) -> list[StagedChange]:
    clean = unpublished_rows(warehouse, DAILY_SUMMARY, options)
    if options.full_refresh:
        # Truncate the summary if it is disabled, since it would be stale once the star schema is rebuilt.
        return [
            stage_full_summary(
                warehouse, clean if options.with_summary else clean.limit(0)
            )
        ]
    if (
        options.with_summary
        and warehouse.mark(DAILY_SUMMARY, SILVER_WATERMARK_KEY) != watermark
    ):
        return [
            stage_incremental_summaries(warehouse, clean, max_unindexed_scan_rows(span))
        ]
    return []
