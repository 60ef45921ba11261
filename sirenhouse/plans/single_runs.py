"""Operational tasks for individual runs: tracing their rows across layers and withdrawing them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct

from sirenhouse.functions.records import fingerprint
from sirenhouse.functions.times import utc_now
from sirenhouse.operators.dedupe import exclude_existing_keys
from sirenhouse.operators.frames import union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.operators.spans import IdRange
from sirenhouse.plans.archive import read_raw_history
from sirenhouse.plans.bookmark import read_bookmark
from sirenhouse.plans.gold import stage_star
from sirenhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from sirenhouse.plans.silver import (
    validate_raw_rows,
    deduplicate_valid_records,
    stage_rows,
)
from sirenhouse.plans.summary import stage_run_summaries
from sirenhouse.scratch import materialize
from sirenhouse.sources.indexes import (
    filter_by_runs,
    read_runs,
    run_ids,
    stage_replace_runs,
)
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    FACT,
    RAW,
    REJECT,
    RUN_REQUESTS,
    WITHDRAWN_RUNS,
    Table,
)

RUN_BUCKETS = 16

# The (source column, output alias) that a run lookup displays for each layer.
_DISPLAY_COLUMNS = {
    RAW: ("incident_county", "raw_county"),
    CLEAN: ("record_hash", "record_hash"),
    REJECT: ("error_type", "error_type"),
    FACT: ("incident_date_key", "incident_date_key"),
}


def requested_runs(warehouse: Warehouse, action: str) -> DataFrame:
    """Return the run ids listed in `run_requests` for `action`."""
    return materialize(
        run_ids(warehouse.read(RUN_REQUESTS).filter(col("action") == action))
    )


def lay_out_by_run(warehouse: Warehouse) -> None:
    """Rewrite the layers into folders bucketed by run, without changing any rows.

    Regular loads already store runs separately. This is for history imported as a single export.
    """

    def stage_rewrite(table: Table) -> StagedChange:
        return warehouse.stage_replace(
            table, warehouse.read(table), folders=RUN_BUCKETS
        )

    tables = [
        table for table in (*_DISPLAY_COLUMNS, DAILY_SUMMARY) if warehouse.pieces(table)
    ]
    warehouse.commit(
        *run_concurrently(
            warehouse.spark, *(partial(stage_rewrite, table) for table in tables)
        )
    )


def look_up_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Return the row count across layers and the first match in each layer for every source row of `runs`.

    `run_id` is matched case-insensitively. `summary_incidents` totals the run's daily summary. A run with no
    stored rows gets one row with a null `source_row_num`.
    """
    tables = (*_DISPLAY_COLUMNS, DAILY_SUMMARY)
    *layers, summary = run_concurrently(
        warehouse.spark,
        *(partial(read_runs, warehouse, table, runs) for table in tables),
    )
    layer_rows = union_all(
        rows.withColumnRenamed("source_row_number", "source_row_num").select(
            lower("run_id").alias("run_id"),
            "source_row_num",
            struct(table.id_column, display_column).alias(table.name),
        )
        for rows, (table, (display_column, _)) in zip(layers, _DISPLAY_COLUMNS.items())
    )
    lineage = materialize(
        layer_rows.groupBy("run_id", "source_row_num").agg(
            count("*").alias("stored_rows"),
            *(
                F.min(table.name)[table.id_column].alias(table.id_column)
                for table in _DISPLAY_COLUMNS
            ),
            *(
                F.min(table.name)[column].alias(name)
                for table, (column, name) in _DISPLAY_COLUMNS.items()
            ),
        )
    )
    rows = union_all(
        [lineage, exclude_existing_keys(run_ids(runs), lineage, ["run_id"])]
    )
    totals = summary.groupBy(lower("run_id").alias("run_id")).agg(
        F.sum("total_incidents").alias("summary_incidents")
    )
    rows_with_totals = join_lookup(
        rows, totals, ["run_id"], spread_by=["source_row_num"]
    )
    return rows_with_totals.fillna(0, ["stored_rows", "summary_incidents"])


def withdraw_runs(
    warehouse: Warehouse, runs: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> dict[Table, DataFrame]:
    """Delete `runs` (case-insensitive run_id) from silver and gold; return the removed clean rows, rejects and facts.

    Each record is stored once, under the first run that contained it. If another run also contains it, that copy
    is reloaded from the raw history, and published if the original was. The raw rows are retained, but excluded
    from later loads, backfills and refreshes. All changes except new dimension members are committed atomically.
    """
    runs, layers = materialize(run_ids(runs)), (CLEAN, REJECT, FACT)
    removed = run_concurrently(
        warehouse.spark,
        *(partial(read_runs, warehouse, table, runs) for table in layers),
    )
    removed = dict(zip(layers, removed))
    new_withdrawals = exclude_existing_keys(
        runs, warehouse.read(WITHDRAWN_RUNS), ["run_id"]
    ).withColumn("withdrawn_utc", utc_now())
    changes = run_concurrently(
        warehouse.spark,
        partial(warehouse.stage_append, WITHDRAWN_RUNS, new_withdrawals),
        *(partial(stage_replace_runs, warehouse, table, runs) for table in layers),
    )

    removed_hashes = materialize(
        union_all(
            removed[table].select("record_hash") for table in (CLEAN, FACT)
        ).distinct()
    )
    remaining_clean = materialize(
        _filter_by_hashes(warehouse.read(CLEAN, changes), removed_hashes, "silver_id")
    )
    missing_hashes = materialize(
        exclude_existing_keys(removed_hashes, remaining_clean, ["record_hash"])
    )
    processed_raw = read_raw_history(warehouse).filter(
        col("bronze_id") <= read_bookmark(warehouse)
    )
    eligible_raw = filter_by_runs(
        processed_raw, warehouse.read(WITHDRAWN_RUNS, changes), "left_anti"
    )
    replacements = materialize(
        _filter_by_hashes(
            eligible_raw.withColumn("record_hash", fingerprint()),
            missing_hashes,
            "bronze_id",
        )
    )
    reload_change = stage_rows(
        warehouse,
        CLEAN,
        deduplicate_valid_records(validate_raw_rows(replacements)),
        IdRange.of(replacements, "bronze_id"),
    )

    available_clean = remaining_clean.unionByName(warehouse.read_change(reload_change))
    to_republish = materialize(
        _filter_by_hashes(
            available_clean, removed[FACT].select("record_hash").distinct(), "silver_id"
        )
    )
    star_changes = stage_star(
        warehouse,
        to_republish,
        IdRange.of(to_republish, "silver_id"),
        options,
        after=changes,
    )

    changes += [reload_change, *star_changes]
    runs_with_new_rows = (
        warehouse.read_change(change).select("run_id")
        for change in (reload_change, star_changes[-1])
    )
    warehouse.commit(
        *changes,
        stage_run_summaries(warehouse, union_all([runs, *runs_with_new_rows]), changes),
    )
    return removed


def _filter_by_hashes(rows: DataFrame, hashes: DataFrame, id_column: str) -> DataFrame:
    return join_lookup(
        rows, hashes, ["record_hash"], spread_by=[id_column], how="left_semi"
    )
