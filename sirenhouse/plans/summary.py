"""Daily summary: incident counts per run, date and county."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, ifnull, isnotnull, lit, to_date

from sirenhouse.functions.text import count_yes
from sirenhouse.functions.times import key_date, utc_now
from sirenhouse.scratch import materialize
from sirenhouse.sources.indexes import (
    filter_by_runs,
    find_segments_for_runs,
    read_runs,
    run_ids,
    stage_replace_runs,
)
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.star import UNKNOWN, read_star
from sirenhouse.tables import CLEAN, DAILY_SUMMARY

DAILY_GROUP_KEYS = ("incident_date", "incident_county")


def aggregate_daily_totals(
    clean: DataFrame, extra_group_keys: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Count incidents per date and county in a batch or streaming DataFrame. `also` adds extra aggregates.

    Late-arriving incidents are counted under their event date. Rows with no incident timestamp are excluded.
    """
    group_columns = {
        "incident_date": to_date("incident_dttm"),
        "incident_county": ifnull("incident_county", lit(UNKNOWN)),
    }
    dated_rows = clean.filter(isnotnull("incident_dttm")).withColumns(group_columns)
    return dated_rows.groupBy(*extra_group_keys, *DAILY_GROUP_KEYS).agg(
        count("*").alias("total_incidents"),
        count_yes("injury_flg").alias("injury_yes"),
        count_yes("naloxone_given_flg").alias("naloxone_yes"),
        *also,
    )


def stage_full_summary(warehouse: Warehouse, clean: DataFrame) -> StagedChange:
    """Stage a full overwrite of the summary from `clean`."""
    return warehouse.stage_replace(DAILY_SUMMARY, _summary_rows(clean))


def stage_fact_summary(warehouse: Warehouse) -> StagedChange:
    """Stage a full overwrite of the summary from the published facts, for a history without clean rows."""
    facts = read_star(warehouse, "incident_county").withColumn(
        "incident_dttm", key_date("incident_date_key")
    )
    return stage_full_summary(warehouse, facts)


def summarise_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Rebuild the summary of `runs` (case-insensitive run_id) in one commit. Other runs are unaffected."""
    warehouse.commit(stage_run_summaries(warehouse, runs))


def stage_run_summaries(
    warehouse: Warehouse,
    runs: DataFrame,
    after: Sequence[StagedChange] = (),
    may_scan: int = 0,
) -> StagedChange:
    """Recompute and stage the summary of `runs` from all their clean rows.

    Only the segments that contain these runs are read, unless the whole table has fewer rows than `may_scan`.
    """
    target_runs = materialize(run_ids(runs))
    if may_scan and warehouse.count(CLEAN) < may_scan:
        clean = filter_by_runs(warehouse.read(CLEAN, after), target_runs)
    else:
        clean = read_runs(warehouse, CLEAN, target_runs, after)
    return stage_replace_runs(
        warehouse, DAILY_SUMMARY, target_runs, _summary_rows(clean)
    )


def stage_incremental_summaries(
    warehouse: Warehouse, new_clean: DataFrame, may_scan: int = 0
) -> StagedChange:
    """Stage an incremental summary update from `new_clean`, which holds all clean rows not yet aggregated.

    These usually belong to new runs, so older clean rows are not read. If any run is already in the summary,
    such as after a backfill, all runs in `new_clean` are recomputed.
    """
    if find_segments_for_runs(warehouse, DAILY_SUMMARY, new_clean):
        return stage_run_summaries(warehouse, new_clean, may_scan=may_scan)
    return warehouse.stage_append(DAILY_SUMMARY, _summary_rows(new_clean))


def _summary_rows(clean: DataFrame) -> DataFrame:
    # Rebalance to keep each run in few files while splitting any run too large for a single task.
    return (
        aggregate_daily_totals(clean, ["run_id"])
        .withColumn("load_utc", utc_now())
        .hint("rebalance", "run_id")
    )
