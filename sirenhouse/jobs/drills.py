"""Recovery drills: inject a failure at a critical point in a load, rerun it, and report the persisted state."""

from __future__ import annotations

import math
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    zeroifnull,
)

from sirenhouse.operators.frames import any_of, count_by, union_all
from sirenhouse.operators.joins import join_lookups
from sirenhouse.plans.bookmark import read_bookmark, read_increment
from sirenhouse.plans.bronze import load_bronze
from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.runner import run_load
from sirenhouse.plans.steps import ROW_COUNT_METRICS
from sirenhouse.sources.landing import land_waiting_files, scan_lines
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.star import ROLES, with_members
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    DATE_KEYS,
    DIM_DATE,
    FACT,
    LAYER_TABLES,
    LOAD_BOOKMARKS,
    REJECT,
    RUN_AUDIT,
    STEP_LOG,
    Table,
)


class DrillStopError(RuntimeError):
    """Raised to simulate a load being killed."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that injects a one-time failure before or after a table's commit, or on an incremental read."""

    stop_before: Table | None = None
    stop_after: Table | None = None
    unreachable: Table | None = None

    def commit(self, *changes: StagedChange, **options) -> None:
        if any(change.table == self.stop_before for change in changes):
            table, self.stop_before = self.stop_before, None
            raise DrillStopError(f"stopped before {table.name} was committed")
        super().commit(*changes, **options)
        if any(change.table == self.stop_after for change in changes):
            table, self.stop_after = self.stop_after, None
            raise DrillStopError(f"stopped after {table.name} was committed")

    def read_above(self, table: Table, last_id: int | None) -> DataFrame:
        if table == self.unreachable:
            self.unreachable = None
            raise ConnectionError(f"the storage of {table.name} did not answer")
        return super().read_above(table, last_id)


def silver_restart(spark: SparkSession, location: str) -> DataFrame:
    """Interrupt a two-batch silver load between writing rows and advancing the bookmark, then restart it.

    Returns, for each run in the increment, the row counts written across both attempts and the final bookmark.
    """
    faulty = FaultInjectingWarehouse.sandbox(spark, location, LAYER_TABLES)
    increment_df = read_increment(faulty)
    last_clean_id = faulty.last_id(CLEAN)
    last_reject_id = faulty.last_id(REJECT)
    batch_size = max(math.ceil(increment_df.count() / 2), 1)
    options = LoadOptions(silver_only=True, batch_size=batch_size)
    warehouse = stop_and_restart(faulty, LOAD_BOOKMARKS, options)

    counts_df = count_by(
        "run_id",
        rows_in=increment_df,
        clean_added=warehouse.read_above(CLEAN, last_clean_id),
        reject_added=warehouse.read_above(REJECT, last_reject_id),
    )
    return counts_df.withColumn("bookmark", lit(read_bookmark(warehouse)).cast("long"))


def gold_restart(spark: SparkSession, location: str) -> DataFrame:
    """Interrupt a gold load between the dimension and fact commits, then restart it.

    Returns, per run, the existing and added fact counts, the summary total, and the number of new facts with
    an orphaned foreign key, which must be zero.
    """
    faulty = FaultInjectingWarehouse.sandbox(spark, location, LAYER_TABLES)
    existing_facts_df = faulty.read(FACT)
    last_fact_key = faulty.last_id(FACT)
    warehouse = stop_and_restart(faulty, FACT, LoadOptions(gold_only=True))

    combined_df = union_all(
        [
            warehouse.read(CLEAN).select("run_id"),
            existing_facts_df.select("run_id", "encounter_key"),
            _with_orphan_flag(
                warehouse, warehouse.read_above(FACT, last_fact_key)
            ).select("run_id", "is_orphan"),
            warehouse.read(DAILY_SUMMARY).select("run_id", "total_incidents"),
        ]
    )
    return combined_df.groupBy("run_id").agg(
        count("encounter_key").alias("facts_before"),
        count("is_orphan").alias("facts_added"),
        zeroifnull(F.sum("total_incidents")).alias("summary_incidents"),
        count_if("is_orphan").alias("added_orphans"),
    )


def load_retry_step_log(spark: SparkSession, location: str) -> DataFrame:
    """Run silver and gold with a transient read failure on gold's input; return the step log showing the retry."""
    warehouse = FaultInjectingWarehouse.sandbox(spark, location, LAYER_TABLES)
    warehouse.unreachable = CLEAN
    run_load(warehouse, LoadOptions(first_wait_secs=0.1))
    return warehouse.read(STEP_LOG).select(
        "step_name",
        row_number()
        .over(Window.partitionBy("run_id", "step_name").orderBy("step_log_id"))
        .alias("attempt_no"),
        "step_log_id",
        "step_status",
        *ROW_COUNT_METRICS,
        "error_message",
        "started_utc",
        "ended_utc",
    )


def split_run_completion(spark: SparkSession, location: str) -> DataFrame:
    """Process landed files in separate silver and gold loads, interrupting the first after one batch.

    Returns the state of each file after each of the four loads. Every load relies only on persisted state.
    """
    faulty = FaultInjectingWarehouse.sandbox(spark)
    load_bronze(
        faulty,
        scan_lines(spark.read, land_waiting_files(spark, location)),
        str(uuid4()),
        leave_open=True,
    )
    faulty.stop_after = LOAD_BOOKMARKS
    with suppress(DrillStopError):
        run_load(faulty, LoadOptions(silver_only=True, batch_size=1000))

    snapshots = [_get_run_states(faulty)]
    gold_options = LoadOptions(gold_only=True)
    silver_options = LoadOptions(silver_only=True, batch_size=50_000)
    for options in (gold_options, silver_options, gold_options):
        warehouse = Warehouse.open(spark, faulty.root)
        run_load(warehouse, options)
        snapshots.append(_get_run_states(warehouse))
    return union_all(
        df.select(lit(call_no).alias("call_no"), "*")
        for call_no, df in enumerate(snapshots, start=1)
    )


def stop_and_restart(
    faulty: FaultInjectingWarehouse, stop_before: Table, options: LoadOptions
) -> Warehouse:
    """Interrupt a load just before its first commit to `stop_before`, then restart it from persisted state only."""
    run_id = str(uuid4())
    faulty.stop_before = stop_before
    with suppress(DrillStopError):
        run_load(faulty, options, run_id)
    reopened = Warehouse.open(faulty.spark, faulty.root)
    run_load(reopened, options, run_id)
    return reopened


def _get_run_states(warehouse: Warehouse) -> DataFrame:
    tables = {"rows_rejected": REJECT, "rows_clean": CLEAN, "rows_fact": FACT}
    dfs = {"rows_waiting": read_increment(warehouse)} | {
        name: warehouse.read(table) for name, table in tables.items()
    }
    runs_df = warehouse.read(RUN_AUDIT).select("run_id", "file_name", "run_status")
    return (
        runs_df.join(count_by("run_id", **dfs), "run_id", "left")
        .fillna(0)
        .drop("run_id")
    )


def _with_orphan_flag(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    dim_date_df = warehouse.read(DIM_DATE).select("date_key", "full_date")
    date_cols = {key: key.removesuffix("_key") for key in DATE_KEYS.values()}
    joined_df = join_lookups(
        facts,
        [(dim_date_df.toDF(key, col), [key]) for key, col in date_cols.items()],
        ["encounter_key"],
    )

    lookup_cols = date_cols | {role.key: role.member for role in ROLES}
    is_orphan = any_of(isnotnull(key) & isnull(col) for key, col in lookup_cols.items())
    return with_members(warehouse, joined_df).withColumn("is_orphan", is_orphan)
