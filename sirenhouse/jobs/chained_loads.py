"""Combined silver and gold loads: load modes, full refresh and dry run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from sirenhouse.functions.times import key_date
from sirenhouse.operators.frames import count_by, single_row_df, union_all
from sirenhouse.plans.bookmark import read_bookmark
from sirenhouse.plans.options import ConflictingOptionsError, LoadOptions
from sirenhouse.plans.preview import preview_load
from sirenhouse.plans.runner import run_load
from sirenhouse.plans.summary import DAILY_GROUP_KEYS
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import read_star
from sirenhouse.tables import CLEAN, DAILY_SUMMARY, FACT, LAYER_TABLES, REJECT, STEP_LOG


def load_modes(spark: SparkSession, location: str) -> DataFrame:
    """Run the load with conflicting, gold-only, silver-only and default options.

    Returns one row per call, showing whether the options were accepted and the resulting table state.
    """
    warehouse = Warehouse.sandbox(spark, location, LAYER_TABLES)
    option_sets = (
        {"silver_only": True, "gold_only": True},
        {"gold_only": True},
        {"silver_only": True},
        {},
    )
    snapshots = []
    for call_no, option_kwargs in enumerate(option_sets, start=1):
        last_step_id = warehouse.last_id(STEP_LOG)
        try:
            run_load(warehouse, LoadOptions(**option_kwargs))
            accepted = True
        except ConflictingOptionsError:
            accepted = False
        snapshots.append(
            single_row_df(
                spark,
                call_no=call_no,
                accepted=accepted,
                clean_rows=warehouse.read(CLEAN).groupBy().count().scalar(),
                reject_rows=warehouse.read(REJECT).groupBy().count().scalar(),
                fact_rows=warehouse.read(FACT).groupBy().count().scalar(),
                bookmark=lit(read_bookmark(warehouse)).cast("long"),
                steps_logged=warehouse.read_above(STEP_LOG, last_step_id)
                .groupBy()
                .count()
                .scalar()
                .cast("int"),
            )
        )
    return union_all(snapshots)


def warehouse_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild silver and gold from the raw table and return the daily summary joined with fact row counts."""
    warehouse = Warehouse.sandbox(spark, location, LAYER_TABLES)
    run_load(warehouse, LoadOptions(full_refresh=True))

    facts_df = read_star(warehouse, "incident_county").withColumn(
        "incident_date", key_date("incident_date_key")
    )
    counts_df = facts_df.groupBy("run_id", *DAILY_GROUP_KEYS).agg(
        count("*").alias("fact_rows")
    )
    summary_df = warehouse.read(DAILY_SUMMARY).drop("load_utc")
    return summary_df.join(counts_df, ["run_id", *DAILY_GROUP_KEYS], "left").fillna(
        0, ["fact_rows"]
    )


def load_keeping_batch_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Run silver and gold with the legacy behaviour of keeping duplicates within a batch.

    Returns the number of clean and fact rows added per run, for reconciliation against a legacy system
    while both run in parallel.
    """
    warehouse = Warehouse.sandbox(spark, location, LAYER_TABLES)
    last_clean_id = warehouse.last_id(CLEAN)
    last_fact_key = warehouse.last_id(FACT)
    run_load(
        warehouse,
        LoadOptions(keep_batch_repeats=True, batch_size=50_000, batches_per_commit=200),
    )
    clean_df = warehouse.read_above(CLEAN, last_clean_id)
    facts_df = warehouse.read_above(FACT, last_fact_key)
    return count_by("run_id", clean_added=clean_df, facts_added=facts_df)


def load_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows the next silver and gold load would add to each table, without writing anything."""
    return preview_load(Warehouse.open(spark, location))
