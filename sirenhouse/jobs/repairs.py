"""Jobs that repair stored tables and return the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from sirenhouse.functions.records import error_type, fingerprint
from sirenhouse.functions.times import read_time
from sirenhouse.operators.frames import union_all
from sirenhouse.plans.audit import complete_audit
from sirenhouse.plans.bookmark import read_bookmark
from sirenhouse.plans.silver_repairs import (
    backfill_gaps,
    purge_duplicates,
    replay_rejects,
)
from sirenhouse.plans.star_repairs import merge_case_variants, repair_fact_keys
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import count_references
from sirenhouse.tables import (
    CLEAN,
    FACT,
    DIMENSION_TABLES,
    RAW,
    REJECT,
    RUN_AUDIT,
    SILVER_TABLES,
    STEP_LOG,
)


def silver_gap_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the raw rows at or below the bookmark that are missing from silver, and return them."""
    warehouse = Warehouse.sandbox(spark, location, (RAW, *SILVER_TABLES))
    clean, rejects = backfill_gaps(warehouse)

    # Rejects are stored without a fingerprint, so compute it from the raw row.
    invalid_rows = warehouse.read(RAW).filter(
        (col("bronze_id") <= read_bookmark(warehouse)) & error_type().isNotNull()
    )
    hashed_rejects = rejects.join(
        invalid_rows.select("bronze_id", fingerprint().alias("record_hash")).hint(
            "merge"
        ),
        "bronze_id",
    )
    backfilled = union_all(
        [
            clean.withColumn("layer", lit("CLEAN")),
            hashed_rejects.withColumn("layer", lit("REJECT")),
        ]
    )
    return backfilled.select(
        "bronze_id", "layer", "run_id", "source_row_num", "error_type", "record_hash"
    )


def reject_fix_and_replay(spark: SparkSession, location: str) -> DataFrame:
    """Repair and replay every invalid raw row; return each row's outcome: LOADED, DUPLICATE or STILL_INVALID."""
    repaired, loaded = replay_rejects(Warehouse.sandbox(spark, location, (RAW, CLEAN)))
    is_now_valid = isnull("new_error")
    revalidated = repaired.withColumn("new_error", error_type()).withColumns(
        {
            "record_hash": when(is_now_valid, fingerprint()),
            "incident_dttm": when(is_now_valid, read_time("incident_dt")),
        }
    )
    outcome = (
        when(~is_now_valid, "STILL_INVALID")
        .when(isnull("silver_id"), "DUPLICATE")
        .otherwise("LOADED")
    )
    return revalidated.join(
        loaded.select("bronze_id", "silver_id").hint("merge"), "bronze_id", "left"
    ).select(
        "bronze_id",
        "old_error",
        "new_error",
        outcome.alias("outcome"),
        "record_hash",
        "incident_dttm",
    )


def duplicate_purge(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the clean and fact tables; return each deleted duplicate with its surviving row."""
    return purge_duplicates(Warehouse.sandbox(spark, location, (CLEAN, FACT)))


def dim_case_conform(spark: SparkSession, location: str) -> DataFrame:
    """Merge members that differ only in case; return each with its survivor and its fact counts before and after."""
    warehouse = Warehouse.sandbox(spark, location, (FACT, *DIMENSION_TABLES))
    refs_before = count_references(warehouse.read(FACT), "fact_refs_before")
    survivors = merge_case_variants(warehouse)
    refs_after = count_references(warehouse.read(FACT), "fact_refs_after")
    join_keys = ["dim_name", "member_key"]
    return (
        survivors.join(refs_before, join_keys, "left")
        .join(refs_after, join_keys, "left")
        .fillna(0)
    )


def fact_key_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair fact foreign keys that are orphaned or reference the UNKNOWN member; return one row per repaired key."""
    return repair_fact_keys(
        Warehouse.sandbox(spark, location, (CLEAN, FACT, *DIMENSION_TABLES))
    )


def run_audit_close(spark: SparkSession, location: str) -> DataFrame:
    """Complete the run audit with rejects, step failures and actual end times, and return it."""
    warehouse = Warehouse.sandbox(spark, location, (RUN_AUDIT, STEP_LOG, REJECT))
    complete_audit(warehouse)
    return warehouse.read(RUN_AUDIT)
