"""Silver layer repairs that avoid a full refresh. The next gold load publishes the rows they add."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from sirenhouse import feed
from sirenhouse.functions.records import error_type, fails_rule, fingerprint, is_valid
from sirenhouse.operators.dedupe import exclude_existing_keys
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.operators.spans import IdRange
from sirenhouse.plans.bookmark import read_bookmark
from sirenhouse.plans.silver import (
    validate_raw_rows,
    deduplicate_valid_records,
    stage_rows,
    stage_silver,
    exclude_withdrawn_runs,
)
from sirenhouse.plans.summary import stage_run_summaries
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import CLEAN, DAILY_SUMMARY, FACT, RAW, Table


def backfill_gaps(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Backfill raw rows up to the bookmark that are missing from silver; return the new clean rows and rejects."""
    processed_raw = warehouse.read(RAW).filter(
        col("bronze_id") <= read_bookmark(warehouse)
    )
    clean, rejects = stage_silver(
        warehouse, processed_raw, IdRange.of(processed_raw, "bronze_id")
    )
    warehouse.commit(clean, rejects)
    return warehouse.read_change(clean), warehouse.read_change(rejects)


def repair_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid raw rows with two repairs applied and the original error in `old_error`.

    An unparseable incident time falls back to the time the unit was notified, and an unrecognized flag
    value is set to null. A missing county cannot be inferred.
    """
    fallbacks = {
        "incident_dt": col("unit_notified_by_dispatch_dt"),
        **dict.fromkeys(feed.FLAG_FIELDS),
    }
    repairs = {
        field: when(fails_rule(field), value).otherwise(col(field))
        for field, value in fallbacks.items()
    }
    return (
        raw.filter(~is_valid())
        .withColumn("old_error", error_type())
        .withColumns(repairs)
    )


def replay_rejects(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Load the invalid raw rows that pass validation once repaired; return the repaired and the loaded rows.

    Records that also exist as valid raw rows are left to the normal load. The raw table is not modified.
    """
    raw = exclude_withdrawn_runs(warehouse, warehouse.read(RAW))
    repaired = materialize(repair_invalid_rows(raw))
    valid_raw_hashes = raw.filter(is_valid()).select(fingerprint().alias("record_hash"))
    existing_hashes = (
        warehouse.read(CLEAN).select("record_hash").union(valid_raw_hashes)
    )
    new_records = exclude_existing_keys(
        deduplicate_valid_records(validate_raw_rows(repaired)),
        existing_hashes,
        ["record_hash"],
    )
    clean_change = stage_rows(
        warehouse, CLEAN, new_records, IdRange.of(repaired, "bronze_id")
    )
    warehouse.commit(clean_change)
    return repaired, warehouse.read_change(clean_change)


def purge_duplicates(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the clean and fact tables, keeping the first row per record; return the removed duplicates.

    Only segments that contain a removed row are rewritten. Both tables change in one commit, along with the
    summary of the runs that lose clean rows.
    """
    (clean_duplicates, clean_change), (fact_duplicates, fact_change) = run_concurrently(
        warehouse.spark,
        partial(_stage_purge, warehouse, CLEAN, "CLEAN"),
        partial(_stage_purge, warehouse, FACT, "FACT"),
    )
    summary_changes = (
        [stage_run_summaries(warehouse, clean_duplicates, after=[clean_change])]
        if warehouse.pieces(DAILY_SUMMARY)
        else []
    )
    warehouse.commit(clean_change, fact_change, *summary_changes)
    return clean_duplicates.unionByName(fact_duplicates)


def _stage_purge(
    warehouse: Warehouse, table: Table, layer: str
) -> tuple[DataFrame, StagedChange]:
    rows = warehouse.read(table)
    id_column = table.id_column
    record_counts = rows.groupBy("record_hash").agg(
        F.min(id_column).alias("kept_id"), count("*").alias("copies")
    )
    duplicate_hashes = materialize(
        record_counts.filter(col("copies") > 1).drop("copies")
    )
    duplicates = materialize(
        join_lookup(
            rows, duplicate_hashes, ["record_hash"], spread_by=[id_column], how="inner"
        )
        .filter(col(id_column) != col("kept_id"))
        .select(
            lit(layer).alias("layer"),
            col(id_column).alias("removed_id"),
            "kept_id",
            "record_hash",
            "run_id",
        )
    )
    to_delete = duplicates.withColumnRenamed("removed_id", id_column)
    return duplicates, warehouse.stage_upsert(
        table, rows.limit(0), [id_column], replacing=to_delete
    )
