"""Jobs that load the landed files in `feed_lines`."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, when

from sirenhouse import feed
from sirenhouse.functions.records import fingerprint, is_valid
from sirenhouse.operators.frames import count_by, union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.plans.bronze import load_bronze
from sirenhouse.plans.runner import load_files
from sirenhouse.scratch import materialize
from sirenhouse.sources.indexes import with_digest
from sirenhouse.sources.landing import land_waiting_files, scan_lines
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    FACT,
    LAYER_TABLES,
    RAW,
    REJECT,
    RUN_AUDIT,
    Table,
)


def bronze_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the landed files unchanged into an empty raw table, and return that table."""
    warehouse = Warehouse.sandbox(spark)
    load_bronze(
        warehouse,
        scan_lines(spark.read, land_waiting_files(spark, location)),
        load_id=str(uuid4()),
    )
    return warehouse.read(RAW).select(
        "file_name", "source_row_num", "run_id", "bronze_id", *feed.RAW_FIELDS
    )


def warehouse_load(spark: SparkSession, location: str) -> DataFrame:
    """Build a new warehouse from the landed files, and return a row count reconciliation for each file."""
    warehouse = Warehouse.sandbox(spark)
    load_files(warehouse, land_waiting_files(spark, location))
    return reconcile_runs(warehouse)


def reconcile_runs(warehouse: Warehouse) -> DataFrame:
    """Return each audited run with its row counts in every layer."""
    summary = warehouse.read(DAILY_SUMMARY)
    summary_totals = summary.groupBy("run_id").agg(
        count("*").alias("summary_rows"),
        F.sum("injury_yes").alias("injury_yes"),
        F.sum("naloxone_yes").alias("naloxone_yes"),
    )
    runs = (
        _with_row_counts(warehouse, rows_clean=CLEAN, rows_fact=FACT)
        .join(summary_totals, "run_id", "left")
        .fillna(0)
    )
    return runs.select(
        "file_name",
        "run_id",
        "run_status",
        "rows_bronze",
        "rows_rejected",
        "rows_clean",
        (col("rows_bronze") - col("rows_rejected") - col("rows_clean")).alias(
            "rows_duplicate"
        ),
        "rows_fact",
        "summary_rows",
        "injury_yes",
        "naloxone_yes",
    )


def delta_file_load(spark: SparkSession, location: str) -> DataFrame:
    """Incrementally load the landed files into the existing warehouse, and return the outcome of each row.

    A row is REJECTED, KNOWN from earlier loads, a REPEAT within this load, or NEW. Only NEW rows add a clean
    row and a fact. A corrected record counts as new; its previous version is retained.
    """
    warehouse = Warehouse.sandbox(spark, location, LAYER_TABLES)
    last_id = warehouse.last_id(RAW)
    load_files(warehouse, land_waiting_files(spark, location))
    return trace_row_lineage(warehouse, last_id)


def trace_row_lineage(warehouse: Warehouse, last_id: int) -> DataFrame:
    """Return the load outcome of each raw row above `last_id`, derived from the clean and fact tables."""
    hashed_rows = warehouse.read_above(RAW, last_id).select(
        "bronze_id",
        "file_name",
        "source_row_num",
        fingerprint().alias("record_hash"),
        is_valid().alias("is_valid"),
    )
    appended_rows = materialize(hashed_rows)
    hash_occurrences = union_all(
        [
            appended_rows.select("record_hash", lit(True).alias("is_asked")),
            warehouse.read(CLEAN)
            .filter(col("bronze_id") > last_id)
            .select("record_hash", "bronze_id"),
            warehouse.read(FACT).select("record_hash", lit(True).alias("is_fact")),
        ]
    )
    # Shuffle the history once, as digests only. The lookup receives only records that match the appended rows.
    by_digest = with_digest(hash_occurrences).groupBy("digest")
    record_status = by_digest.agg(
        F.min("bronze_id").alias("loaded_from"),
        bool_or("is_fact").alias("is_fact"),
        bool_or("is_asked").alias("is_asked"),
    )
    outcome = (
        when(~col("is_valid"), "REJECTED")
        .when(isnull("loaded_from"), "KNOWN")
        .when(col("loaded_from") == col("bronze_id"), "NEW")
        .otherwise("REPEAT")
    )
    return join_lookup(
        with_digest(appended_rows),
        record_status.filter("is_asked"),
        ["digest"],
        spread_by=["bronze_id"],
    ).select(
        "file_name",
        "source_row_num",
        "record_hash",
        outcome.alias("outcome"),
        isnotnull("is_fact").alias("published"),
    )


def same_file_reload(spark: SparkSession, location: str) -> DataFrame:
    """Load the same files twice, to show that the raw and reject tables grow but the clean and fact tables do not."""
    warehouse = Warehouse.sandbox(spark)
    landing = land_waiting_files(spark, location)
    load_files(warehouse, landing)
    first_load = warehouse.read(RUN_AUDIT).select("run_id", lit(1).alias("load_no"))
    load_files(warehouse, landing)

    tables_by_metric = {
        "raw_added": RAW,
        "reject_added": REJECT,
        "clean_added": CLEAN,
        "fact_added": FACT,
    }
    runs = (
        _with_row_counts(warehouse, **tables_by_metric)
        .join(first_load, "run_id", "left")
        .fillna({"load_no": 2})
    )
    return runs.select("load_no", "file_name", *tables_by_metric)


def _with_row_counts(warehouse: Warehouse, **tables: Table) -> DataFrame:
    """Return the run audit with a per-run row count column for each table."""
    counts = count_by(
        "run_id", **{name: warehouse.read(table) for name, table in tables.items()}
    )
    return (
        warehouse.read(RUN_AUDIT).join(counts, "run_id", "left").fillna(0, list(tables))
    )
