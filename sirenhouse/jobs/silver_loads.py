"""Jobs that load raw rows into the clean and reject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from sirenhouse import feed
from sirenhouse.functions.records import is_valid
from sirenhouse.operators.frames import union_all
from sirenhouse.operators.spans import IdRange, with_batch_no
from sirenhouse.plans.bookmark import read_increment
from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.runner import run_load
from sirenhouse.plans.silver import (
    validate_raw_rows,
    find_new_rejects,
    stage_rows,
    exclude_withdrawn_runs,
)
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import CLEAN, RAW, REJECT, SILVER_TABLES


def silver_load(spark: SparkSession, location: str) -> DataFrame:
    """Cast, validate and deduplicate the raw rows past the bookmark; return the new clean rows."""
    warehouse = Warehouse.sandbox(spark, location, (RAW, *SILVER_TABLES))
    last_id = warehouse.last_id(CLEAN)
    run_load(warehouse, LoadOptions(silver_only=True))
    return warehouse.read_above(CLEAN, last_id).select(
        "bronze_id",
        "silver_id",
        "run_id",
        "file_name",
        "source_row_num",
        *feed.TYPED_COLUMNS,
        "incident_date",
        "record_hash",
    )


def silver_load_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine the invalid raw rows past the bookmark; return each with one reject reason and a field snapshot.

    Runs only the reject step of the silver load. The bookmark does not advance, and the next load does not
    duplicate these rejects.
    """
    warehouse = Warehouse.sandbox(spark, location, (RAW, *SILVER_TABLES))
    increment = read_increment(warehouse)
    rejects = find_new_rejects(
        validate_raw_rows(exclude_withdrawn_runs(warehouse, increment)),
        warehouse.read(REJECT),
    )
    staged_change = stage_rows(
        warehouse, REJECT, rejects, IdRange.of(increment, "bronze_id")
    )
    warehouse.commit(staged_change)
    return warehouse.read_change(staged_change).select(
        "bronze_id",
        "reject_id",
        "run_id",
        "file_name",
        "source_row_num",
        "error_type",
        "error_message",
        *feed.REJECT_SNAPSHOT_FIELDS,
    )


def silver_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the clean and reject tables from the whole raw table; return the rows of both."""
    warehouse = Warehouse.sandbox(spark, location, (RAW, *SILVER_TABLES))
    run_load(warehouse, LoadOptions(silver_only=True, full_refresh=True))

    lineage_columns = ("bronze_id", "run_id", "source_row_num")
    clean_columns = ("record_hash", "incident_dttm", "incident_county")
    layer_dfs = [
        warehouse.read(CLEAN).select(
            lit("CLEAN").alias("layer"), *lineage_columns, *clean_columns
        ),
        warehouse.read(REJECT).select(
            lit("REJECT").alias("layer"), *lineage_columns, "error_type"
        ),
    ]
    return union_all(layer_dfs).select(
        "bronze_id", "layer", "run_id", "source_row_num", "error_type", *clean_columns
    )


def silver_batch_catch_up(
    spark: SparkSession, location: str, batch_size: int = 50_000
) -> DataFrame:
    """Process the raw backlog in id-ordered batches, and return a row count reconciliation for each batch."""
    return run_silver_catch_up(
        Warehouse.sandbox(spark, location, (RAW, *SILVER_TABLES)), batch_size
    )


def run_silver_catch_up(warehouse: Warehouse, batch_size: int) -> DataFrame:
    """Like `silver_batch_catch_up`, but run directly on `warehouse`. The bookmark is saved after every batch."""
    backlog = read_increment(warehouse)
    last_id = warehouse.last_id(CLEAN)
    run_load(warehouse, LoadOptions(silver_only=True, batch_size=batch_size))

    inserted_ids = warehouse.read_above(CLEAN, last_id).select("bronze_id", "silver_id")
    batched = with_batch_no(
        backlog.select("bronze_id", is_valid().alias("is_valid")),
        "bronze_id",
        batch_size,
    )
    row_lineage = batched.join(inserted_ids.hint("merge"), "bronze_id", "left")
    return row_lineage.groupBy("batch_no").agg(
        F.min("bronze_id").alias("first_bronze_id"),
        F.max("bronze_id").alias("bookmark_after"),
        count("*").alias("rows_in"),
        count_if(~col("is_valid")).alias("rows_invalid"),
        count("silver_id").alias("rows_added"),
        count_if(col("is_valid") & isnull("silver_id")).alias("rows_duplicate"),
    )
