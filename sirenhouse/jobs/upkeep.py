"""Maintenance jobs that archive raw rows and process the per-run requests in `run_requests`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    min_by,
)

from sirenhouse import feed
from sirenhouse.functions.records import fingerprint
from sirenhouse.functions.times import month_start
from sirenhouse.operators.frames import union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.plans.archive import ARCHIVE_JOB, archive_raw_rows
from sirenhouse.plans.bookmark import read_bookmarks
from sirenhouse.plans.single_runs import (
    lay_out_by_run,
    look_up_runs,
    requested_runs,
    withdraw_runs,
)
from sirenhouse.plans.summary import (
    DAILY_GROUP_KEYS,
    stage_fact_summary,
    stage_full_summary,
    summarise_runs,
)
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import read_star
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    DIM_LOOKUP,
    FACT,
    LAYER_TABLES,
    LOAD_BOOKMARKS,
    RAW,
    RAW_ARCHIVE,
    REJECT,
    RUN_REQUESTS,
)


def raw_archive(spark: SparkSession, location: str) -> DataFrame:
    """Move the processed raw rows to the monthly archive; read back and return every row of both tables."""
    warehouse = Warehouse.sandbox(spark, location, (RAW, RAW_ARCHIVE, LOAD_BOOKMARKS))
    outcomes = archive_raw_rows(warehouse)
    stored_rows = union_all(
        warehouse.read(table).select(
            lit(table_label).alias("place"),
            "bronze_id",
            "run_id",
            "source_row_num",
            month_start("load_utc").alias("load_month"),
            fingerprint().alias("record_hash"),
            sum(isnull(field).cast("int") for field in feed.RAW_FIELDS).alias(
                "null_fields"
            ),
            length(concat_ws("", *feed.RAW_FIELDS)).cast("long").alias("raw_length"),
        )
        for table_label, table in {"ARCHIVE": RAW_ARCHIVE, "RAW": RAW}.items()
    )
    return stored_rows.join(outcomes.hint("merge"), "bronze_id", "left").select(
        *stored_rows.columns,
        coalesce("outcome", lit("UNTOUCHED")).alias("outcome"),
        lit(read_bookmarks(warehouse).get(ARCHIVE_JOB, 0))
        .cast("long")
        .alias("archive_mark"),
    )


def run_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Store the layers by run, and report each layer's contents for the runs with an INSPECT request."""
    warehouse = Warehouse.sandbox(
        spark, location, (RAW, CLEAN, REJECT, FACT, RUN_REQUESTS)
    )
    warehouse.commit(stage_full_summary(warehouse, warehouse.read(CLEAN)))
    lay_out_by_run(warehouse)
    return look_up_runs(warehouse, requested_runs(warehouse, "INSPECT"))


def run_summary_rebuild(spark: SparkSession, location: str) -> DataFrame:
    """Summarise the published facts, then recompute the requested runs from clean rows; return old and new totals."""
    warehouse = Warehouse.sandbox(
        spark, location, (CLEAN, FACT, DIM_LOOKUP, RUN_REQUESTS)
    )
    warehouse.commit(stage_fact_summary(warehouse))
    totals_before = warehouse.read(DAILY_SUMMARY).select(
        "run_id", *DAILY_GROUP_KEYS, col("total_incidents").alias("total_before")
    )
    runs_to_rebuild = requested_runs(warehouse, "SUMMARISE")
    summarise_runs(warehouse, runs_to_rebuild)

    summary = (
        warehouse.read(DAILY_SUMMARY)
        .drop("load_utc")
        .withColumn("run", lower("run_id"))
    )
    flagged = join_lookup(
        summary,
        runs_to_rebuild.toDF("run").withColumn("rebuilt", lit(True)),
        ["run"],
        spread_by=DAILY_GROUP_KEYS,
    )
    return (
        flagged.drop("run")
        .fillna({"rebuilt": False})
        .join(totals_before, ["run_id", *DAILY_GROUP_KEYS], "left")
    )


def run_withdrawal(spark: SparkSession, location: str) -> DataFrame:
    """Withdraw the requested runs; return each removed row with its successor (same record hash), if any."""
    warehouse = Warehouse.sandbox(
        spark, location, (*LAYER_TABLES, RAW_ARCHIVE, RUN_REQUESTS)
    )
    layer_names = {CLEAN: "CLEAN", REJECT: "REJECT", FACT: "FACT"}
    removed_rows = union_all(
        df.withColumns(
            {"layer": lit(layer_names[table]), "removed_id": col(table.id_column)}
        )
        for table, df in withdraw_runs(
            warehouse, requested_runs(warehouse, "WITHDRAW")
        ).items()
    )
    removed_rows = materialize(
        removed_rows.select("layer", "removed_id", "run_id", "record_hash")
    )

    facts = read_star(warehouse, "incident_county").withColumnRenamed(
        "source_row_number", "source_row_num"
    )
    successor_aliases = {
        "run_id": "successor_run_id",
        "source_row_num": "successor_row_num",
        "incident_county": "successor_county",
    }
    current_rows = union_all(
        df.select(
            lit(layer_names[table]).alias("layer"),
            "record_hash",
            col(table.id_column).alias("id"),
            *successor_aliases,
        )
        for table, df in {CLEAN: warehouse.read(CLEAN), FACT: facts}.items()
    )
    join_keys = ["layer", "record_hash"]
    successors = (
        join_lookup(
            current_rows,
            removed_rows.select(*join_keys).distinct(),
            join_keys,
            spread_by=["id"],
            how="left_semi",
        )
        .groupBy(*join_keys)
        .agg(
            *(
                min_by(column, "id").alias(alias)
                for column, alias in successor_aliases.items()
            )
        )
    )
    with_successors = join_lookup(
        removed_rows, materialize(successors), join_keys, spread_by=["removed_id"]
    )
    return with_successors.select(*removed_rows.columns, *successor_aliases.values())
