"""Bookmarks (high-water marks) that track the silver load's progress through the raw table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, explode, lit, sequence

from sirenhouse.functions.times import utc_now
from sirenhouse.operators.frames import single_row_df
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import LOAD_BOOKMARKS, RAW

SILVER_JOB = "ems_silver_gold"


def read_bookmarks(warehouse: Warehouse) -> dict[str, int]:
    """Return the highest fully processed raw id for each job. The silver bookmark is 0 before the first load."""
    rows = (
        warehouse.read(LOAD_BOOKMARKS).collect()
        if warehouse.pieces(LOAD_BOOKMARKS)
        else []
    )
    return {SILVER_JOB: 0} | {row.job_name: row.last_bronze_id for row in rows}


def read_bookmark(warehouse: Warehouse) -> int:
    return read_bookmarks(warehouse)[SILVER_JOB]


def read_increment(warehouse: Warehouse) -> DataFrame:
    """Return the raw rows that the silver load has not yet processed."""
    return warehouse.read_above(RAW, read_bookmark(warehouse))


def stage_bookmark(
    warehouse: Warehouse, bronze_id: int, job: str = SILVER_JOB
) -> StagedChange:
    """Stage a bookmark update for `job`, preserving the other jobs' bookmarks (one row per job)."""
    bookmark = single_row_df(
        warehouse.spark, job_name=job, last_bronze_id=bronze_id, updated_utc=utc_now()
    )
    other_jobs = warehouse.read(LOAD_BOOKMARKS).filter(col("job_name") != job)
    return warehouse.stage_replace(
        LOAD_BOOKMARKS, other_jobs.unionByName(bookmark).coalesce(1)
    )


def stage_bookmarks(
    warehouse: Warehouse, bronze_ids: Sequence[int]
) -> Mapping[int, StagedChange]:
    """Stage a silver bookmark update for each batch, keyed by 1-based batch number.

    `bronze_ids` holds the last id of each batch. Pass each change through `rebase_bookmark` before committing it.
    """
    batch_no = explode(sequence(lit(1), lit(len(bronze_ids))))
    bookmarks = single_row_df(
        warehouse.spark, job_name=SILVER_JOB, updated_utc=utc_now(), batch_no=batch_no
    )
    updated = bookmarks.withColumn(
        "last_bronze_id", element_at(lit(list(bronze_ids)), col("batch_no"))
    )
    other_jobs = (
        warehouse.read(LOAD_BOOKMARKS)
        .filter(col("job_name") != SILVER_JOB)
        .withColumn("batch_no", batch_no)
    )
    return warehouse.stage_batches(LOAD_BOOKMARKS, other_jobs.unionByName(updated))


def rebase_bookmark(warehouse: Warehouse, bookmark: StagedChange) -> StagedChange:
    """Rebase a staged `bookmark` to replace the current bookmarks, which may have changed since it was staged."""
    return replace(bookmark, replaces=frozenset(warehouse.pieces(LOAD_BOOKMARKS)))
