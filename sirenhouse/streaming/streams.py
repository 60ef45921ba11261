"""Streaming writers. Each takes a streaming DataFrame and returns a DataStreamWriter that is not yet started.

The caller sets the trigger and checkpoint location. Spark may reprocess a micro-batch after a failure; every
writer here is idempotent, because it skips or replaces what the earlier attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from sirenhouse.functions.records import error_type, fingerprint
from sirenhouse.functions.times import hour_start, to_microseconds
from sirenhouse.operators.joins import hash_bucket
from sirenhouse.operators.spans import IdRange
from sirenhouse.plans.bronze import load_bronze, delivery_run_id
from sirenhouse.plans.gold import stage_star
from sirenhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from sirenhouse.plans.runner import load_lines
from sirenhouse.plans.silver import stage_silver
from sirenhouse.plans.summary import DAILY_GROUP_KEYS, aggregate_daily_totals
from sirenhouse.sources.landing import delivery_of_part, scan_lines
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import (
    ERROR_COUNTS,
    HOURLY_REJECTS,
    LIVE_TOTALS,
    RUN_AUDIT,
    Table,
)

# Approximate input limit per micro-batch when processing a backlog, since each batch is cached while it is written.
BATCH_BYTES = 8 * 1024**3
# Alert if an hour's reject rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 20
# Number of salt buckets that a record's duplicates are spread over in the first deduplication pass.
DEDUPE_SALTS = 1024


def read_landing_stream(
    spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files in `landing`, about `batch_bytes` per micro-batch. Files must appear atomically."""
    return scan_lines(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes), landing
    )


def warehouse_writer(
    warehouse: Warehouse,
    lines: DataFrame,
    stream_id: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    landing: str | None = None,
) -> DataStreamWriter:
    """Load each newly landed file through all three layers, with run audit and step log. See `bronze_writer`."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_lines(
            warehouse,
            _expand_to_whole_files(warehouse, batch_df, stream_id),
            options,
            stream_id,
            landing,
        )

    return lines.writeStream.foreachBatch(process_batch)


def bronze_writer(
    warehouse: Warehouse, lines: DataFrame, stream_id: str, landing: str | None = None
) -> DataStreamWriter:
    """Append each newly landed file (see `read_landing_stream`) to the raw table, exactly once per `stream_id`.

    If `landing` is set, each batch also audits files in that folder that the streaming source cannot see.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_bronze(
            warehouse,
            _expand_to_whole_files(warehouse, batch_df, stream_id),
            stream_id,
            landing=landing,
        )
        warehouse.compact()

    return lines.writeStream.foreachBatch(process_batch)


def silver_writer(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Load raw rows into silver. Deduplicating against the clean table catches duplicates however late they arrive."""
    return _build_commit_writer(
        warehouse,
        raw,
        lambda df: stage_silver(warehouse, df, IdRange.of(df, "bronze_id")),
    )


def gold_writer(warehouse: Warehouse, clean: DataFrame) -> DataStreamWriter:
    """Publish clean rows to gold: first the dates and dimension members that a batch references, then its facts."""
    return _build_commit_writer(
        warehouse,
        clean,
        lambda df: stage_star(warehouse, df, IdRange.of(df, "silver_id")),
    )


def daily_totals_writer(warehouse: Warehouse, clean: DataFrame) -> DataStreamWriter:
    """Maintain totals per incident date and county across all runs.

    There is deliberately no watermark: incidents are reported months late, and a single placeholder date in
    2099 would cause every subsequent row to be dropped as late. The state has one entry per date and county.
    """
    totals_df = aggregate_daily_totals(
        clean, also=[F.max("load_utc").alias("last_load_utc")]
    )
    return _build_upsert_writer(warehouse, LIVE_TOTALS, totals_df, DAILY_GROUP_KEYS)


def reject_monitor_writer(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain row and reject counts per load hour, flagging high reject rates. The state has one entry per hour."""
    validated_df = raw.select(
        hour_start("load_utc").alias("load_hour"), error_type().alias("error_type")
    )
    row_count = count("*")
    reject_count = count("error_type")
    hourly_df = validated_df.groupBy("load_hour").agg(
        row_count.alias("rows_in"),
        *(
            count_if(col("error_type") == error).alias(column)
            for error, column in ERROR_COUNTS.items()
        ),
        (reject_count / row_count).alias("reject_rate"),
        (reject_count * ALERT_RATE_DENOMINATOR > row_count).alias("alert"),
    )
    return _build_upsert_writer(warehouse, HOURLY_REJECTS, hourly_df, ["load_hour"])


def drop_recent_duplicates(
    raw: DataFrame, watermark_delay: str = "7 days"
) -> DataFrame:
    """Add `record_hash` to raw rows and deduplicate on it within `watermark_delay` of load time.

    Older hashes are evicted, so the state does not grow with history; a much later duplicate is emitted again
    and left to the silver load. Rows must arrive in load-time order, to within `watermark_delay`. Start the
    stream with `LARGE_STATE_SETTINGS`.

    Streaming deduplication has no map-side combine. To limit skew, a first pass on hash and salt reduces the
    duplicates of a hot key before they are shuffled to a single task.
    """
    hashed_df = raw.withColumns(
        {
            "record_hash": fingerprint(),
            "_salt": hash_bucket(["bronze_id"], DEDUPE_SALTS),
            # Only differences in this event time matter. It is timezone-independent and never behind the initial watermark.
            "_clock": timestamp_micros(to_microseconds("load_utc") + 1000),
        }
    )
    return (
        hashed_df.withWatermark("_clock", watermark_delay)
        .dropDuplicatesWithinWatermark(["record_hash", "_salt"])
        .dropDuplicatesWithinWatermark(["record_hash"])
        .drop("_salt", "_clock")
    )


def _expand_to_whole_files(
    warehouse: Warehouse, batch_df: DataFrame, stream_id: str
) -> DataFrame:
    """Add the remaining parts of any multipart file that is only partly in `batch_df`.

    The whole file is thus loaded with its first part. Later batches skip its other parts, as its run is already recorded.
    """
    loaded_runs_df = warehouse.read(RUN_AUDIT).filter(isnotnull("rows_bronze"))
    parts_df = (
        batch_df.select("path")
        .distinct()
        .withColumn("delivery", delivery_of_part())
        .dropna()
    )
    # Safe to collect: one row per file, and the batch size is bounded.
    new_parts = (
        parts_df.withColumn("run_id", delivery_run_id(stream_id))
        .join(loaded_runs_df, "run_id", "left_anti")
        .collect()
    )
    if not new_parts:
        return batch_df
    deliveries = {part.delivery for part in new_parts}
    folders = sorted({unquote(delivery).rpartition("/")[0] for delivery in deliveries})
    landed_df = scan_lines(batch_df.sparkSession.read, folders)
    if len(landed_df.inputFiles()) == len(new_parts):
        return batch_df
    is_missing = delivery_of_part().isin(deliveries) & ~col("path").isin(
        [part.path for part in new_parts]
    )
    return batch_df.unionByName(landed_df.filter(is_missing))


def _build_upsert_writer(
    warehouse: Warehouse, table: Table, totals_df: DataFrame, keys: Sequence[str]
) -> DataStreamWriter:
    writer = _build_commit_writer(
        warehouse,
        totals_df,
        lambda updates_df: [warehouse.stage_upsert(table, updates_df, keys)],
    )
    return writer.outputMode("update")


def _build_commit_writer(
    warehouse: Warehouse,
    stream_df: DataFrame,
    stage_changes: Callable[[DataFrame], Sequence[StagedChange]],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            warehouse.commit(*stage_changes(batch_df))
        finally:
            batch_df.unpersist()
        warehouse.compact()

    return stream_df.writeStream.foreachBatch(process_batch)
