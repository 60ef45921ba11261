"""Replay stored tables through the streaming queries in a sandbox.

Each job takes (spark, location). The whole table is delivered in batches; the query stops after each one and resumes
from its checkpoint, like a scheduled stream. The job returns the stream's final stored output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, size
from pyspark.sql.streaming import DataStreamWriter

from sirenhouse import feed
from sirenhouse.functions.times import to_whole_seconds
from sirenhouse.jobs.file_loads import reconcile_runs
from sirenhouse.jobs.gold_loads import denormalize_facts
from sirenhouse.operators.ordering import with_position
from sirenhouse.operators.sizes import estimate_partition_count, estimate_size_bytes
from sirenhouse.scratch import materialize_observed, scratch_folder
from sirenhouse.session import (
    LARGE_STATE_SETTINGS,
    LISTING_TASKS_SETTING,
    using_settings,
)
from sirenhouse.sources.folders import Folders
from sirenhouse.sources.landing import land_files
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.streaming import streams
from sirenhouse.tables import CLEAN, FACT, FEED_LINES, HOURLY_REJECTS, LIVE_TOTALS, RAW

MIN_REPLAY_BATCHES = 3
# Stored input bytes per state partition, for tables too small to fill the session's shuffle partitions.
PARTITION_BYTES = 16 * 1024 * 1024


def stream_warehouse_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream the `feed_lines` files through all layers as they land, and reconcile each file's row counts."""
    warehouse = Warehouse.sandbox(spark)
    _replay_files(
        spark,
        location,
        partial(streams.warehouse_writer, warehouse, stream_id=str(uuid4())),
    )
    return reconcile_runs(warehouse)


def stream_bronze_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Stream the `feed_lines` files from a landing folder in two batches, and return the raw table."""
    warehouse = Warehouse.sandbox(spark)
    _replay_files(
        spark,
        location,
        partial(streams.bronze_writer, warehouse, stream_id=str(uuid4())),
    )
    return warehouse.read(RAW).select(
        "file_name", "source_row_num", "run_id", *feed.RAW_FIELDS
    )


def stream_silver_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream the raw table into empty silver tables; return the clean table, which matches a single batch load."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        Warehouse.open(spark, location).read(RAW),
        col("bronze_id"),
        partial(streams.silver_writer, warehouse),
    )
    lineage_columns = ("bronze_id", "run_id", "file_name", "source_row_num")
    return warehouse.read(CLEAN).select(
        "record_hash", *lineage_columns, *feed.TYPED_COLUMNS
    )


def stream_gold_publish(spark: SparkSession, location: str) -> DataFrame:
    """Stream the clean table into an empty star schema, and return the denormalized facts."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        Warehouse.open(spark, location).read(CLEAN),
        col("silver_id"),
        partial(streams.gold_writer, warehouse),
    )
    return denormalize_facts(warehouse, warehouse.read(FACT))


def stream_daily_summary(spark: SparkSession, location: str) -> DataFrame:
    """Stream the clean table into live daily county totals, and return them."""
    warehouse = Warehouse.sandbox(spark)
    input_columns = (
        "silver_id",
        "load_utc",
        "incident_dttm",
        "incident_county",
        *feed.FLAG_FIELDS,
    )
    clean_df = Warehouse.open(spark, location).read(CLEAN).select(*input_columns)
    replay(clean_df, col("silver_id"), partial(streams.daily_totals_writer, warehouse))
    return warehouse.read(LIVE_TOTALS)


def stream_reject_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Stream the raw table into reject counts and alerts per load hour, and return them."""
    warehouse = Warehouse.sandbox(spark)
    raw_df = (
        Warehouse.open(spark, location)
        .read(RAW)
        .select("bronze_id", "load_utc", *feed.RULE_FIELDS.values())
    )
    replay(raw_df, col("bronze_id"), partial(streams.reject_monitor_writer, warehouse))
    return warehouse.read(HOURLY_REJECTS)


def stream_recent_dedupe(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the streamed raw table within a 7-day watermark, and return the output row count per hash."""
    output_path = scratch_folder(spark, "passed")

    def build_writer(raw_df: DataFrame) -> DataStreamWriter:
        return (
            streams.drop_recent_duplicates(raw_df)
            .writeStream.format("parquet")
            .option("path", output_path)
        )

    with using_settings(spark, LARGE_STATE_SETTINGS):
        replay(
            Warehouse.open(spark, location).read(RAW),
            to_whole_seconds("load_utc"),
            build_writer,
        )
    deduplicated_df = spark.read.schema("record_hash STRING").parquet(output_path)
    return deduplicated_df.groupBy("record_hash").agg(count("*").alias("times_passed"))


def replay(
    rows: DataFrame, order_key: Column, writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay all `rows` through a stream in size-bounded batches, split into ascending ranges of the integer `order_key`."""
    spark = rows.sparkSession
    num_batches = max(
        MIN_REPLAY_BATCHES, math.ceil(estimate_size_bytes(rows) / streams.BATCH_BYTES)
    )
    quantiles = [batch_index / num_batches for batch_index in range(1, num_batches)]
    boundaries = (
        rows.select(
            percentile_approx(order_key, quantiles, accuracy=32 * num_batches)
        ).first()[0]
        or []
    )
    batch_index = size(
        F.filter(
            lit(boundaries).cast("array<long>"), lambda boundary: order_key > boundary
        )
    )

    # The file source ignores folders starting with an underscore, so staged batches stay hidden until moved.
    source_dir = Folders(spark, scratch_folder(spark, "inbox"))
    rows.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
        f"{source_dir.root}/_waiting"
    )
    staged_partitions = sorted(
        (name for name in source_dir.names("_waiting") if name.startswith("wave=")),
        key=len,
    )
    deliveries = [
        partial(source_dir.rename, f"_waiting/{name}", name.replace("=", "-"))
        for name in staged_partitions
    ]

    stream_df = (
        spark.readStream.schema(rows.schema)
        .option("recursiveFileLookup", True)
        .parquet(source_dir.root)
    )
    with using_settings(spark, _state_partition_settings(rows)):
        _run_replay_batches(
            spark, deliveries or [lambda: None], lambda: writer(stream_df)
        )


def _state_partition_settings(rows: DataFrame) -> dict[str, str]:
    """Size state partitions to the input: AQE cannot coalesce them, and even empty ones write files every batch."""
    config_key = "spark.sql.shuffle.partitions"
    return {
        config_key: str(
            min(
                estimate_partition_count(rows, PARTITION_BYTES),
                int(rows.sparkSession.conf.get(config_key)),
            )
        )
    }


def _replay_files(
    spark: SparkSession, location: str, writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Land all `feed_lines` files in two batches of whole files, ordered by name, and stream their lines."""
    landing_dir = scratch_folder(spark, "landing")
    lines_df = Warehouse.open(spark, location).read(FEED_LINES)
    file_names_df, metrics = materialize_observed(
        lines_df.select("file_name").distinct()
    )
    median_file = (
        with_position(file_names_df, "file_name")
        .filter(col("position") == metrics["rows"] // 2 + 1)
        .first()
    )
    in_first_batch = col("file_name") < (median_file.file_name if median_file else "")
    deliveries = [
        partial(land_files, lines_df.filter(in_batch), landing_dir)
        for in_batch in (in_first_batch, ~in_first_batch)
    ]
    with using_settings(
        spark, {LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
    ):
        _run_replay_batches(
            spark,
            deliveries,
            lambda: writer(streams.read_landing_stream(spark, landing_dir)),
        )


def _run_replay_batches(
    spark: SparkSession,
    waves: Iterable[Callable[[], None]],
    writer: Callable[[], DataStreamWriter],
) -> None:
    """Call each of `waves` to deliver a batch, then run the query from a shared checkpoint until it catches up."""
    checkpoint_dir = scratch_folder(spark, "checkpoint")
    for deliver_batch in waves:
        deliver_batch()
        writer().option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
