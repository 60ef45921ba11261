"""DataFrame size estimates for choosing broadcast joins and partition counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from sirenhouse.operators.frames import union_all

# Session config key for the maximum uncompressed size of a broadcast table, in bytes.
BROADCAST_LIMIT_SETTING = "spark.sirenhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Approximate bounds on the ratio of in-memory size to Parquet file size.
MIN_EXPANSION_FACTOR = 8
MAX_EXPANSION_FACTOR = 256
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)

# Maximum size of a Parquet row group, which cannot be split across tasks. Tiny inputs are not worth repartitioning.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_REPARTITION_BYTES = 2 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on its source files, without scanning them."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_partition_count(df: DataFrame, bytes_per_partition: int) -> int:
    """Return a partition count targeting `bytes_per_partition` on-disk bytes, with at least one partition per core."""
    return max(
        estimate_size_bytes(df) // bytes_per_partition,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def ensure_parallelism(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan, if needed, before work that costs several times as much, such as parsing or hashing.

    Shuffles only if `df` has so few row groups that three quarters of the cores would be idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_threshold = cores // 4
    if (
        not MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        <= partition_threshold * ROW_GROUP_BYTES
    ):
        return df
    nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(cores, id_column)
        if nonempty_partitions <= partition_threshold
        else df
    )


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast limit."""
    return which_fit_broadcast([df])[0]


def which_fit_broadcast(dfs: Sequence[DataFrame]) -> list[bool]:
    """Return whether each DataFrame is within the broadcast limit, running at most one Spark job.

    File sizes are enough to rule out a large table or accept a small one with only fixed-width columns. Strings can
    compress to almost nothing, so all other tables are measured, using each row's JSON length to approximate the
    size of its hash table entry.
    """
    sizes, size_queries = {}, []
    for index, df in enumerate(dfs):
        limit = broadcast_limit(df.sparkSession)
        disk_bytes = estimate_size_bytes(df)
        sizes[index] = disk_bytes * MIN_EXPANSION_FACTOR
        has_fixed_width = all(
            isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema
        )
        if sizes[index] <= limit and not (
            has_fixed_width and disk_bytes * MAX_EXPANSION_FACTOR <= limit
        ):
            json_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
            size_queries.append(
                df.agg(lit(index).alias("number"), json_bytes.alias("bytes"))
            )
    if size_queries:
        sizes.update(union_all(size_queries).collect())
    return [size <= limit for size in sizes.values()]


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast limit, or a sort-merge join hint otherwise.

    The hint is needed because Spark badly underestimates the size of a narrow projection of a wide table.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")
