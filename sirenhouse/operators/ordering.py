"""Ranks, running totals, quantiles and surrogate keys, computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from sirenhouse.operators.joins import hash_bucket
from sirenhouse.scratch import materialize

# A block of consecutive integers holds at most 2 ** BLOCK_BITS distinct values.
BLOCK_BITS = 18
# Number of hash buckets in which surrogate keys are generated in parallel.
SURROGATE_KEY_BUCKETS = 1024


def integer_block(value: Column | str) -> Column:
    """Return the block number of an integer. Block numbers are non-decreasing in `value`."""
    return shiftright(value, BLOCK_BITS)


def top_rows(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, ordered by `order_by` and numbered from 1 in `rank_column`.

    Spark applies a limit on `row_number` in every task before the shuffle (a partial WindowGroupLimit), so each
    task shuffles at most `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def with_position(df: DataFrame, order_by: str, weight: str | None = None) -> DataFrame:
    """Add `position`, a global 1-based row number over the unique column `order_by`, whatever its distribution.

    With `weight`, each row advances the position by that column instead of by 1.

    Each task numbers one sorted range partition. The partitions are materialized first, because Spark resamples
    their bounds for every action.
    """
    counters = {
        "_range": spark_partition_id(),
        "_counter": monotonically_increasing_id(),
    }
    numbered = materialize(
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumns(counters)
    )
    if weight:
        numbered = numbered.withColumn(
            "_counter",
            F.sum(weight).over(Window.partitionBy("_range").orderBy("_counter")),
        )

    # One row per shuffle partition, which bounds both the window and the broadcast.
    partition_stats = numbered.groupBy("_range").agg(
        F.sum(weight or lit(1)).alias("rows"), F.max("_counter").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (cumulative_rows - col("last")).alias("_offset")
    )
    return (
        numbered.join(broadcast(offsets), "_range")
        .withColumn("position", col("_counter") + col("_offset"))
        .drop("_range", "_counter", "_offset")
    )


def running_total(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: str,
    block: Column,
    value_column: str,
) -> DataFrame:
    """Add `running`, the cumulative sum of `value_column` per group ordered by `order_by`, and the group's `total`.

    `block` must be non-decreasing in `order_by` and split each group into chunks that fit in a task. Rows are summed
    within their block, and only one subtotal per block enters the group-wide window. Rows that tie on `order_by`
    get the same sum. Group keys may be null.
    """
    with_blocks = df.withColumn(
        "_block", struct(struct(*group_keys).alias("group"), block.alias("number"))
    )
    subtotals = with_blocks.groupBy("_block").agg(F.sum(value_column).alias("subtotal"))
    group_window = Window.partitionBy("_block.group")
    offsets = subtotals.select(
        "_block",
        (
            F.sum("subtotal").over(group_window.orderBy("_block.number"))
            - col("subtotal")
        ).alias("_before"),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    return (
        with_blocks.withColumn(
            "_within",
            F.sum(value_column).over(Window.partitionBy("_block").orderBy(order_by)),
        )
        .join(offsets.hint("merge"), "_block")
        .withColumn("running", col("_before") + col("_within"))
        .drop("_block", "_before", "_within")
    )


def exact_quantiles(
    histogram: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact percentiles per group: the smallest value with at least that percentage of rows at or below it.

    `histogram` has one row per group and integer value, with its row count in `weight`. A null value must have
    weight 0. `extra_aggs` are additional aggregates over the histogram.
    """
    cumulative = running_total(
        histogram, group_keys, value_column, integer_block(value_column), "weight"
    )
    quantiles = [
        F.min(
            when(col("running") * 100 >= col("total") * percentile, col(value_column))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*group_keys).agg(*quantiles, *extra_aggs)


def with_surrogate_keys(
    df: DataFrame, identity: Sequence[str], name: str, above: int = 0
) -> DataFrame:
    """Assign each row a unique surrogate key greater than `above`. `identity` must uniquely identify each row.

    Rows are numbered within hash buckets, and the buckets' sequences are interleaved. The keys have gaps, but need
    no global sort and are deterministic, so a recomputed task assigns the same ones.
    """
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("_counter").orderBy(*identity))
        .cast("long")
        - 1
    )
    return (
        df.withColumn("_counter", hash_bucket(identity, SURROGATE_KEY_BUCKETS))
        .withColumn(
            name,
            index_in_bucket * SURROGATE_KEY_BUCKETS + col("_counter") + (above + 1),
        )
        .drop("_counter")
    )
