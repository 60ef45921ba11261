"""High-cardinality aggregations with a bounded number of groups per task.

Adaptive query execution sizes tasks by compressed bytes. Ids and timestamps take many times that space in a hash
table, so it would assign millions of groups to one task. These helpers size tasks by row count instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

from sirenhouse.scratch import materialize
from sirenhouse.session import using_settings

ROWS_PER_TASK = 200_000


def compute_with_bounded_tasks(summary: DataFrame, row_count: int) -> DataFrame:
    """Materialize a small `summary` of tables with up to `row_count` rows, or leave it lazy if they fit one task."""
    if row_count <= ROWS_PER_TASK:
        return summary
    settings = {
        "spark.sql.shuffle.partitions": str(
            _task_count_for_rows(summary.sparkSession, row_count)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(summary.sparkSession, settings):
        return materialize(summary)


def repartition_by_row_count(
    df: DataFrame, id_column: Column | str, row_count: int
) -> DataFrame:
    """Repartition `df` evenly based on its `row_count`, since a scan never splits a row group, however large."""
    return (
        df
        if row_count <= ROWS_PER_TASK
        else df.repartition(_task_count_for_rows(df.sparkSession, row_count), id_column)
    )


def _task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
