"""Spark helpers for model fitting: bounded stratified sampling and fixed-size array aggregation."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    create_map,
    lit,
    sort_array,
    xxhash64,
)

from sirenhouse.scratch import materialize

CELL_SCHEMA = "cell long, amount double"


def sample_per_label(df: DataFrame, value_column: str, limit: int) -> DataFrame:
    """Sample up to `limit` distinct values per `label`, keeping those with the smallest hash (returned as `lot`).

    The sample is independent of partitioning, and duplicates count once. Only hashes are shuffled to find each
    label's threshold, and then only the sampled values. Labels are model classes, so their cardinality is low.
    """
    candidates = df.select("label", value_column, xxhash64(value_column).alias("lot"))
    hashes = materialize(candidates.select("label", "lot").distinct())
    counts = hashes.groupBy("label").count().collect()
    if any(count > limit for _, count in counts):
        # Hashes are uniform, so prefilter by expected rank. Only a label's lowest hashes are collected in one task.
        expected_rank = (col("lot") / 2.0**64 + 0.5) * _lookup_by_label(counts)
        lowest_hashes = F.slice(sort_array(collect_list("lot")), 1, limit)
        thresholds = (
            hashes.filter(expected_rank <= 2 * limit + 100)
            .groupBy("label")
            .agg(array_max(lowest_hashes))
        )
        candidates = candidates.filter(
            col("lot") <= _lookup_by_label(thresholds.collect())
        )
    return candidates.dropDuplicates(["label", "lot"])


def _lookup_by_label(pairs: list[Row]) -> Column:
    return create_map(*map(lit, chain.from_iterable(pairs)))[col("label")]


def to_sparse_cells(values: np.ndarray) -> pa.RecordBatch:
    """Convert a task's array to sparse CELL_SCHEMA rows, omitting zeros."""
    nonzero_indices = np.flatnonzero(values)
    return pa.record_batch(
        {
            "cell": nonzero_indices,
            "amount": values.ravel()[nonzero_indices].astype(float),
        }
    )


def sum_sparse_cells(partial_sums: DataFrame, *shape: int) -> np.ndarray:
    """Sum the per-task sparse arrays in Spark, so the driver collects only one array of the given `shape`."""
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(shape)
    total.flat[np.asarray(sums["cell"])] = np.asarray(sums["amount"])
    return total
