"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise RuntimeError otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sirenhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/sirenhouse/{prefix}-{uuid4().hex}"


def write_observed(rows: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write Parquet to a new `path`. Return `metrics` and the row count (as `rows`), observed in the same pass."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    rows.observe(observation, *metric_cols).write.parquet(path)
    return observation.get


def materialize_observed(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with the metrics from `write_observed`."""
    path = scratch_folder(rows.sparkSession, "step")
    observed_metrics = write_observed(rows, path, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observed_metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, truncating lineage and providing size statistics."""
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
