"""Collect job and stage metrics from Spark's status tracker and status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    stages: list = field(default_factory=list)

    @property
    def shuffled_bytes(self) -> int:
        return sum(stage.shuffleWriteBytes() for stage in self.stages)

    @property
    def most_rows_per_task(self) -> float:
        """Return the highest per-stage average of shuffle records read per task."""
        return max(
            stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            for stage in self.stages
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for jobs started in the block. Metrics are populated only after the block exits."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    metrics.jobs = len(job_ids)
    # Spark may not retain information for skipped stages.
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    )
    metrics.stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
