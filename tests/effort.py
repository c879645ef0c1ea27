"""Spark job metrics collection for scalability tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Totals across all stages and per-task maximums, populated when the ``effort`` block exits."""

    tasks: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    collected_bytes: int = 0
    most_memory_bytes: int = 0
    most_shuffled_rows: int = 0


@contextmanager
def effort(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for the Spark jobs started inside the ``with`` block."""
    scala_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        scala_sc.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    gateway = spark.sparkContext._gateway
    max_quantile = gateway.new_array(gateway.jvm.double, 1)
    max_quantile[0] = 1.0
    metrics = JobMetrics()
    prior_job_ids = get_job_ids()
    yield metrics
    for stage_id in {
        sid
        for job_id in get_job_ids() - prior_job_ids
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.tasks += stage.numCompleteTasks()
            metrics.read_rows += stage.inputRecords()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.collected_bytes += stage.resultSize()
            summary = scala_sc.statusStore().taskSummary(
                stage_id, stage.attemptId(), max_quantile
            )
            if summary.isDefined():
                memory = summary.get().peakExecutionMemory()
                rows = summary.get().shuffleWriteMetrics().writeRecords()
                metrics.most_memory_bytes = max(
                    metrics.most_memory_bytes, int(memory.head())
                )
                metrics.most_shuffled_rows = max(
                    metrics.most_shuffled_rows, int(rows.head())
                )
