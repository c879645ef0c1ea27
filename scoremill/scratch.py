"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scoremill.session import temporary_setting
from scoremill.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# For megabyte-sized rows. Readers hold a whole row group in memory, so the writer must check its size early.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scoremill-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/scoremill/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    options: Mapping[str, str] | None = None,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new folder; return the reloaded DataFrame and the metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    (
        rows.observe(observation, *metric_columns) if metric_columns else rows
    ).write.options(**options or {}).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), (
        observation.get if metric_columns else {}
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute metrics in the same pass, e.g. for a convergence check."""
    return write_with_metrics(
        rows, new_scratch_path(rows.sparkSession, "step"), **metrics
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write and reload ``rows`` to truncate lineage and give Spark accurate size statistics for join planning."""
    return materialize_with_metrics(rows)[0]


class MaterializedSteps:
    """Storage for one computation's intermediate results, yielded by :func:`temporary_steps`."""

    def __init__(self, folder: str):
        self._folder = folder

    def store(self, rows: DataFrame, *, bulky: bool = False) -> DataFrame:
        """Like :func:`materialize`. Set ``bulky`` for rows with large arrays or binary values."""
        return self.store_measured(rows, bulky=bulky)[0]

    def store_measured(
        self, rows: DataFrame, /, *, bulky: bool = False, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`."""
        options = LARGE_ROW_WRITE_OPTIONS if bulky else None
        return write_with_metrics(
            rows, f"{self._folder}/{uuid.uuid4().hex}", options, **metrics
        )

    def store_records(self, rdd: RDD) -> RDD:
        """Like :meth:`store`, for an RDD of large Python objects."""
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        rdd.saveAsPickleFile(folder, batchSize=1)
        return rdd.context.pickleFile(folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[MaterializedSteps]:
    """Yield scratch storage that is deleted on exit. Use :func:`materialize` for results that must outlive the block.

    Inside the block, Spark deletes each step's shuffle files as soon as the step is materialized.
    """
    with (
        temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"),
        Folder(spark, _get_application_folder(spark)).temporary_subfolder() as folder,
    ):
        yield MaterializedSteps(folder)
