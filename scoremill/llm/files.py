"""Read and write binary files directly from Spark tasks, on any shared filesystem that Arrow can open by URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from scoremill.llm.workers import map_records
from scoremill.scratch import MaterializedSteps, materialize
from scoremill.sources.folders import Folder

WRITE_BUFFER_BYTES = 2**20
# Byte ranges that start in the same file split are read by the same task.
READ_SPLIT_BYTES = 4 * 2**20


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI. A non-empty folder raises ``FileExistsError`` and is left unchanged."""
    folder = Folder(spark, path)
    uri = folder.create()
    if folder.last_matching("*"):
        raise FileExistsError(f"{path} is not empty")
    return uri


@contextmanager
def drafted(folder: str) -> Iterator[tuple[pa.NativeFile, str]]:
    """Open a new hidden staging file and yield its output stream and its name, for use with :func:`publish`."""
    fs, path = FileSystem.from_uri(folder)
    staging_name = f".{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        f"{path}/{staging_name}", compression=None, buffer_size=WRITE_BUFFER_BYTES
    ) as file:
        yield file, staging_name


def publish(steps: MaterializedSteps, drafts: DataFrame, folder: str) -> DataFrame:
    """Materialize ``drafts``, then commit each row's staging file by renaming it from ``draft`` to ``name``.

    Spark keeps the rows of only one attempt per task. A file from an attempt that lost its executor, and may have
    processed only part of its input, therefore stays hidden no matter when that attempt finishes.
    """
    schema = drafts.drop("draft").schema.simpleString()
    return materialize(
        map_records(steps.store(drafts), _rename_staged_files, schema, folder=folder)
    )


def _rename_staged_files(drafts: Iterable[dict], folder: str) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(folder)
    for record in drafts:
        if not fs.get_file_info(f"{path}/{record['name']}").is_file:
            fs.move(f"{path}/{record['draft']}", f"{path}/{record['name']}")
        yield record


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if offset < 0 or offset + length > file.size():
        raise ValueError(f"the file has no {length} bytes at offset {offset}")
    return file.read_at(length, offset)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return a ``path`` column with the URI of each file in a folder that matches a glob pattern."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select(col("_metadata.file_path").alias("path"))


def partition_read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Repartition by file split and sort by ``path`` and ``offset``, so tasks share large files and read sequentially."""
    # Set the partition count explicitly, or AQE would coalesce partitions based on the small size of these rows.
    n_partitions = int(ranges_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_index = floor(col("offset") / READ_SPLIT_BYTES)
    return ranges_df.repartition(
        n_partitions, "path", split_index
    ).sortWithinPartitions("path", "offset")
