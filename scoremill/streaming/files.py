"""Continuous ingestion of CSV files from a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoremill.operators.joins import anti_join
from scoremill.session import limit_listing_parallelism
from scoremill.sources.csv_folder import MAX_FILES_PER_BATCH, inspect_files
from scoremill.sources.csv_inspection import SOURCE_FILE
from scoremill.sources.csv_loader import CsvLoader, read_ledger
from scoremill.sources.tables import Commit, Table
from scoremill.streaming.sinks import drain_stream

_WHOLE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, Spark ignores files more than a week older than the newest one, which could skip copied files.
_UNLIMITED_FILE_AGE = "36500d"


def ingest_files(
    table: Table, source_dir: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> None:
    """Append the records of all files that have arrived since the last run.

    Spark's file source discovers new files. Each micro-batch is then parsed by the batch CSV reader, because a CSV
    stream would force the same header on every file. The table stores the evolving schema and a single ledger shared
    by streaming and batch loads.
    """
    spark = table.spark
    reader = spark.readStream.format("binaryFile").schema(_WHOLE_FILE_SCHEMA)
    files = reader.load(
        source_dir,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )

    def append_batch(commit: Commit, batch_df: DataFrame) -> None:
        new_files = anti_join(batch_df, read_ledger(commit.base), ["path"]).collect()
        CsvLoader(table).append_files(
            commit, inspect_files(spark, sorted(file["path"] for file in new_files))
        )

    with limit_listing_parallelism(spark):
        drain_stream(
            files.selectExpr("_metadata.file_path AS path"),
            table.create(f"{SOURCE_FILE} string"),
            append_batch,
        )
