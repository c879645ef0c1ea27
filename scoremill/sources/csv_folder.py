"""Read folders of CSV files whose headers may differ.

Spark's CSV reader applies one header to all files in a read, silently misaligning the columns of files that differ.
To avoid this, executors inspect each file first. Cells are then parsed by position and mapped to columns using each
file's own header. Files of any size can be split across tasks, and file size never affects the parsed result.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from functools import reduce
from itertools import batched
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_csv,
    get,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    unix_millis,
)

from scoremill.frames import create_empty_df, create_small_df
from scoremill.operators import sequences
from scoremill.session import limit_listing_parallelism, temporary_setting
from scoremill.sources import csv_records
from scoremill.sources.csv_inspection import (
    SOURCE_FILE,
    CsvFile,
    column_names,
    inspect_lines,
)

log = logging.getLogger(__name__)

# Only names, sizes and headers are collected to the driver, for at most this many files at a time.
MAX_FILES_PER_BATCH = 20_000
# Per-task targets. By default Spark packs only 32 small files into a task, and each task writes a Parquet file.
FILES_PER_TASK = 1000
BYTES_PER_TASK = 64 * 2**20
# File systems with fast file status calls. On others, such as object stores, listing is distributed across executors.
LOW_LATENCY_FILE_SYSTEMS = ("file", "hdfs", "viewfs")
# The parser's default buffer is far larger than most files, and is reallocated for each one.
CSV_OPTIONS = {"escape": '"', "inputBufferSize": "32768"}
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def _file_status_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("size"),
        unix_millis("_metadata.file_modification_time").alias("modified_ms"),
    ]


class CsvFolder:
    """A point-in-time listing of one or more paths: file ``paths``, and ``statuses`` with size and mtime."""

    def __init__(self, spark: SparkSession, path: str | list[str]):
        self.spark = spark
        scan = (
            spark.read.format("binaryFile")
            .load(path, recursiveFileLookup=True)
            .select(*_file_status_columns())
        )
        # Scans omit empty files, so take the paths from Spark's file index, without leaving the JVM.
        input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan._jdf.inputFiles()
        )
        encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        listing_df = DataFrame(
            spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
        )
        self.paths = listing_df.select(
            regexp_replace("value", r"^(\w+:)///", "$1/").alias("path")
        )
        self.statuses = self.paths.join(scan, "path", "left").fillna({"size": 0})
        self._count = input_files.size()

    def batches(
        self, files: DataFrame, batch_size: int = MAX_FILES_PER_BATCH
    ) -> Iterator[tuple[Row, ...]]:
        """Iterate over ``files`` in batches ordered by ``path``, fetching about one batch to the driver at a time."""
        sorted_df = files.repartitionByRange(
            self._count // MAX_FILES_PER_BATCH + 1, "path"
        ).sortWithinPartitions("path")
        return batched(sorted_df.toLocalIterator(), batch_size)

    def packed_scans(self) -> AbstractContextManager[None]:
        """Temporarily pack up to ``FILES_PER_TASK`` small files into each scan task."""
        if self._count <= FILES_PER_TASK:
            return nullcontext()
        return temporary_setting(
            self.spark,
            "spark.sql.files.openCostInBytes",
            BYTES_PER_TASK // FILES_PER_TASK,
        )


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> list[CsvFile]:
    """Extract headers, compute digests and validate quoting for one batch of files, on the executors."""
    if len(paths) > MAX_FILES_PER_BATCH:
        raise ValueError(f"a batch holds at most {MAX_FILES_PER_BATCH} files")
    files_by_path = {path: CsvFile(path) for path in paths}
    if paths:
        files_by_path |= {
            row["path"]: CsvFile(**row.asDict())
            for row in inspect_lines(_read_lines(spark, paths)).collect()
        }
    if irregular_files := [
        file for file in files_by_path.values() if file.irregular and not file.broken
    ]:
        for (path,) in csv_records.find_misquoted_files(
            *_read_lines_and_large_files(spark, irregular_files)
        ).collect():
            files_by_path[path] = replace(files_by_path[path], broken=True)
    if multiline_header_files := [
        file
        for file in files_by_path.values()
        if file.header.count('"') % 2 and not file.broken
    ]:
        headers = csv_records.assemble_records(
            _read_lines_with_record_keys(spark, multiline_header_files)
        ).filter("is_header")
        files_by_path |= {
            path: replace(files_by_path[path], header=text)
            for path, text in headers.select("path", "text").collect()
        }
    for path in (file.path for file in files_by_path.values() if file.broken):
        log.warning("setting %s aside: its quoting is broken", path)
    return list(files_by_path.values())


def read_files(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read a batch of files into ``_source_file`` plus an untrimmed string column for each name in any header.

    Files are comma-separated, uncompressed UTF-8. Quoted cells may contain commas, line breaks and doubled quotes;
    backslashes are literal. Lines end in LF or CRLF, and empty lines are skipped. A cell that is empty, missing from a
    short record or absent from its file's header is null. Cells beyond the header and malformed files are ignored.
    """
    files = [file for file in files if file.columns]
    if not files:
        return create_empty_df(spark, f"{SOURCE_FILE} string")
    file_groups = (
        [file for file in files if file.irregular == irregular]
        for irregular in (False, True)
    )
    total_bytes = sum(file.size for file in files)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        len(files) // FILES_PER_TASK,
        total_bytes // BYTES_PER_TASK,
    )
    records = reduce(
        DataFrame.union, [_parse_cells(spark, group) for group in file_groups if group]
    ).coalesce(num_partitions)

    names = column_names(files)
    if len({file.columns for file in files}) == 1:
        positions = files[0].positions_of(names)
    else:
        layouts = [(file.path, file.positions_of(names)) for file in files]
        records = records.join(
            broadcast(
                create_small_df(spark, layouts, "path string, positions array<int>")
            ),
            "path",
        )
        positions = [get("positions", index) for index in range(len(names))]
    cells = [
        get("cells", position).alias(name)
        for name, position in zip(names, positions, strict=True)
    ]
    return records.select(*cells, col("path").alias(SOURCE_FILE))


def _scan_files(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Scan exactly these files, without listing or planning any others.

    For every scan, Spark checks that each path exists, and by default then runs a listing job that returns a large
    status object per file.
    """
    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(path)) for path in paths]
    if all(urlsplit(path).scheme in LOW_LATENCY_FILE_SYSTEMS for path in paths):
        threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
        listing_override = temporary_setting(spark, threshold_key, MAX_FILES_PER_BATCH)
    else:
        listing_override = limit_listing_parallelism(spark)
    with listing_override:
        return reader.load(escaped_paths, recursiveFileLookup=True)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    # Positions are stable across task retries, because a retry reads the same blocks in the same order.
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line_no")
    )
    lines = _scan_files(spark, spark.read.format("text").option("lineSep", "\n"), paths)
    return lines.select(
        *_file_status_columns(), position.alias("position"), col("value").alias("line")
    )


def _read_lines_and_large_files(
    spark: SparkSession, files: Sequence[CsvFile]
) -> tuple[DataFrame, DataFrame | None]:
    large_files = [
        (file.path,) for file in files if file.lines > sequences.HOT_GROUP_ROWS
    ]
    lines = _read_lines(spark, [file.path for file in files]).select(
        "path", "position", "line"
    )
    return lines, (
        create_small_df(spark, large_files, "path string") if large_files else None
    )


def _read_lines_with_record_keys(
    spark: SparkSession, files: Sequence[CsvFile]
) -> DataFrame:
    return csv_records.assign_record_keys(*_read_lines_and_large_files(spark, files))


def _parse_cells(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Parse data records into ``path`` and a positional ``cells`` array. Files must be all regular or all irregular."""
    width = max(len(file.columns) for file in files)
    schema = ", ".join(f"cell_{index} string" for index in range(width))
    if files[0].irregular:
        truncated_text = regexp_extract(
            "text",
            rf"\A{csv_records.CELL_PATTERN}(?:,{csv_records.CELL_PATTERN}){{0,{width}}}+",
            0,
        )
        cells = from_csv(
            truncated_text, schema, CSV_OPTIONS | {"maxColumns": str(width + 1)}
        )
        records = csv_records.assemble_records(
            _read_lines_with_record_keys(spark, files)
        ).filter("NOT is_header")
        parsed_df = records.select("path", cells.alias("parsed")).select(
            "path", "parsed.*"
        )
    else:
        max_columns = max(file.most_commas for file in files) + 1
        reader = (
            spark.read.format("csv")
            .schema(schema)
            .options(header=True, maxColumns=max_columns, **CSV_OPTIONS)
        )
        parsed_df = _scan_files(spark, reader, [file.path for file in files]).select(
            *_file_status_columns(), "*"
        )
    return parsed_df.selectExpr(
        "path", f"array({schema.replace(' string', '')}) AS cells"
    )
