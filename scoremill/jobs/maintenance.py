"""Table maintenance: rebuilds, clustering, compaction and inventory."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    struct,
    xxhash64,
    zeroifnull,
)

from scoremill.frames import create_empty_df, create_small_df
from scoremill.operators.layout import clustered, estimate_sort_partitions
from scoremill.operators.tallies import count_attempts
from scoremill.session import temporary_setting
from scoremill.sources.journal import VERSION_GLOB
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import (
    APPENDED_SUFFIX,
    PARTITION_COLUMN,
    ROWS_FOLDER,
    Commit,
    Snapshot,
    Table,
)

log = logging.getLogger(__name__)

REBUILD_RECORD = "rebuilds"
CLUSTERING_METADATA_KEY = "clustering_columns"
GROUP_COUNTS = "tallies"
GROUP_COUNTS_METADATA_KEY = "tallied"
ROWS_PER_FILE = 8_000_000
# Split even small tables into a few files so that selective reads benefit from data skipping.
MIN_FILES = 4
# Maximum input bytes per task when scanning files for range partitioning.
SCAN_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class ReclusterReport:
    """The layout of a table before and after it was rewritten."""

    clustering_before: tuple[str, ...]
    clustering_after: tuple[str, ...]
    files_before: int
    files_after: int


@contextmanager
def rebuilding(
    namespace: Namespace, sources: Mapping[str, Sequence[str]], keep_current: bool
) -> Iterator[list[str]]:
    """Yield the tables that the block must overwrite, then record the ``sources`` versions they were built from.

    With ``keep_current``, a table is skipped if neither it nor its sources have changed since its last rebuild.
    Versions are read before the block runs, so a concurrent write marks the table as stale again.
    """
    journal = namespace.journal(REBUILD_RECORD)
    _, built_versions = journal.latest()
    versions = {
        name: {
            table: namespace.table(table).snapshot().version
            for table in (name, *sources[name])
        }
        for name in sources
    }
    to_rebuild = [
        name
        for name in sources
        if not keep_current or built_versions.get(name) != versions[name]
    ]
    yield to_rebuild
    journal.update(
        **{
            name: versions[name] | {name: versions[name][name] + 1}
            for name in to_rebuild
        }
    )


def _limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the scan partition size, as a task shuffling into hundreds of ranges buffers all of its input in memory."""
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return temporary_setting(
        spark, "spark.sql.files.maxPartitionBytes", min(max_bytes, SCAN_BYTES_PER_TASK)
    )


def _write_group_counts(commit: Commit, df: DataFrame, keys: Sequence[str]) -> int:
    total = Observation()
    commit.replace(
        count_attempts(df, keys).observe(
            total, zeroifnull(F.sum("attempts")).alias("rows")
        ),
        GROUP_COUNTS,
    )
    commit.notes[GROUP_COUNTS_METADATA_KEY] = {
        "version": commit.version,
        "keys": list(keys),
    }
    return total.get["rows"]


def get_group_counts(snapshot: Snapshot, keys: Sequence[str]) -> DataFrame:
    """Return attempt counts grouped by ``keys``, reusing those from the last rebuild if the table is unchanged."""
    if snapshot.notes.get(GROUP_COUNTS_METADATA_KEY) == {
        "version": snapshot.version,
        "keys": list(keys),
    }:
        return snapshot.side_table(GROUP_COUNTS, snapshot.schema(GROUP_COUNTS))
    return count_attempts(snapshot.read(), keys)


def replace_clustered(
    table: Table, df: DataFrame, columns: Sequence[str], tally_by: Sequence[str] = ()
) -> None:
    """Overwrite a table with files range-partitioned by ``columns``.

    The rows are counted first, because compressed input size is a poor estimate of the memory needed to sort them.
    With ``tally_by``, the same pass also stores per-group counts for :func:`get_group_counts`.
    """
    with _limit_scan_partition_size(table.spark), table.commit() as commit:
        row_count = (
            _write_group_counts(commit, df, tally_by) if tally_by else df.count()
        )
        commit.replace(
            clustered(
                df, columns, max(MIN_FILES, estimate_sort_partitions(df, row_count))
            )
        )
        commit.notes[CLUSTERING_METADATA_KEY] = list(columns)


def recluster(
    table: Table, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> ReclusterReport:
    """Compact a table fragmented by appends into clustered files of similar size, without changing its rows.

    Readers see the old layout until the new one is committed. A concurrent append makes the rewrite fail rather than
    lose rows. The table's side tables are compacted too. Files hold fewer than ``rows_per_file`` rows if a single task
    could not sort that many in memory.
    """
    with table.commit() as commit:
        df = commit.base.stored()
        row_count = df.count()
        num_files = max(
            MIN_FILES,
            math.ceil(row_count / rows_per_file),
            estimate_sort_partitions(df, row_count),
        )
        # Break ties between identical rows by file path and row index.
        location_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        with _limit_scan_partition_size(table.spark):
            commit.replace(clustered(df, columns, num_files, tie_breaker=location_hash))
        commit.notes[CLUSTERING_METADATA_KEY] = list(columns)
        for name in commit.base.parts.keys() - {ROWS_FOLDER}:
            commit.replace(
                commit.base.side_table(name, commit.base.schema(name)).hint(
                    "rebalance"
                ),
                name,
            )
    report = ReclusterReport(
        clustering_before=tuple(commit.base.notes.get(CLUSTERING_METADATA_KEY, ())),
        clustering_after=tuple(columns),
        files_before=len(df.inputFiles()),
        files_after=len(commit.outcome().stored().inputFiles()),
    )
    log.info("rewrote %s: %s", table.path, report)
    return report


def file_number() -> Column:
    """Return the part number of each row's source file. The files of a clustered table are numbered in range order."""
    return regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int")


def get_file_ranges(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return each file's row count and min/max key over ``columns``. Overlapping ranges mean reclustering is needed."""
    key = struct(*columns)
    file_stats = (
        table.read()
        .groupBy("_metadata.file_path", file_number().alias("file_no"))
        .agg(
            count("*").alias("row_count"),
            F.min(key).alias("first"),
            F.max(key).alias("last"),
        )
    )
    bounds = [
        col(bound)[name].alias(f"{bound}_{name}")
        for bound in ("first", "last")
        for name in columns
    ]
    return file_stats.select("file_no", "row_count", *bounds)


def get_row_counts(namespace: Namespace, names: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each named table, computed in a single job."""
    counts = (
        namespace.read(name).select(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in names
    )
    return reduce(
        DataFrame.union,
        counts,
        create_empty_df(namespace.spark, "table_name string, row_count bigint"),
    )


def build_table_inventory(namespace: Namespace) -> DataFrame:
    """List every table in a namespace with its version, file count, clustering columns and row count."""

    def describe_table(name: str) -> tuple:
        snapshot = namespace.table(name).snapshot()
        return (
            name,
            snapshot.version,
            len(snapshot.stored().inputFiles()),
            snapshot.notes.get(CLUSTERING_METADATA_KEY, []),
        )

    names = namespace.table_names()
    schema = (
        "table_name string, version bigint, files bigint, clustered_by array<string>"
    )
    tables = create_small_df(namespace.spark, map(describe_table, names), schema)
    return tables.join(get_row_counts(namespace, names), "table_name").orderBy(
        "table_name"
    )


def list_superseded_folders(table: Table) -> list[str]:
    """List the folders left by earlier rebuilds and partition rewrites, which can be expired once no query reads them.

    Folders of appended rows are never listed, since a stream or an incremental job may not have processed them yet.
    """
    partitions = table.journal.folder.matching(
        f"{VERSION_GLOB}/{ROWS_FOLDER}/{PARTITION_COLUMN}=*"
    )
    folders = sorted(
        [*table.journal.folder.matching(f"{VERSION_GLOB}/[a-z]*"), *partitions]
    )
    snapshot = table.snapshot()
    active = {folder for part in snapshot.parts for folder in snapshot.folders(part)}
    active |= {folder.rpartition("/")[0] for folder in (*partitions, *active)}
    return [
        f"{table.path}/{folder}"
        for folder in folders
        if folder not in active and not folder.endswith(APPENDED_SUFFIX)
    ]
