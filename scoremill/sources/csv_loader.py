"""Exactly-once loading of CSV files into a table.

Each batch of files is committed atomically with its ledger entries. An interrupted load therefore never exposes a
partial batch to readers, and the next load needs only the ledger to resume.

Values are stored as raw strings and cast to the inferred types on read. Files are parsed only once, and a later file
that needs a wider type updates a table property instead of rewriting existing data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, desc, isnull, lit, struct

from scoremill.frames import create_small_df
from scoremill.functions.inference import TEXT_ONLY, narrowest_type_name
from scoremill.operators.dedup import keep_first
from scoremill.operators.profiling import TypeProfiler
from scoremill.sources.csv_folder import (
    MAX_FILES_PER_BATCH,
    CsvFolder,
    inspect_files,
    read_files,
)
from scoremill.sources.csv_inspection import SOURCE_FILE, CsvFile, column_names
from scoremill.sources.tables import COLUMN_TYPES_PROPERTY, Commit, Snapshot, Table

log = logging.getLogger(__name__)

LEDGER = "loaded_files"
LEDGER_SCHEMA = (
    "path string, size bigint, modified_ms bigint, digest bigint, columns array<string>, version bigint, "
    "set_aside boolean"
)
COMPATIBLE_TYPES_PROPERTY = "fitting_types"


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. ``files_changed`` counts skipped files whose content changed since they were loaded.

    ``files_set_aside`` counts the ``files_loaded`` that were quarantined for malformed quoting and produced no rows.
    ``rows_total`` is None if the load ran with ``count_total=False``.
    """

    files_loaded: int
    files_changed: int
    rows_added: int
    rows_total: int | None
    files_set_aside: int = 0


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Return the ledger, which has one row per file load with the table version that committed it."""
    return snapshot.side_table(LEDGER, LEDGER_SCHEMA)


def build_file_report(snapshot: Snapshot, **extra_dfs: DataFrame) -> DataFrame:
    """Return each loaded file's committed ``row_count`` and its number of ledger entries (``times_loaded``).

    Each DataFrame in ``extra_dfs``, such as the rows appended by one load, adds a count column named after its keyword.
    """
    ledger = read_ledger(snapshot).withColumnRenamed("path", SOURCE_FILE)
    dfs_by_metric = extra_dfs | {"row_count": snapshot.stored(), "times_loaded": ledger}
    labelled_dfs = (
        df.select(SOURCE_FILE, lit(name).alias("counted_as"))
        for name, df in dfs_by_metric.items()
    )
    counts = [count_if(col("counted_as") == name).alias(name) for name in dfs_by_metric]
    report = reduce(DataFrame.union, labelled_dfs).groupBy(SOURCE_FILE).agg(*counts)
    return report.withColumn("times_loaded", col("times_loaded").cast("int"))


def read_all(folder: CsvFolder) -> DataFrame:
    """Read every file with string columns, for full-refresh tables that need no ledger."""
    spark = folder.spark
    batch_dfs = [
        read_files(spark, _inspect_batch(folder, batch))
        for batch in folder.batches(folder.paths)
    ]
    dfs = batch_dfs or [read_files(spark, [])]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_modified_files(snapshot: Snapshot, folder: CsvFolder) -> DataFrame:
    """Return the files that are new or modified since their last load, with the ``digest`` from the ledger.

    ``is_waiting`` marks the files to load: new paths, and quarantined files that may have been fixed.
    """
    status = struct("size", "modified_ms")
    latest_loads = keep_first(read_ledger(snapshot), ["path"], [desc("version")])
    loaded_df = latest_loads.select(
        "path", "digest", "set_aside", status.alias("loaded")
    )
    modified_df = folder.statuses.join(loaded_df, "path", "left").filter(
        ~status.eqNullSafe(col("loaded"))
    )
    is_pending = isnull("loaded") | col("set_aside").eqNullSafe(True)
    return modified_df.select("path", "digest", is_pending.alias("is_waiting"))


def _inspect_batch(folder: CsvFolder, batch: Sequence[Row]) -> list[CsvFile]:
    return inspect_files(folder.spark, [file["path"] for file in batch])


class CsvLoader:
    """Appends CSV files to a table, evolving its schema when a header has new columns."""

    def __init__(
        self,
        table: Table,
        infer_types: bool = False,
        files_per_commit: int = MAX_FILES_PER_BATCH,
    ):
        self.table = table
        self.infer_types = infer_types
        self.files_per_commit = files_per_commit

    def load(
        self, folder: CsvFolder, force: bool = False, count_total: bool = True
    ) -> LoadReport:
        """Append the files whose path is not in the ledger, or all files if ``force`` is set.

        Files are identified by path: new content at a loaded path is reported but skipped, and duplicate content at a
        new path is loaded. A file with malformed quoting is quarantined until it is rewritten. ``count_total`` opens
        every data file in the table, so callers that do not report the total should disable it.
        """
        snapshot = self.table.snapshot()
        files_loaded = files_changed = files_quarantined = rows_added = 0
        load_all = force or LEDGER not in snapshot.parts
        candidates = folder.paths if load_all else find_modified_files(snapshot, folder)
        with folder.packed_scans():
            for batch in folder.batches(candidates, self.files_per_commit):
                skipped = {
                    file["path"]: file["digest"]
                    for file in batch
                    if not (load_all or file["is_waiting"])
                }
                inspected = _inspect_batch(folder, batch)
                files_changed += sum(
                    file.digest != skipped.get(file.path, file.digest)
                    for file in inspected
                )
                if files := [file for file in inspected if file.path not in skipped]:
                    with self.table.commit(snapshot) as commit:
                        rows_added += self.append_files(commit, files)
                    snapshot = commit.outcome()
                    files_loaded += len(files)
                    files_quarantined += sum(file.broken for file in files)
        self.table.create(f"{SOURCE_FILE} string")
        rows_total = self.table.snapshot().stored().count() if count_total else None
        return LoadReport(
            files_loaded, files_changed, rows_added, rows_total, files_quarantined
        )

    def append_files(self, commit: Commit, files: Sequence[CsvFile]) -> int:
        """Add the records and ledger entries for a batch of files to ``commit``, and return the record count."""
        records = read_files(self.table.spark, files)
        known_types = commit.notes.get(
            COMPATIBLE_TYPES_PROPERTY, {SOURCE_FILE: TEXT_ONLY}
        )
        profiler = TypeProfiler(
            records,
            (
                known_types
                if self.infer_types
                else dict.fromkeys(records.columns, TEXT_ONLY)
            ),
        )
        commit.append(profiler.records)
        if self.infer_types:
            commit.notes[COMPATIBLE_TYPES_PROPERTY] = compatible = (
                profiler.fitting_types()
            )
            commit.notes[COLUMN_TYPES_PROPERTY] = {
                name: narrowest_type_name(types) for name, types in compatible.items()
            }
        if not commit.base.version:
            # Create a missing table as an empty first version, with the columns and types inferred from this batch.
            with self.table.commit(commit.base) as initial_commit:
                initial_commit.declare(records.schema)
                initial_commit.notes.update(commit.notes)
            commit.rebase(initial_commit.outcome())
        self.record_files(commit, files)
        log.info(
            "wrote %d records of %d files for %s",
            profiler.row_count(),
            len(files),
            self.table.path,
        )
        return profiler.row_count()

    def record_files(self, commit: Commit, files: Sequence[CsvFile]) -> None:
        """Add files to the ledger."""
        entries = [
            (
                file.path,
                file.size,
                file.modified_ms,
                file.digest,
                column_names([file]),
                commit.version,
                file.broken,
            )
            for file in files
        ]
        commit.append(
            create_small_df(self.table.spark, entries, LEDGER_SCHEMA).coalesce(1),
            LEDGER,
        )
