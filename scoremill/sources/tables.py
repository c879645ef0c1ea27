"""Parquet tables with atomic commits.

A plain Parquet folder cannot be overwritten while it is being read, nor commit rows atomically with their ingestion
metadata. Each change is therefore written to a new folder, and a journal entry lists the folders in the table.

A table may also have *side tables*, such as the ledger of loaded files, and small *properties* (``notes``), such as
the last processed micro-batch. Both are updated in the same commit as the rows, which makes jobs idempotent.
"""

from __future__ import annotations

import copy
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, zeroifnull
from pyspark.sql.types import StructField, StructType

from scoremill.frames import to_struct_type, create_empty_df
from scoremill.functions.casts import conform_to_schema
from scoremill.operators.keyed import unchanged_rows
from scoremill.scratch import write_with_metrics
from scoremill.session import limit_listing_parallelism, temporary_setting
from scoremill.sources.journal import (
    VERSION_GLOB,
    ConcurrentChangeError,
    Journal,
    new_staging_folder,
    version_folder,
)

ROWS_FOLDER = "rows"
APPENDED_SUFFIX = "-appended"
APPENDED_ROWS_GLOB = f"{VERSION_GLOB}/{ROWS_FOLDER}{APPENDED_SUFFIX}"
# Table properties that affect how rows are read or written.
COLUMN_TYPES_PROPERTY = "column_types"
REPLACED_VERSION_PROPERTY = "replaced_in_version"
LOOKUP_COLUMN_PROPERTY = "lookup_column"
# Upserts keep one folder per partition. Partition numbers wrap around to bound the size of journal entries.
PARTITION_COLUMN = "_partition"
MAX_PARTITIONS = 2**14
MAX_PUBLISH_ATTEMPTS = 100
MAX_BYTES_PER_MICRO_BATCH = 16 * 2**30
# Use zstd to save storage: rebuilds and merges repeatedly rewrite data, and old versions are retained until expired.
FILE_OPTIONS = {"compression": "zstd"}


class MissingTableError(LookupError):
    """The table has not been created."""


def _add_partition_column(rows: DataFrame, number: Column) -> DataFrame:
    return rows.withColumn(
        PARTITION_COLUMN, pmod(zeroifnull(number), lit(MAX_PARTITIONS)).cast("int")
    )


def _partition_folder(number: int | str) -> str:
    return f"{ROWS_FOLDER}/{PARTITION_COLUMN}={number}"


def _expand_folder_runs(runs: Sequence[list]) -> list[str]:
    """Expand ``[first version, last version, name]`` runs into folder paths.

    This run-length encoding keeps journal entries from growing with every append.
    """
    return [
        f"{version_folder(version)}/{name}"
        for first, last, name in runs
        for version in range(first, last + 1)
    ]


def _split_runs(
    runs: Sequence[list], partitions: Collection[int]
) -> tuple[list[list], list[list]]:
    """Split runs into those that may contain rows of ``partitions`` and the rest. Unpartitioned runs always match."""
    target_folders = set(map(_partition_folder, partitions))
    matching_runs = []
    other_runs = []
    for run in runs:
        (
            matching_runs
            if run[2] in target_folders or PARTITION_COLUMN not in run[2]
            else other_runs
        ).append(run)
    return matching_runs, other_runs


class Snapshot:
    """A table as of one version. Reads are isolated from later commits."""

    def __init__(self, table: Table, version: int, entry: dict[str, Any]):
        self.table = table
        self.version = version
        self.parts: dict[str, dict[str, Any]] = entry.get("parts", {})
        self.notes: dict[str, Any] = entry.get("notes", {})

    def read(self) -> DataFrame:
        """Read the rows, casting stored strings to their inferred types if the table has any."""
        rows = self.stored()
        return (
            conform_to_schema(
                rows, dict(rows.dtypes) | self.notes[COLUMN_TYPES_PROPERTY]
            )
            if COLUMN_TYPES_PROPERTY in self.notes
            else rows
        )

    def stored(self) -> DataFrame:
        """Read the rows as stored, without casting."""
        return self.scan(self.folders())

    def partitions_of(self, rows: DataFrame, partition: Column) -> DataFrame:
        """Read the stored rows that an upsert of ``rows`` would scan. Other partitions are not listed or opened."""
        affected_partitions = [
            number
            for (number,) in _add_partition_column(rows, partition)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        ]
        return self.scan(
            _expand_folder_runs(
                _split_runs(self._part(ROWS_FOLDER)["runs"], affected_partitions)[0]
            )
        )

    def side_table(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a side table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.scan(self.folders(name), name)
            if name in self.parts
            else create_empty_df(self.table.spark, schema)
        )

    def appended_since(self, version: int) -> DataFrame:
        """Read the rows appended or upserted after ``version``, without scanning earlier versions."""
        appended_folders = _expand_folder_runs(
            [[version + 1, self.version, ROWS_FOLDER + APPENDED_SUFFIX]]
        )
        return self.scan(
            list(filter(self.table.journal.folder.exists, appended_folders))
        )

    def replaced_since(self, version: int) -> bool:
        """Return whether the table was overwritten after ``version``, in which case incremental reads miss changes."""
        return self.notes.get(REPLACED_VERSION_PROPERTY, 0) > version

    def schema(self, part: str = ROWS_FOLDER) -> StructType:
        """Return the schema of the stored files."""
        return StructType.fromJson(self._part(part)["schema"])

    def folders(self, part: str = ROWS_FOLDER) -> list[str]:
        """Return the data folders of the table or a side table."""
        return _expand_folder_runs(self._part(part)["runs"])

    def scan(self, folders: Sequence[str], part: str = ROWS_FOLDER) -> DataFrame:
        """Read the Parquet files in the given table folders."""
        spark = self.table.spark
        schema = self.schema(part)
        if not folders:
            return create_empty_df(spark, schema)
        with limit_listing_parallelism(spark):
            return spark.read.schema(schema).parquet(
                *[f"{self.table.path}/{folder}" for folder in folders]
            )

    def _part(self, name: str) -> dict[str, Any]:
        if name not in self.parts:
            raise MissingTableError(f"there is no table at {self.table.path}")
        return self.parts[name]


def _merge_schemas(schema: StructType, incoming: StructType) -> StructType:
    """Extend ``schema`` with the new columns in ``incoming``. Existing rows read them as null."""
    existing_types = {field.name: field.dataType.simpleString() for field in schema}
    for field in incoming:
        if (
            existing_types.get(field.name, field.dataType.simpleString())
            != field.dataType.simpleString()
        ):
            raise TypeError(
                f"column {field.name} is {existing_types[field.name]}, not {field.dataType.simpleString()}"
            )
    new_fields = [
        StructField(field.name, field.dataType)
        for field in incoming
        if field.name not in existing_types
    ]
    return StructType([*schema, *new_fields])


class Commit:
    """A set of writes published atomically on top of the ``base`` snapshot."""

    def __init__(self, base: Snapshot):
        self._draft = new_staging_folder()
        self._appended: dict[str, StructType] = {}
        self.rebase(base)

    def rebase(self, base: Snapshot) -> None:
        """Rebase onto another snapshot, keeping staged appends and discarding all other changes."""
        self.base = base
        self.version = base.version + 1
        self.notes = copy.deepcopy(base.notes)
        self._parts = copy.deepcopy(base.parts)
        for part, schema in self._appended.items():
            self._add_folder(schema, part, part + APPENDED_SUFFIX)

    def declare(self, schema: str | StructType, part: str = ROWS_FOLDER) -> None:
        """Add any missing columns to the schema of the table or side table."""
        metadata = self._parts.setdefault(
            part, {"schema": StructType().jsonValue(), "runs": []}
        )
        metadata["schema"] = _merge_schemas(
            StructType.fromJson(metadata["schema"]), to_struct_type(schema)
        ).jsonValue()

    def append(self, rows: DataFrame, part: str = ROWS_FOLDER) -> DataFrame:
        """Append rows and return the staged data for reuse within this commit."""
        self._appended[part] = rows.schema
        return self._write(rows, part, part + APPENDED_SUFFIX)

    def replace(self, rows: DataFrame, part: str = ROWS_FOLDER) -> DataFrame:
        """Overwrite all rows and the schema, and return the staged data for reuse within this commit."""
        self.clear(part)
        return self._write(rows, part, part)

    def clear(self, part: str = ROWS_FOLDER) -> None:
        """Drop all rows and the schema so that this commit can replace them."""
        self._parts.pop(part, None)
        if part == ROWS_FOLDER:
            self.notes[REPLACED_VERSION_PROPERTY] = self.version

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partition: Column,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert one row per key using null-safe matching, and delete the keys of rows matching ``delete_where``.

        ``partition`` is a numeric expression, such as a row's day or id range, and must be the same in every upsert.
        Only the partitions in ``rows`` are read and rewritten, so a row that changes partition must also be deleted
        from its old one. The first upsert after a rebuild partitions the whole table. Columns with a leading underscore
        are not stored.
        """
        flagged_df = rows.withColumn(
            "_deleted",
            lit(False) if delete_where is None else delete_where.eqNullSafe(True),
        )
        source_df = _add_partition_column(flagged_df, partition)
        folder = self._drafted(ROWS_FOLDER + APPENDED_SUFFIX)
        changes_df, metrics = write_with_metrics(
            source_df, folder, FILE_OPTIONS, touched=collect_set(PARTITION_COLUMN)
        )
        columns = [name for name in rows.columns if not name.startswith("_")]
        self.declare(rows.select(columns).schema)
        affected_runs, self._parts[ROWS_FOLDER]["runs"] = _split_runs(
            self._parts[ROWS_FOLDER]["runs"], metrics["touched"]
        )
        target_df = self.outcome().scan(_expand_folder_runs(affected_runs))
        unchanged_df = unchanged_rows(
            _add_partition_column(target_df, partition), changes_df, keys
        )
        merged_df = unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").select(*columns, PARTITION_COLUMN),
            allowMissingColumns=True,
        )
        # Keep input splits small: one task's rows for a partition cannot be split across writers, and each writer
        # sorts its input.
        with temporary_setting(
            rows.sparkSession, "spark.sql.files.maxPartitionBytes", "16m"
        ):
            writer = merged_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            )
            writer.parquet(self._drafted(ROWS_FOLDER), **FILE_OPTIONS)
        for folder in self.base.table.journal.folder.matching(
            f"{self._draft}/{_partition_folder('*')}"
        ):
            self._parts[ROWS_FOLDER]["runs"].append(
                [self.version, self.version, folder.partition("/")[2]]
            )

    def publish(self) -> None:
        """Publish all staged changes atomically. Fails if another writer has committed since ``base``."""
        self.base.table.journal.publish(self.version, self._entry(), self._draft)

    def outcome(self) -> Snapshot:
        """Return the snapshot that results from this commit."""
        return Snapshot(self.base.table, self.version, self._entry())

    def _entry(self) -> dict[str, Any]:
        return {"parts": self._parts, "notes": self.notes}

    def _drafted(self, folder: str) -> str:
        return f"{self.base.table.path}/{self._draft}/{folder}"

    def _add_folder(self, schema: StructType, part: str, folder: str) -> None:
        self.declare(schema, part)
        runs = self._parts[part]["runs"]
        if runs and runs[-1][1:] == [self.version - 1, folder]:
            runs[-1][1] = self.version
        else:
            runs.append([self.version, self.version, folder])

    def _write(self, rows: DataFrame, part: str, folder: str) -> DataFrame:
        self._add_folder(rows.schema, part, folder)
        lookup_column = self.notes.get(LOOKUP_COLUMN_PROPERTY)
        options = FILE_OPTIONS | (
            {f"parquet.bloom.filter.enabled#{lookup_column}": "true"}
            if lookup_column
            else {}
        )
        return write_with_metrics(rows, self._drafted(folder), options)[0]


class Table:
    """A stateless handle to the table at a path. Any process can open the same table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.journal = Journal(spark, path)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, which has version 0 if the table does not exist."""
        return Snapshot(self, *self.journal.latest())

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.snapshot().version > 0

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.snapshot().read()

    def read_stream(self) -> DataFrame:
        """Stream all rows ever appended, in size-limited micro-batches. Table rewrites are not emitted."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", MAX_BYTES_PER_MICRO_BATCH
        )
        return reader.schema(self.snapshot().schema()).parquet(
            f"{self.path}/{APPENDED_ROWS_GLOB}"
        )

    @contextmanager
    def commit(self, base: Snapshot | None = None) -> Iterator[Commit]:
        """Yield a commit and publish it on exit. Nothing is published if the block raises."""
        commit = Commit(base or self.snapshot())
        yield commit
        commit.publish()

    def create(self, schema: str | StructType, **notes: Any) -> Table:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        base = self.snapshot()
        if not base.version:
            with suppress(ConcurrentChangeError), self.commit(base) as commit:
                commit.declare(schema)
                commit.notes.update(notes)
        return self

    def append(self, rows: DataFrame) -> Snapshot:
        """Append rows, adding any new columns. On a write conflict, rebase and retry with the same staged files."""
        commit = Commit(self.snapshot())
        commit.append(rows)
        for _ in range(MAX_PUBLISH_ATTEMPTS):
            with suppress(ConcurrentChangeError):
                commit.publish()
                return commit.outcome()
            commit.rebase(self.snapshot())
        raise ConcurrentChangeError(f"other writers kept changing {self.path}")

    def replace(self, rows: DataFrame, **notes: Any) -> Snapshot:
        """Overwrite the table. The new rows may be derived from the existing ones."""
        with self.commit() as commit:
            commit.replace(rows)
            commit.notes.update(notes)
        return commit.outcome()
