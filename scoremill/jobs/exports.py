"""Ingest the CSV exports that learners upload and analyse them together with the regular attempt history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from scoremill.jobs.gold import build_fact_and_aggregate
from scoremill.jobs.silver import TYPED_EXPORTS, build_silver, read_bronze
from scoremill.plans import exports
from scoremill.scratch import materialize
from scoremill.session import run_concurrently
from scoremill.sources.csv_folder import CsvFolder
from scoremill.sources.csv_loader import CsvLoader, LoadReport, read_ledger
from scoremill.sources.namespace import Namespace

BRONZE_EXPORTS = "bronze_exports"
INFERRED_EXPORTS = "inferred_exports"
QUARANTINED_EXPORTS = "quarantined_exports"


def load_exports(
    namespace: Namespace, landing_folder: str, force: bool = False
) -> LoadReport:
    """Append new uploads to the bronze exports table. With ``force``, also append files that were already loaded."""
    return CsvLoader(namespace.table(BRONZE_EXPORTS)).load(
        CsvFolder(namespace.spark, landing_folder), force
    )


def infer_export_schema(namespace: Namespace) -> DataFrame:
    """Return the column types of each loaded export, and create an empty table with their merged schema if missing."""
    bronze = namespace.table(BRONZE_EXPORTS).snapshot()
    types_per_file = materialize(
        exports.infer_candidate_types_per_file(bronze.read(), read_ledger(bronze))
    )
    types = dict(exports.table_types(types_per_file).collect())
    fields = [
        StructField(name, DataType.fromDDL(types[name]))
        for name in bronze.schema().names
        if name in types
    ]
    namespace.table(INFERRED_EXPORTS).create(StructType(fields))
    return exports.column_types(types_per_file)


def build_typed_exports(namespace: Namespace) -> None:
    """Overwrite the typed and quarantine tables. Rows with an invalid value are quarantined with their raw text."""
    records = materialize(exports.typed_attempts(namespace.read(BRONZE_EXPORTS)))
    is_valid = col("bad_columns") == ""
    tables = {
        TYPED_EXPORTS: records.filter(is_valid).drop("original", "bad_columns"),
        QUARANTINED_EXPORTS: records.filter(~is_valid),
    }
    run_concurrently(
        namespace.spark,
        lambda name: namespace.table(name).replace(tables[name]),
        tables,
    )


def rebuild_with_exports(namespace: Namespace) -> None:
    """Rebuild silver attempts, the fact table and the aggregate from bronze history plus the valid export records."""
    build_typed_exports(namespace)
    build_silver(namespace, read_bronze(namespace, ["attempts", "questions"]))
    build_fact_and_aggregate(namespace)
