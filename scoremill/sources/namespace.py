"""Catalogs and schemas. Jobs store all their data under ``warehouse/catalog/schema``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoremill.scratch import new_scratch_path
from scoremill.sources.folders import Folder
from scoremill.sources.journal import Journal
from scoremill.sources.tables import Table

DEFAULT_CATALOG = "learn_prod"
DEFAULT_SCHEMA = "study"
# Enforce one canonical name per object, so that another spelling of its path cannot bypass its access rules.
NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


def _validate_name(name: str) -> str:
    if not NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use a-z, followed by a-z, digits or underscores"
        )
    return name


@dataclass(frozen=True)
class Namespace:
    """A schema in a catalog. Namespaces are isolated, so development and production differ only in these names."""

    spark: SparkSession
    warehouse: str
    catalog: str = DEFAULT_CATALOG
    schema: str = DEFAULT_SCHEMA

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Return an empty namespace in shared scratch storage, for running a job without modifying a warehouse."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def path(self) -> str:
        """The path of the schema's folder."""
        return f"{self.warehouse}/{_validate_name(self.catalog)}/{_validate_name(self.schema)}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, f"{self.path}/{_validate_name(name)}")

    def table_names(self) -> list[str]:
        """Return the names of existing tables in alphabetical order."""
        names = filter(
            NAME_PATTERN.fullmatch, Folder(self.spark, self.path).matching("*")
        )
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read a table without row filters or column masks. Intended for jobs; users read through a ``Reader``."""
        return self.table(name).read()

    def journal(self, name: str) -> Journal:
        """Return a journal for namespace metadata, such as view definitions or job state."""
        return Journal(self.spark, f"{self.path}/_{_validate_name(name)}")
