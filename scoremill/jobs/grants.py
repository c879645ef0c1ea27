"""Manage the grants of a namespace. They are stored separately from the tables they cover and survive rebuilds."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from scoremill import schemas
from scoremill.frames import create_small_df
from scoremill.plans.privileges import (
    MODIFY,
    PRIVILEGES,
    SELECT,
    USE_CATALOG,
    USE_SCHEMA,
)
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import Table

GRANT_TABLE = "grants"
GRANT_SCHEMA = "grantee string, privilege string, object_name string"
GROUP_TABLE = "group_members"


class Grant(NamedTuple):
    """A privilege for a principal or group on a table or view, or on the whole namespace if ``object_name`` is None."""

    grantee: str
    privilege: str
    object_name: str | None = None


def get_or_create_grant_table(namespace: Namespace) -> Table:
    """Return the table of active grants, creating an empty one if it does not exist."""
    return namespace.table(GRANT_TABLE).create(GRANT_SCHEMA)


def get_or_create_group_table(namespace: Namespace) -> Table:
    """Return the table of direct account group memberships, creating an empty one if it does not exist."""
    return namespace.table(GROUP_TABLE).create(schemas.GROUP_MEMBERS)


def build_read_grants(grantee: str, *objects: str) -> list[Grant]:
    """Return the grants required to read the given objects, or all objects if none are given."""
    select_grants = [Grant(grantee, SELECT, name) for name in objects or [None]]
    return [Grant(grantee, USE_CATALOG), Grant(grantee, USE_SCHEMA), *select_grants]


def grant(namespace: Namespace, grants: Sequence[Grant]) -> None:
    """Add grants, effective from the next read. Adding an existing grant is a no-op."""
    with get_or_create_grant_table(namespace).commit() as commit:
        commit.replace(
            commit.base.read().union(_grants_to_df(namespace, grants)).distinct()
        )


def revoke(namespace: Namespace, grants: Sequence[Grant]) -> None:
    """Revoke exactly these grants. Privileges held through other grants or groups are unaffected."""
    with get_or_create_grant_table(namespace).commit() as commit:
        commit.replace(commit.base.read().subtract(_grants_to_df(namespace, grants)))


def _grants_to_df(namespace: Namespace, grants: Sequence[Grant]) -> DataFrame:
    for _, privilege, object_name in grants:
        if privilege not in (PRIVILEGES if object_name is None else (SELECT, MODIFY)):
            raise ValueError(
                f"{privilege!r} is no privilege on {object_name or 'a namespace'}"
            )
    return create_small_df(namespace.spark, grants, GRANT_SCHEMA)
