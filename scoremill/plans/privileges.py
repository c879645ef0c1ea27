"""Resolve table privileges from direct grants and grants inherited through group membership.

A grant without an ``object_name`` applies to the whole schema. Object privileges take effect only with both
``USE CATALOG`` and ``USE SCHEMA``, and access is denied by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, isnull, lit

from scoremill.operators.joins import join_lookup, semi_join, anti_join
from scoremill.plans.visibility import resolve_memberships

USE_CATALOG, USE_SCHEMA, SELECT, MODIFY = PRIVILEGES = (
    "USE CATALOG",
    "USE SCHEMA",
    "SELECT",
    "MODIFY",
)
# The grantee that matches every principal.
WILDCARD_PRINCIPAL = "*"


def non_group_principals(group_members: DataFrame) -> DataFrame:
    """Return every member that is not itself a group, as ``principal``."""
    members = group_members.select(col("member_name").alias("principal")).distinct()
    return anti_join(
        members,
        group_members.select(col("group_name").alias("principal")),
        ["principal"],
    )


def effective_privileges(
    principals: DataFrame,
    grants: DataFrame,
    group_members: DataFrame,
    objects: Sequence[str],
) -> DataFrame:
    """Resolve grants to one row per ``principal``, ``object_name`` and effective SELECT or MODIFY ``privilege``."""
    direct = principals.select(
        "principal",
        explode(array("principal", lit(WILDCARD_PRINCIPAL))).alias("grantee"),
    )
    groups = resolve_memberships(group_members).selectExpr(
        "member_name AS principal", "group_name AS grantee"
    )
    grantees = direct.union(semi_join(groups, principals, ["principal"]))
    granted = (
        join_lookup(grantees, grants, ["grantee"])
        .select("principal", "object_name", "privilege")
        .distinct()
    )

    privilege = col("privilege")
    schema_access = granted.groupBy("principal").agg(
        (bool_or(privilege == USE_CATALOG) & bool_or(privilege == USE_SCHEMA)).alias(
            "may_enter"
        )
    )
    effective = semi_join(
        granted.filter(privilege.isin(SELECT, MODIFY)),
        schema_access.filter("may_enter"),
        ["principal"],
    )
    granted_objects = F.filter(
        lit(list(objects)),
        lambda name: isnull("object_name") | (name == col("object_name")),
    )
    return effective.select(
        "principal", explode(granted_objects).alias("object_name"), "privilege"
    ).distinct()
