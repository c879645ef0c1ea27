"""Row-level security and column masking of the user dimension, for multiple principals under each access model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, substr, when

from scoremill.functions.masks import (
    mask_email_by_level,
    least_restrictive_mask_level,
    mask_email_unless_allowed,
)
from scoremill.operators.access import (
    WILDCARD,
    Rights,
    region_grants,
    rows_matching_rules,
    rows_per_viewer,
    explode_scopes,
)
from scoremill.operators.graph import shortest_paths, shortest_paths_from
from scoremill.operators.joins import join_lookup

READING_ROLES = ("admin", "trainer")
# Account groups that grant rights: one for PII access, and one per region or for the wildcard.
PII_GROUP = "pii_readers"
REGION_GROUP_PREFIX = "region_"


def governed_users(users: DataFrame, policy: DataFrame) -> DataFrame:
    """Return the users in each principal's (``viewer``) allowed regions, masking emails unless it has PII access."""
    masked = rows_per_viewer(users, policy).withColumn(
        "email", mask_email_unless_allowed(col("email"), col("pii_access"))
    )
    return masked.select("viewer", *users.columns)


def users_by_mask_level(users: DataFrame, policy: DataFrame) -> DataFrame:
    """Like :func:`governed_users`, but mask emails using the viewer's least restrictive ``mask_level``."""
    visible = rows_per_viewer(
        users, policy, mask_level=least_restrictive_mask_level(col("mask_level"))
    )
    masked = visible.withColumn(
        "email", mask_email_by_level(col("email"), col("mask_level"))
    )
    return masked.select("viewer", *users.columns, "mask_level")


def users_by_role(
    users: DataFrame, policy: DataFrame, roles: Sequence[str] = READING_ROLES
) -> DataFrame:
    """Return the users a single policy row allows by role, region and department. A null policy department matches any."""
    rules = policy.filter(col("job_role").isin(*roles)).select(
        col("principal").alias("viewer"),
        col("allowed_region").alias("region"),
        coalesce("department", lit(WILDCARD)).alias("department"),
    )
    return rows_matching_rules(users, rules, ["region", "department"]).select(
        "viewer", *users.columns
    )


def resolve_memberships(
    group_members: DataFrame, members: Sequence[str] | None = None
) -> DataFrame:
    """Resolve direct and transitive group memberships for ``members`` (default: all). Cycles are handled safely."""
    edges = group_members.select(
        col("member_name").alias("source"), col("group_name").alias("target")
    )
    paths = (
        shortest_paths(edges)
        if members is None
        else shortest_paths_from(edges, list(members))
    )
    return paths.select(
        col("source").alias("member_name"), col("target").alias("group_name"), "depth"
    )


def memberships_to_policy(memberships: DataFrame) -> DataFrame:
    """Convert :func:`resolve_memberships` output to policy rows, so that the same row filter and masks apply."""
    group = col("group_name")
    region = when(
        group.startswith(REGION_GROUP_PREFIX),
        substr(group, lit(len(REGION_GROUP_PREFIX) + 1)),
    )
    return memberships.select(
        col("member_name").alias("principal"),
        (group == PII_GROUP).alias("pii_access"),
        region.alias("allowed_region"),
    )


class RoleRights(Rights):
    """Role-based row filtering using :func:`users_by_role`. The table must also have a ``department`` column."""

    def visible(self, df: DataFrame, region_col: str = "region") -> DataFrame:
        attributes = df.select(
            struct("*").alias("row"), col(region_col).alias("region"), "department"
        )
        return users_by_role(attributes, self.policy).select("row.*")


class LevelRights(Rights):
    """Masking by the viewer's least restrictive ``mask_level``: unmasked, masked per column, or fully redacted."""

    def __init__(self, policy: DataFrame, viewer: str):
        super().__init__(policy, viewer)
        (self._level,) = self.policy.select(
            least_restrictive_mask_level(col("mask_level"))
        ).first()
        self.pii_access = self._level == "none"

    def masked(self, df: DataFrame, masks: Mapping[str, str]) -> DataFrame:
        return super().masked(
            df, dict.fromkeys(masks, "hidden") if self._level == "full" else masks
        )


# Access models for stored tables. For "groups", the policy rows are derived from group memberships.
RULE_SETS = {
    "policy": Rights,
    "groups": Rights,
    "roles": RoleRights,
    "levels": LevelRights,
}


def entitlement_matrix(users: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Return the users visible to each entitled staff member, with emails masked according to their access."""
    visible = governed_users(
        users, entitlements.withColumnRenamed("principal_email", "principal")
    )
    return visible.selectExpr(
        "viewer AS principal_email", "user_id", "email AS shown_email"
    ).distinct()


def access_overview(policy: DataFrame, users: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarise each principal's rights and the number of user rows and attempts visible to them.

    Users and attempts are pre-aggregated per region and for the wildcard. Those totals are then summed per principal,
    so the cost does not grow with principals times users.
    """
    user_counts = fact.groupBy("user_id").agg(count("*").alias("attempts"))
    scoped = join_lookup(users, user_counts, ["user_id"], "left").withColumn(
        "scope", explode_scopes(col("region"))
    )
    totals = scoped.groupBy("scope").agg(
        count("*").alias("user_rows"), F.sum("attempts").alias("attempts")
    )
    granted = join_lookup(region_grants(policy), totals, ["scope"], "left")
    return granted.groupBy(
        col("viewer").alias("principal"), "pii_access", "all_regions"
    ).agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("user_rows", "attempts")
        ]
    )
