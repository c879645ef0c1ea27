"""Row filters and column masks driven by policy rows of ``(principal, pii_access, allowed_region)``.

Matching a region OR the wildcard would force a nested-loop join. Each row is instead exploded into two join keys, its
own value and the wildcard, so that a single equi-join handles any number of principals.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    when,
)

from scoremill.functions.masks import MASK_FUNCTIONS, get_mask_for_tags
from scoremill.functions.text import column_named
from scoremill.operators.joins import join_lookup, join_null_safe, semi_join

WILDCARD = "ALL"
MAX_LISTED_REGIONS = 1000
# The wildcard is a hot key (half of all lookups), so rows are salted by first column and grants replicated per bucket.
SCOPE_SALT_BUCKETS = 64


def filter_policy_by_viewers(policy: DataFrame, viewers: Sequence[str]) -> DataFrame:
    """Return the policy rows whose principal exactly matches one of ``viewers``."""
    return policy.filter(col("principal").isin(list(viewers)))


def any_row_grants(permission: Column) -> Column:
    """Aggregate a permission over policy rows, denying it unless at least one row grants it."""
    return coalesce(bool_or(permission), lit(False))


def explode_scopes(value: Column) -> Column:
    """Explode a value into the scopes that can grant access to it: the wildcard and the value itself."""
    return explode(
        when(value != WILDCARD, array(lit(WILDCARD), value)).otherwise(
            array(lit(WILDCARD))
        )
    )


def region_grants(policy: DataFrame, **permissions: Column) -> DataFrame:
    """Return the non-overlapping ``scope`` values each ``viewer`` may read: the wildcard or distinct regions.

    Every row also includes ``pii_access``, ``all_regions`` and any extra ``permissions``, each aggregated over all of
    the viewer's policy rows. A viewer without any region keeps one row with a null scope.
    """
    rules = policy.filter(col("principal").isNotNull()).withColumnRenamed(
        "principal", "viewer"
    )
    per_viewer = rules.groupBy("viewer").agg(
        any_row_grants(col("pii_access")).alias("pii_access"),
        any_row_grants(col("allowed_region") == WILDCARD).alias("all_regions"),
        *[permission.alias(name) for name, permission in permissions.items()],
    )
    scopes = rules.select("viewer", col("allowed_region").alias("scope")).distinct()
    return join_lookup(scopes, per_viewer, ["viewer"]).filter(
        ~col("all_regions") | (col("scope") == WILDCARD)
    )


def rows_per_viewer(
    df: DataFrame, policy: DataFrame, **permissions: Column
) -> DataFrame:
    """Return each row once per principal in ``policy`` with access to its ``region``, along with their permissions."""
    salt = pmod(F.hash(df.columns[0]), lit(SCOPE_SALT_BUCKETS)).alias("salt")
    scoped = df.select("*", salt, explode_scopes(col("region")).alias("scope"))
    grants = region_grants(policy, **permissions).withColumn(
        "salt", explode(sequence(lit(0), lit(SCOPE_SALT_BUCKETS - 1)))
    )
    return join_lookup(scoped, grants, ["scope", "salt"]).drop(
        "scope", "salt", "all_regions"
    )


def rows_matching_rules(
    df: DataFrame, rules: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each row once per ``viewer`` who has a rule matching all of its ``attributes``.

    ``rules`` contains the viewer and a value or wildcard per attribute. Rules may overlap, so they are resolved
    against the distinct attribute combinations before the join fans out the rows.
    """
    scopes = {name: f"_{name}_scope" for name in attributes}
    combinations = df.select(*attributes).distinct()
    for name, scope in scopes.items():
        combinations = combinations.withColumn(scope, explode_scopes(col(name)))
    distinct_rules = (
        rules.select("viewer", *attributes).distinct().withColumnsRenamed(scopes)
    )
    allowed = (
        join_lookup(combinations, distinct_rules, list(scopes.values()))
        .select("viewer", *attributes)
        .distinct()
    )
    return join_null_safe(df, allowed, attributes)


class Rights:
    """One viewer's permissions, resolved once from the policy and reusable across tables.

    Wildcard and PII access are aggregated over all of the viewer's policy rows. Up to ``max_listed_regions`` regions
    are applied as a filter that is pushed down to the scan; larger sets use a semi join.
    """

    def __init__(
        self,
        policy: DataFrame,
        viewer: str,
        max_listed_regions: int = MAX_LISTED_REGIONS,
    ):
        self.policy = filter_policy_by_viewers(policy, [viewer])
        rollup = self.policy.withColumn(
            "everywhere", col("allowed_region") == WILDCARD
        ).rollup("allowed_region")
        grants = rollup.agg(
            grouping_id().alias("is_total"),
            *[bool_or(name).alias(name) for name in ("pii_access", "everywhere")],
        )
        grant_rows = grants.orderBy(desc("is_total")).take(max_listed_regions + 2)
        self.pii_access = any(
            grant["pii_access"] for grant in grant_rows if grant["is_total"]
        )
        self._everywhere = any(
            grant["everywhere"] for grant in grant_rows if grant["is_total"]
        )
        self._regions = [
            grant["allowed_region"] for grant in grant_rows if not grant["is_total"]
        ]
        self._all_listed = len(self._regions) <= max_listed_regions

    def visible(self, df: DataFrame, region_column: str = "region") -> DataFrame:
        """Filter to the viewer's regions. Null regions require the wildcard; viewers with no policy row see nothing."""
        if self._everywhere:
            return df
        if self._all_listed:
            return df.filter(col(region_column).isin(self._regions))
        return semi_join(
            df,
            self.policy.select(col("allowed_region").alias(region_column)),
            [region_column],
        )

    def masked(self, df: DataFrame, masks: Mapping[str, str]) -> DataFrame:
        """Apply the named masks to their columns, unless the viewer has PII access."""
        if self.pii_access or not masks:
            return df
        return df.withColumns(
            {
                name: MASK_FUNCTIONS[mask](column_named(name))
                for name, mask in masks.items()
            }
        )

    def shown(
        self, df: DataFrame, column_tags: Mapping[str, Collection[str]]
    ) -> DataFrame:
        """Apply :meth:`masked` with masks derived from each column's tags."""
        return self.masked(
            df,
            {
                name: mask
                for name, tags in column_tags.items()
                if (mask := get_mask_for_tags(tags))
            },
        )
