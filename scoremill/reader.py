"""Per-user access to a namespace, enforcing grants, row filters and column masks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_user

from scoremill.jobs.governance import (
    MaskPolicy,
    Protections,
    resolve_mask_policies,
    get_protections,
    tag_registry,
)
from scoremill.jobs.grants import get_or_create_grant_table, get_or_create_group_table
from scoremill.jobs.policy import get_or_create_policy_table
from scoremill.jobs.views import VIEW_BUILDERS, View, get_published_views
from scoremill.operators.access import Rights
from scoremill.operators.joins import semi_join
from scoremill.plans import visibility
from scoremill.plans.privileges import (
    WILDCARD_PRINCIPAL,
    MODIFY,
    SELECT,
    USE_CATALOG,
    USE_SCHEMA,
)
from scoremill.plans.tags import filter_by_schema, masking_tags
from scoremill.sources.namespace import NAME_PATTERN, Namespace
from scoremill.sources.tables import Snapshot, Table
from scoremill.sql_guard import AccessDeniedError, run_sandboxed_query


def session_user(namespace: Namespace) -> str:
    """Return the current user of the Spark session."""
    return namespace.spark.range(1).select(current_user()).first()[0]


def _resolve_base_tables(name: str, views: Mapping[str, View]) -> set[str]:
    return (
        set().union(
            *(_resolve_base_tables(source, views) for source in views[name].inputs)
        )
        if name in views
        else {name}
    )


class Reader:
    """One viewer's access to a namespace. Every call applies the current grants, groups, policy, tags and views.

    Access control covers only callers of this class. Direct file access must be restricted by the file system.
    """

    def __init__(self, namespace: Namespace, viewer: str | None = None):
        self.namespace = namespace
        self.viewer = session_user(namespace) if viewer is None else viewer
        self._lookups: dict[Hashable, tuple[list[int], Any]] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table or view with the viewer's row filters and masks. A view needs no grant on its base tables."""
        self._require(SELECT, name)
        return self._objects(
            [name], get_published_views(self.namespace), get_protections(self.namespace)
        )[name]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Requires the ``MODIFY`` privilege."""
        self._require(MODIFY, name)
        self.namespace.table(name).append(df)

    def sql(self, query: str, /, **parameters: Any) -> DataFrame:
        """Run a query over the tables and views that the viewer may read; reject any other statement or source.

        ``:name`` markers take their values from ``parameters``, and ``:viewer`` is the viewer. Tables and views are
        bound for this query only, so readers can share a session without seeing each other's rows.
        """
        identifiers = set(NAME_PATTERN.findall(query.lower()))
        views = get_published_views(self.namespace)
        protections = get_protections(self.namespace)
        object_names = [*self.namespace.table_names(), *views]
        objects = self._objects(
            [
                name
                for name in object_names
                if name in identifiers and self.holds(SELECT, name)
            ],
            views,
            protections,
        )
        row_filtered = [
            name
            for name in objects
            if not _resolve_base_tables(name, views).isdisjoint(
                protections.region_filters
            )
        ]
        return run_sandboxed_query(
            self.namespace.spark,
            query,
            objects,
            {"viewer": self.viewer} | parameters,
            row_filtered,
        )

    def holds(self, privilege: str, name: str) -> bool:
        """Return whether the viewer has a privilege on a table or view, and can use its catalog and schema."""
        tables = [
            get_or_create_grant_table(self.namespace),
            get_or_create_group_table(self.namespace),
        ]
        granted = self._looked_up("privileges", tables, self._privileges)
        can_use_namespace = granted >= {(USE_CATALOG, None), (USE_SCHEMA, None)}
        return can_use_namespace and not granted.isdisjoint(
            {(privilege, None), (privilege, name)}
        )

    def mask_policies(self, name: str) -> dict[str, MaskPolicy]:
        """Return the policy for each masked column of a table, even if the viewer sees the column unmasked."""
        self._require(SELECT, name)
        return self._mask_policies(
            get_protections(self.namespace), name, self.namespace.read(name)
        )

    def _require(self, privilege: str, name: str) -> None:
        if not self.holds(privilege, name):
            raise AccessDeniedError(f"{self.viewer} has no {privilege} on {name}")

    def _looked_up[Value](
        self,
        cache_key: Hashable,
        tables: Sequence[Table],
        compute: Callable[..., Value],
    ) -> Value:
        """Return the cached result of ``compute`` on the tables' snapshots, recomputing when a version changes."""
        snapshots = [table.snapshot() for table in tables]
        versions = [snapshot.version for snapshot in snapshots]
        if cache_key not in self._lookups or self._lookups[cache_key][0] != versions:
            self._lookups[cache_key] = versions, compute(*snapshots)
        return self._lookups[cache_key][1]

    def _groups(self) -> DataFrame:
        table = get_or_create_group_table(self.namespace)
        return self._looked_up(
            "groups",
            [table],
            lambda members: visibility.resolve_memberships(
                members.read(), [self.viewer]
            ),
        )

    def _privileges(
        self, grants: Snapshot, members: Snapshot
    ) -> set[tuple[str, str | None]]:
        """Return the viewer's (privilege, object name) pairs, collecting at most two rows per named object."""
        viewer_grants = grants.read().filter(
            col("grantee").isin(self.viewer, WILDCARD_PRINCIPAL)
        )
        if members.folders():
            viewer_grants = viewer_grants.union(
                semi_join(
                    grants.read(),
                    self._groups().selectExpr("group_name AS grantee"),
                    ["grantee"],
                )
            )
        return set(
            map(
                tuple,
                viewer_grants.select("privilege", "object_name").distinct().collect(),
            )
        )

    def _objects(
        self,
        names: Collection[str],
        views: Mapping[str, View],
        protections: Protections,
    ) -> dict[str, DataFrame]:
        """Build tables and views from one filtered, masked snapshot per table, so views cannot leak data."""

        def build_object(name: str) -> DataFrame:
            return (
                VIEW_BUILDERS[views[name].plan](*map(build_object, views[name].inputs))
                if name in views
                else tables[name]
            )

        base_tables = {
            table for name in names for table in _resolve_base_tables(name, views)
        }
        tables = {name: self._governed(protections, name) for name in base_tables}
        return {name: build_object(name) for name in names}

    def _governed(self, protections: Protections, name: str) -> DataFrame:
        df = self.namespace.read(name)
        masks = {
            column: policy.mask
            for column, policy in self._mask_policies(protections, name, df).items()
        }
        if not masks and name not in protections.region_filters:
            return df
        rights = self._rights(protections.rule_sets.get(name, "policy"))
        visible_df = (
            rights.visible(df, protections.region_filters[name])
            if name in protections.region_filters
            else df
        )
        return rights.masked(visible_df, masks)

    def _mask_policies(
        self, protections: Protections, name: str, df: DataFrame
    ) -> dict[str, MaskPolicy]:
        namespace = self.namespace
        policies = protections.all_mask_policies()
        policy_tags = [policy.tag for policy in policies if policy.tag]

        def get_column_tags(registry: Snapshot) -> dict[str, set[str]]:
            tags = filter_by_schema(
                registry.read(), namespace.catalog, namespace.schema
            )
            return masking_tags(tags, {name: df}, policy_tags).get(name, {})

        column_tags = self._looked_up(
            (name, *df.dtypes, *policy_tags), [tag_registry(namespace)], get_column_tags
        )
        return resolve_mask_policies(policies, name, df, column_tags)

    def _rights(self, rule_set: str) -> Rights:
        if rule_set == "groups":
            source, load_policy = get_or_create_group_table(
                self.namespace
            ), lambda _: visibility.memberships_to_policy(self._groups())
        else:
            source, load_policy = (
                get_or_create_policy_table(self.namespace),
                Snapshot.read,
            )
        rights_factory = visibility.RULE_SETS[rule_set]
        return self._looked_up(
            ("rights", rule_set),
            [source],
            lambda snapshot: rights_factory(load_policy(snapshot), self.viewer),
        )
