"""Maintain the access policy table. Each change overwrites it in a single commit and takes effect on the next read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from scoremill import schemas
from scoremill.frames import create_small_df
from scoremill.operators.joins import anti_join
from scoremill.operators.keyed import replace_by_key, update_by_key
from scoremill.plans import policy
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import Table

POLICY_TABLE = "access_policy"
APPLIED_CHANGES = "applied_changes"


def get_or_create_policy_table(namespace: Namespace) -> Table:
    """Return the policy table, creating an empty one if it does not exist."""
    return namespace.table(POLICY_TABLE).create(schemas.ACCESS_POLICY)


def _rewrite_policy_table(
    namespace: Namespace, transform: Callable[[DataFrame], DataFrame]
) -> None:
    with get_or_create_policy_table(namespace).commit() as commit:
        commit.replace(transform(commit.base.read()))


def _rights(
    namespace: Namespace, principal: str, pii_access: bool, allowed_region: str
) -> DataFrame:
    row = (principal, pii_access, allowed_region)
    return create_small_df(
        namespace.spark,
        [row],
        "principal string, pii_access boolean, allowed_region string",
    )


def register_principal(
    namespace: Namespace, principal: str, pii_access: bool, allowed_region: str
) -> None:
    """Upsert a principal, replacing any existing policy rows for them with a single row."""
    permissions = _rights(namespace, principal, pii_access, allowed_region)
    _rewrite_policy_table(
        namespace, lambda df: replace_by_key(df, permissions, ["principal"])
    )


def update_principal(
    namespace: Namespace, principal: str, pii_access: bool, allowed_region: str
) -> None:
    """Update the permissions on all of a principal's policy rows."""
    permissions = _rights(namespace, principal, pii_access, allowed_region)
    _rewrite_policy_table(
        namespace, lambda df: update_by_key(df, permissions, ["principal"])
    )


def register_principals(namespace: Namespace, changes: DataFrame) -> None:
    """Apply the registrations in a change log."""
    _rewrite_policy_table(namespace, lambda df: policy.apply_registrations(df, changes))


def update_principals(namespace: Namespace, changes: DataFrame) -> None:
    """Apply the updates in a change log."""
    _rewrite_policy_table(namespace, lambda df: policy.apply_updates(df, changes))


def revoke_principals(namespace: Namespace, changes: DataFrame) -> None:
    """Apply the deletions in a change log."""
    _rewrite_policy_table(namespace, lambda df: policy.apply_deletions(df, changes))


def replay_changes(namespace: Namespace, changes: DataFrame) -> None:
    """Replay a change log of mixed operations in order, skipping changes applied by earlier runs."""
    with get_or_create_policy_table(namespace).commit() as commit:
        applied = commit.base.side_table(APPLIED_CHANGES, schemas.POLICY_CHANGES)
        new_changes = commit.append(
            anti_join(changes, applied, ["change_id"]), APPLIED_CHANGES
        )
        commit.replace(policy.after_replay(commit.base.read(), new_changes))
