"""Access policy changes. Each function applies a change log to the policy and returns the updated policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, struct, when

from scoremill.operators.dedup import keep_first
from scoremill.operators.joins import join_lookup, anti_join
from scoremill.operators.keyed import replace_by_key, update_by_key

RIGHTS_COLUMNS = ("pii_access", "allowed_region")
CHANGE_ORDER = ("changed_at", "change_id")
# A registration is a delete followed by an insert.
CLEARING_CHANGES = ("delete", "register")
ADDING_CHANGES = ("insert", "register")


def _latest_rights(changes: DataFrame, change_type: str) -> DataFrame:
    requests = changes.filter(col("change_type") == change_type)
    return keep_first(
        requests, ["principal"], [desc(name) for name in CHANGE_ORDER]
    ).select("principal", *RIGHTS_COLUMNS)


def apply_registrations(policy: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each principal's latest registration, replacing all of their existing rows."""
    return replace_by_key(policy, _latest_rights(changes, "register"), ["principal"])


def apply_updates(policy: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the rights from each principal's latest update to all of their rows."""
    return update_by_key(policy, _latest_rights(changes, "update"), ["principal"])


def apply_deletions(policy: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove all rows for principals with a delete request."""
    return anti_join(
        policy, changes.filter(col("change_type") == "delete"), ["principal"]
    )


def after_replay(policy: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the policy that results from replaying the full change log in order.

    No sequential processing is needed. A row is kept unless a later delete or registration removes it, and it takes
    the rights of the latest update if that is newer than the row. Both checks use order-independent max aggregates.
    """
    change_type = col("change_type")
    position = struct(*CHANGE_ORDER)
    latest_changes = changes.groupBy("principal").agg(
        F.max(when(change_type.isin(*CLEARING_CHANGES), position)).alias("cleared"),
        F.max(
            when(
                change_type == "update",
                struct(position.alias("position"), *RIGHTS_COLUMNS),
            )
        ).alias("update"),
    )
    inserts = changes.filter(change_type.isin(*ADDING_CHANGES)).select(
        "principal", *RIGHTS_COLUMNS, position.alias("created")
    )
    joined = join_lookup(
        policy.unionByName(inserts, allowMissingColumns=True),
        latest_changes,
        ["principal"],
        "left",
    )

    def is_after_creation(position_col: str) -> Column:
        return col(position_col).isNotNull() & (
            isnull("created") | (col("created") < col(position_col))
        )

    is_updated = is_after_creation("update.position")
    rights = {
        name: when(is_updated, col("update")[name]).otherwise(col(name))
        for name in RIGHTS_COLUMNS
    }
    return (
        joined.filter(~is_after_creation("cleared"))
        .withColumns(rights)
        .select(*policy.columns)
    )
