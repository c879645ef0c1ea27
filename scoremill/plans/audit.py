"""PII access reports from the catalog audit log. Delivery is at-least-once, so events may have exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from scoremill.operators.access import any_row_grants
from scoremill.operators.joins import semi_join
from scoremill.operators.sequences import HOT_GROUP_ROWS, LookBack, find_hot_groups
from scoremill.plans.policy import ADDING_CHANGES, CLEARING_CHANGES
from scoremill.plans.tags import sensitive_tables

READ_ACTION = "getTable"

# Sort order of a principal's events. The stored policy has a null timestamp and sorts first; changes sort before reads
# with the same timestamp.
_TIMELINE_ORDER = ("event_time", "is_read", "event_id")


def table_reads(audit_log: DataFrame) -> DataFrame:
    """Extract flattened read events from a batch or streaming audit log, without deduplicating."""
    return audit_log.filter(col("action_name") == READ_ACTION).select(
        "event_id", "event_time", "user_identity.email", "request_params.full_name_arg"
    )


def sensitive_reads(reads: DataFrame, tags: DataFrame) -> DataFrame:
    """Return deduplicated reads of tables that have a PII-tagged column."""
    table_names = sensitive_tables(tags).withColumnRenamed("full_name", "full_name_arg")
    return semi_join(reads, table_names, ["full_name_arg"]).distinct()


def summarize_table_readers(audit_log: DataFrame, name_pattern: str) -> DataFrame:
    """Return read counts and first/last read times per reader for tables whose full name matches a LIKE pattern."""
    reads = (
        table_reads(audit_log)
        .filter(col("full_name_arg").like(name_pattern))
        .distinct()
    )
    return reads.groupBy("email", "full_name_arg").agg(
        count("*").alias("read_count"),
        F.min("event_time").alias("first_read"),
        F.max("event_time").alias("last_read"),
    )


def pii_right_usage(
    audit_log: DataFrame, policy: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the PII read count and last read time per principal with PII access, so unused grants can be revoked."""
    reads = sensitive_reads(table_reads(audit_log), tags).groupBy(
        col("email").alias("principal")
    )
    usage = reads.agg(
        count("*").alias("read_count"), F.max("event_time").alias("last_read")
    )
    pii_principals = (
        policy.filter("pii_access AND principal IS NOT NULL")
        .select("principal")
        .distinct()
    )
    return pii_principals.join(usage, "principal", "left").fillna({"read_count": 0})


def _policy_events(policy: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert the stored policy and its changes to events that clear rows, add rows or set PII access.

    An insert without PII access leaves ``sets_pii`` null, because the principal's other rows may still grant it.
    """
    change_type = col("change_type")
    has_pii = coalesce("pii_access", lit(False))
    initial_events = policy.groupBy("principal").agg(
        count("*").alias("adds"), any_row_grants(col("pii_access")).alias("sets_pii")
    )
    change_events = changes.select(
        "principal",
        col("changed_at").alias("event_time"),
        col("change_id").alias("event_id"),
        change_type.isin(*CLEARING_CHANGES).alias("clears"),
        change_type.isin(*ADDING_CHANGES).cast("bigint").alias("adds"),
        when(
            change_type.isin("update", *CLEARING_CHANGES)
            | ((change_type == "insert") & has_pii),
            has_pii,
        ).alias("sets_pii"),
    )
    events = initial_events.unionByName(change_events, allowMissingColumns=True).filter(
        col("principal").isNotNull()
    )
    return events.withColumnRenamed("principal", "email").withColumn(
        "is_read", lit(False)
    )


def reads_against_policy(
    audit_log: DataFrame,
    policy: DataFrame,
    changes: DataFrame,
    table: str,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Return the reader's point-in-time policy row count and access level for each read of a table.

    Reads and changes are unioned into one timeline per principal to avoid joining each read to every earlier change.
    The active rows are those added since the last clear; the latest PII setting applies only if it affected any rows.
    """
    reads = (
        table_reads(audit_log)
        .filter(col("full_name_arg") == table)
        .drop("full_name_arg")
    )
    events = _policy_events(policy, changes)
    hot_groups = find_hot_groups(
        reads.select("email").union(changes.select("principal")),
        ["email"],
        hot_group_rows,
    )
    timeline = (
        reads.distinct()
        .withColumn("is_read", lit(True))
        .unionByName(events, allowMissingColumns=True)
    )

    rows_added = col("added_before")
    timeline = LookBack(
        ["email"], _TIMELINE_ORDER, sums={"added_before": col("adds")}
    ).apply(timeline, hot_groups)
    state_columns = {
        "added_when_cleared": when(col("clears"), rows_added),
        "added_when_pii_set": when(
            col("sets_pii").isNotNull(), rows_added + col("adds")
        ),
        "pii": col("sets_pii"),
    }
    timeline = LookBack(["email"], _TIMELINE_ORDER, latest=state_columns).apply(
        timeline, hot_groups
    )

    rows_removed = coalesce("added_when_cleared", lit(0))
    is_unmasked = col("pii") & (col("added_when_pii_set") > rows_removed)
    level = (
        when(rows_added == rows_removed, "none")
        .when(is_unmasked, "clear")
        .otherwise("masked")
    )
    return timeline.filter("is_read").select(
        "event_id",
        "event_time",
        "email",
        (rows_added - rows_removed).alias("policy_rows"),
        level.alias("access_level"),
    )
