"""Queries that apply access policy changes and audit table reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoremill.jobs import policy
from scoremill.plans import audit
from scoremill.queries.inputs import Inputs, create_scratch_namespace
from scoremill.sources.namespace import DEFAULT_CATALOG, DEFAULT_SCHEMA, Namespace


def _run_policy_job(
    inputs: Inputs, job: Callable[[Namespace, DataFrame], None]
) -> DataFrame:
    namespace = create_scratch_namespace(
        inputs.spark, access_policy=inputs["access_policy"]
    )
    job(namespace, inputs["policy_changes"])
    return namespace.read(policy.POLICY_TABLE)


def policy_bulk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending registrations to a copy of the policy table and return it."""
    return _run_policy_job(Inputs(spark, data_dir), policy.register_principals)


def policy_bulk_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending updates to a copy of the policy table and return it."""
    return _run_policy_job(Inputs(spark, data_dir), policy.update_principals)


def policy_bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending deletions to a copy of the policy table and return it."""
    return _run_policy_job(Inputs(spark, data_dir), policy.revoke_principals)


def policy_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all pending changes in order on a copy of the policy table and return it."""
    return _run_policy_job(Inputs(spark, data_dir), policy.replay_changes)


def audit_pii_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read counts and first and last read times per principal for tables matching ``%dim_user%``."""
    return audit.summarize_table_readers(
        Inputs(spark, data_dir)["audit_log"], "%dim_user%"
    )


def audit_reads_against_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reader's point-in-time access level for each logged read of the production user dimension."""
    inputs = Inputs(spark, data_dir)
    table = f"{DEFAULT_CATALOG}.{DEFAULT_SCHEMA}.dim_user"
    return audit.reads_against_policy(
        inputs["audit_log"], inputs["access_policy"], inputs["policy_changes"], table
    )


def pii_right_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether principals with PII access have used it, for periodic access reviews."""
    inputs = Inputs(spark, data_dir)
    return audit.pii_right_usage(
        inputs["audit_log"], inputs["access_policy"], inputs["tag_assignments"]
    )
