"""Access control queries that exercise stored grants, rule sets and mask policies through the readers enforcing them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from scoremill.frames import create_empty_df, create_small_df
from scoremill.functions.masks import EMAIL_TAG
from scoremill.jobs import governance, grants
from scoremill.jobs.governance import MaskPolicy, Protections
from scoremill.jobs.grants import Grant
from scoremill.jobs.views import publish_views
from scoremill.plans import gold, privileges
from scoremill.plans.privileges import (
    WILDCARD_PRINCIPAL,
    MODIFY,
    SELECT,
    USE_CATALOG,
    USE_SCHEMA,
)
from scoremill.queries.inputs import (
    ANALYST,
    COACH,
    VIEWERS,
    Inputs,
    create_scratch_namespace,
)
from scoremill.reader import Reader
from scoremill.session import run_concurrently
from scoremill.sql_guard import AccessDeniedError

APP = "app@svc.example"
REGIONAL_ENTRY = Grant("region_Velmora", USE_SCHEMA)
# Minimum grants required by each group and the app's service account.
LEAST_PRIVILEGES = (
    Grant("everyone", USE_CATALOG),
    Grant("everyone", SELECT, "agg_domain_accuracy"),
    Grant("pii_readers", USE_SCHEMA),
    Grant("pii_readers", SELECT, "v_attempt_enriched"),
    REGIONAL_ENTRY,
    Grant("hq_stewards", SELECT),
    *grants.build_read_grants(APP, "questions_app", "app_attempts"),
    Grant(APP, MODIFY, "app_attempts"),
)
GRANTED_OBJECTS = (
    "bronze_users",
    "silver_users",
    "dim_user",
    "agg_domain_accuracy",
    "questions_app",
    "app_attempts",
    "v_attempt_enriched",
)
MASK_POLICIES = (
    MaskPolicy("user_email", "email", table="dim_user", column="email"),
    MaskPolicy("pii_tag", "hidden", tag="pii"),
    MaskPolicy("email_tag", "email", tag=EMAIL_TAG),
)


def _literal_columns(**values: object) -> list[Column]:
    return [lit(value).alias(name) for name, value in values.items()]


def _query_as_readers(
    readers: Sequence[Reader], query: Callable[[Reader], Iterable[DataFrame]]
) -> DataFrame:
    """Run ``query`` as each reader and union the results. Rights are resolved concurrently, at call time."""
    results = run_concurrently(
        readers[0].namespace.spark,
        lambda reader: reduce(DataFrame.union, query(reader)),
        readers,
    )
    return reduce(DataFrame.union, results)


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective table privileges of each user and the app, resolved from stored grants and nested groups."""
    members = Inputs(spark, data_dir)["group_members"]
    namespace = create_scratch_namespace(spark)
    grants.grant(namespace, LEAST_PRIVILEGES)
    principals = privileges.non_group_principals(members).union(
        create_small_df(spark, [(APP,)], "principal string")
    )
    return privileges.effective_privileges(
        principals, namespace.read(grants.GRANT_TABLE), members, GRANTED_OBJECTS
    )


def least_privilege_run(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = (*VIEWERS, APP)
) -> DataFrame:
    """Check each viewer's read access to each layer, before and after revoking one region's ``USE SCHEMA`` grant."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(
        spark,
        bronze_users=inputs["raw_users"],
        silver_users=inputs.users(),
        dim_user=inputs.users(),
        fact_attempt=inputs.fact(session_details=True),
        questions_app=inputs["raw_questions"],
        **{
            name: inputs[name]
            for name in ("app_attempts", "access_policy", "group_members")
        },
    )
    namespace.table("agg_domain_accuracy").replace(
        gold.user_domain_accuracy(namespace.read("fact_attempt"))
    )
    governance.protect_user_dimension(namespace)
    publish_views(namespace, ["v_attempt_enriched"])
    readers = [Reader(namespace, viewer) for viewer in viewers]

    def check_read_access(reader: Reader) -> Iterable[DataFrame]:
        denied = []
        for name in GRANTED_OBJECTS:
            try:
                df = reader.read(name)
            except AccessDeniedError:
                denied.append((reader.viewer, name, False, None))
            else:
                labels = _literal_columns(
                    viewer=reader.viewer, object_name=name, allowed=True
                )
                yield df.select(*labels, count("*").alias("row_count"))
        yield create_small_df(
            spark,
            denied,
            "viewer string, object_name string, allowed boolean, row_count bigint",
        )

    grants.grant(namespace, LEAST_PRIVILEGES)
    before_revoke = _query_as_readers(readers, check_read_access).select(
        *_literal_columns(phase="granted"), "*"
    )
    grants.revoke(namespace, [REGIONAL_ENTRY])
    return before_revoke.union(
        _query_as_readers(readers, check_read_access).select(
            *_literal_columns(phase="revoked"), "*"
        )
    )


def stored_rule_sets(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = VIEWERS
) -> DataFrame:
    """Count attempts and learners in a published view with ``dim_user`` governed by groups, roles and mask levels in turn."""
    inputs = Inputs(spark, data_dir)
    access_tables = {name: inputs[name] for name in ("access_policy", "group_members")}
    fact = inputs.fact(session_details=True)
    namespace = create_scratch_namespace(
        spark, fact_attempt=fact, dim_user=inputs.users(), **access_tables
    )
    governance.protect_user_dimension(namespace)
    publish_views(namespace, ["v_attempt_enriched"])
    grants.grant(
        namespace, grants.build_read_grants(WILDCARD_PRINCIPAL, "v_attempt_enriched")
    )
    readers = [Reader(namespace, viewer) for viewer in viewers]

    def read_attempts(reader: Reader) -> Iterable[DataFrame]:
        yield reader.read("v_attempt_enriched").select(
            *_literal_columns(viewer=reader.viewer), "region", "email", "user_id"
        )

    def query_with_rule_set(rule_set: str) -> DataFrame:
        governance.add_protections(
            namespace, Protections(rule_sets={"dim_user": rule_set})
        )
        return _query_as_readers(readers, read_attempts).select(
            *_literal_columns(rule_set=rule_set), "*"
        )

    visible_attempts = reduce(
        DataFrame.union, map(query_with_rule_set, ("groups", "roles", "levels"))
    )
    return visible_attempts.groupBy("rule_set", "viewer", "region", "email").agg(
        count("*").alias("attempts"), count_distinct("user_id").alias("learners")
    )


def named_mask_policies(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = (ANALYST, COACH)
) -> DataFrame:
    """Count the values each viewer sees in columns with a mask policy, before and after the first policy is dropped."""
    inputs = Inputs(spark, data_dir)
    tables = {"raw_users": inputs["raw_users"], "dim_user": inputs.users()}
    namespace = create_scratch_namespace(
        spark, access_policy=inputs["access_policy"], **tables
    )
    governance.apply_tag_assignments(namespace, inputs["tag_assignments"])
    grants.grant(namespace, grants.build_read_grants(WILDCARD_PRINCIPAL, *tables))
    readers = [Reader(namespace, viewer) for viewer in viewers]

    def read_governed_values(reader: Reader) -> Iterable[DataFrame]:
        column_names = (
            "viewer",
            "table_name",
            "column_name",
            "policy_name",
            "shown_value",
        )
        yield create_empty_df(
            spark, ", ".join(f"{name} string" for name in column_names)
        )
        for table in tables:
            if policies := reader.mask_policies(table):
                cells = [
                    struct(lit(name), lit(policy.name), name)
                    for name, policy in policies.items()
                ]
                typed_cells = [
                    cell.cast(
                        "struct<column_name string, policy_name string, value string>"
                    )
                    for cell in cells
                ]
                yield reader.read(table).select(
                    lit(reader.viewer), lit(table), inline(array(*typed_cells))
                )

    governance.add_protections(
        namespace, Protections(mask_policies=list(MASK_POLICIES))
    )
    before_drop = _query_as_readers(readers, read_governed_values).select(
        *_literal_columns(phase="created"), "*"
    )
    governance.drop_mask_policy(namespace, MASK_POLICIES[0].name)
    values = before_drop.union(
        _query_as_readers(readers, read_governed_values).select(
            *_literal_columns(phase="dropped"), "*"
        )
    )
    return values.groupBy(*values.columns).agg(count("*").alias("row_count"))
