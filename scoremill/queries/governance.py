"""Governance queries that apply row filters, column masks and tag-based policies per viewer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scoremill import schemas
from scoremill.frames import create_empty_df
from scoremill.functions.masks import EMAIL_TAG, MASK_BY_TAG
from scoremill.jobs import governance
from scoremill.jobs.grants import grant, build_read_grants
from scoremill.jobs.policy import update_principal
from scoremill.jobs.views import VIEWS, publish_views
from scoremill.operators.access import Rights, filter_policy_by_viewers, rows_per_viewer
from scoremill.plans import accuracy, gold, silver, tags, visibility
from scoremill.queries.inputs import (
    ANALYST,
    COACH,
    STEWARD,
    STEWARD_REGION,
    VIEWERS,
    Inputs,
    create_scratch_namespace,
)
from scoremill.reader import Reader
from scoremill.sources.namespace import DEFAULT_CATALOG, DEFAULT_SCHEMA

REGION_REPORT = """
    SELECT :viewer AS viewer, region, email, count(*) AS attempts, count_if(is_correct) AS correct
    FROM v_attempt_enriched
    GROUP BY region, email
    HAVING count(*) >= :min_attempts
"""


def _extract_tags(inputs: Inputs) -> DataFrame:
    return tags.filter_by_schema(
        inputs["tag_assignments"], DEFAULT_CATALOG, DEFAULT_SCHEMA
    )


def _create_view_reader(inputs: Inputs, viewer: str) -> Reader:
    namespace = create_scratch_namespace(
        inputs.spark,
        fact_attempt=inputs.fact(session_details=True),
        app_attempts=inputs["app_attempts"],
        dim_user=inputs.users(),
        dim_question=inputs.questions(),
        access_policy=inputs["access_policy"],
    )
    governance.protect_user_dimension(namespace)
    publish_views(namespace, list(VIEWS))
    grant(namespace, build_read_grants(viewer, *VIEWS))
    return Reader(namespace, viewer)


def governed_users(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = VIEWERS
) -> DataFrame:
    """Return the user dimension per viewer, with the policy's region filter and email mask applied."""
    inputs = Inputs(spark, data_dir)
    return visibility.governed_users(
        inputs.users(), filter_policy_by_viewers(inputs["access_policy"], viewers)
    )


def mask_levels(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = VIEWERS
) -> DataFrame:
    """Return emails unmasked, partially masked or fully masked according to each viewer's mask level."""
    inputs = Inputs(spark, data_dir)
    masked_df = visibility.users_by_mask_level(
        inputs.users(), filter_policy_by_viewers(inputs["access_policy"], viewers)
    )
    return masked_df.select("viewer", "user_id", "region", "mask_level", "email")


def multi_attribute_filter(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = VIEWERS
) -> DataFrame:
    """Return the users visible to each viewer under a row filter on role, region and department."""
    inputs = Inputs(spark, data_dir)
    visible_df = visibility.users_by_role(
        inputs.users(), filter_policy_by_viewers(inputs["access_policy"], viewers)
    )
    return visible_df.select(
        "viewer", "user_id", "display_name", "region", "department"
    )


def group_governed_users(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = VIEWERS
) -> DataFrame:
    """Return the user dimension per viewer, using permissions from direct and nested account groups."""
    inputs = Inputs(spark, data_dir)
    policy = visibility.memberships_to_policy(
        visibility.resolve_memberships(inputs["group_members"], viewers)
    )
    governed_df = visibility.governed_users(inputs.users(), policy)
    return governed_df.select("viewer", "user_id", "display_name", "email", "region")


def nested_group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and transitive account group memberships with their nesting depth."""
    return visibility.resolve_memberships(Inputs(spark, data_dir)["group_members"])


def entitlement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users visible to each entitled staff member, with emails masked where required."""
    inputs = Inputs(spark, data_dir)
    return visibility.entitlement_matrix(
        inputs.users(), silver.clean_access_control(inputs["raw_access_control"])
    )


def principal_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user rows and attempts visible to each principal and report whether emails are unmasked."""
    inputs = Inputs(spark, data_dir)
    return visibility.access_overview(
        inputs["access_policy"], inputs.users(), inputs.fact()
    )


def attempt_enriched(
    spark: SparkSession, data_dir: str, *, viewer: str = ANALYST
) -> DataFrame:
    """Join attempts to user details with the viewer's row filter and email mask applied."""
    inputs = Inputs(spark, data_dir)
    rights = Rights(inputs["access_policy"], viewer)
    users = rights.shown(rights.visible(inputs.users()), {"email": [EMAIL_TAG]})
    return gold.enriched_attempts(inputs.fact(session_details=True), users)


def accuracy_breakdowns(
    spark: SparkSession, data_dir: str, *, viewer: str = ANALYST
) -> DataFrame:
    """Return the viewer's dashboard metrics as a cube over region, department, domain and mode."""
    inputs = Inputs(spark, data_dir)
    users = Rights(inputs["access_policy"], viewer).visible(inputs.users())
    return accuracy.accuracy_cube(inputs.fact(session_details=True), users)


def region_summary(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = VIEWERS
) -> DataFrame:
    """Return accuracy by region per viewer. Access covers entire regions, so each is aggregated only once."""
    inputs = Inputs(spark, data_dir)
    regions = accuracy.region_summary(inputs.fact(), inputs.users())
    return rows_per_viewer(
        regions, filter_policy_by_viewers(inputs["access_policy"], viewers)
    ).select("viewer", *regions.columns)


def tagged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in the production schema that are tagged as email addresses."""
    return tags.columns_tagged(_extract_tags(Inputs(spark, data_dir)), EMAIL_TAG)


def tag_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tag assignment log into a registry table and return each object's current tags."""
    namespace = create_scratch_namespace(spark)
    governance.apply_tag_assignments(
        namespace, Inputs(spark, data_dir)["tag_assignments"]
    )
    return namespace.read(governance.TAG_REGISTRY).drop("assignment_id")


def tag_policy_masks(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[str] = (ANALYST, COACH)
) -> DataFrame:
    """Return value counts for every email-tagged column after applying each viewer's masks."""
    inputs = Inputs(spark, data_dir)
    tables = {
        name: inputs[name]
        for name in ("raw_users", "app_attempts", "raw_access_control")
    }
    tags_by_table = tags.masking_tags(_extract_tags(inputs), tables, [EMAIL_TAG])
    unpivoted_dfs = [
        create_empty_df(
            spark,
            "viewer string, table_name string, column_name string, shown_value string",
        )
    ]
    for viewer in viewers:
        rights = Rights(inputs["access_policy"], viewer)
        for name, column_tags in tags_by_table.items():
            id_columns = [lit(viewer).alias("viewer"), lit(name).alias("table_name")]
            masked_df = rights.shown(tables[name], column_tags)
            unpivoted_dfs.append(
                masked_df.unpivot(
                    id_columns, list(column_tags), "column_name", "shown_value"
                )
            )
    values_df = reduce(DataFrame.unionByName, unpivoted_dfs)
    return values_df.groupBy(*values_df.columns).agg(count("*").alias("row_count"))


def multi_pii_masks(
    spark: SparkSession, data_dir: str, *, viewer: str = ANALYST
) -> DataFrame:
    """Return raw users with the viewer's tag-based masks applied to emails, phone numbers and SSNs."""
    inputs = Inputs(spark, data_dir)
    users = inputs["raw_users"]
    tags_by_table = tags.masking_tags(
        _extract_tags(inputs), {"raw_users": users}, list(MASK_BY_TAG)
    )
    return Rights(inputs["access_policy"], viewer).shown(
        users, tags_by_table.get("raw_users", {})
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all tables for columns and nested fields with likely PII and report whether each is tagged."""
    inputs = Inputs(spark, data_dir)
    return tags.detect_pii_columns(
        {name: inputs[name] for name in schemas.BY_TABLE}, _extract_tags(inputs)
    )


def governance_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up governance on the user dimension and read it as the steward before and after restricting their access."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(
        spark, dim_user=inputs.users(), access_policy=inputs["access_policy"]
    )
    reader = Reader(namespace, STEWARD)

    def read_users(phase: str) -> DataFrame:
        return reader.read("dim_user").select(
            lit(phase).alias("phase"), "user_id", "display_name", "email", "region"
        )

    governance.set_up_governance(namespace, STEWARD)
    full_access_df = read_users("full")
    update_principal(
        namespace, STEWARD, pii_access=False, allowed_region=STEWARD_REGION
    )
    return full_access_df.union(read_users("restricted"))


def governance_after_rebuild(
    spark: SparkSession, data_dir: str, *, viewer: str = ANALYST
) -> DataFrame:
    """Protect an empty user dimension, rebuild it, and count the viewer's visible rows by region and email."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark, access_policy=inputs["access_policy"])
    users = inputs.users()
    dim_user = namespace.table("dim_user").create(users.schema)
    governance.protect_user_dimension(namespace)
    grant(namespace, build_read_grants(viewer, "dim_user"))
    dim_user.replace(users)
    return (
        Reader(namespace, viewer)
        .read("dim_user")
        .groupBy("region", "email")
        .agg(count("*").alias("user_rows"))
    )


def analysis_views_build(
    spark: SparkSession, data_dir: str, *, viewer: str = ANALYST
) -> DataFrame:
    """Publish the analysis views over stored tables and query them for attempt counts by source."""
    attempts = _create_view_reader(Inputs(spark, data_dir), viewer).read(
        "v_all_attempts"
    )
    return attempts.groupBy("source").agg(count("*").alias("attempts"))


def governed_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    viewer: str = ANALYST,
    query: str = REGION_REPORT,
    min_attempts: int = 1,
) -> DataFrame:
    """Run SQL on the published views with the viewer's filters and masks. Defaults to counts by region and email."""
    return _create_view_reader(Inputs(spark, data_dir), viewer).sql(
        query, min_attempts=min_attempts
    )
