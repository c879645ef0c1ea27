"""Silver and gold layer queries: cleaning, dimensional modelling and incremental updates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoremill.jobs import incremental
from scoremill.jobs.gold import build_extended_fact, build_fact, build_gold
from scoremill.jobs.maintenance import get_file_ranges
from scoremill.jobs.silver import CLEANING_SPECS, build_silver, build_cleaning_report
from scoremill.plans import accuracy, gold, silver
from scoremill.queries.inputs import Inputs, create_scratch_namespace

# Monthly batch boundaries for the attempt feed. Each date starts a new batch.
CUT_OFFS = (date(2025, 4, 1), date(2025, 5, 1))


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated users with trimmed text and lowercase emails, excluding null IDs."""
    return Inputs(spark, data_dir).users()


def silver_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's ID, normalised domain and text, excluding null IDs and duplicate rows."""
    return Inputs(spark, data_dir).questions()


def silver_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed attempt history, deduplicated to the earliest row per attempt."""
    return Inputs(spark, data_dir).attempts(session_details=True)


def silver_access_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct staff entitlements: principal, region and PII access."""
    return silver.clean_access_control(Inputs(spark, data_dir)["raw_access_control"])


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four silver tables using the extracts as bronze, and return a row count reconciliation."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    bronze = {feed: inputs[f"raw_{feed}"] for feed in CLEANING_SPECS}
    build_silver(namespace, bronze)
    return build_cleaning_report(namespace, bronze)


def fact_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attempt fact table, clustered by domain and user, and read it back."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    build_fact(
        namespace,
        inputs.attempts(session_details=True, rare_repeats=True),
        inputs.questions(),
    )
    return namespace.read("fact_attempt")


def fact_file_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attempt fact table and return the per-file domain and user ranges that enable data skipping."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    build_fact(
        namespace,
        inputs.attempts(session_details=True, rare_repeats=True),
        inputs.questions(),
    )
    return get_file_ranges(namespace.table("fact_attempt"), gold.FACT_CLUSTERING)


def fact_with_app_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a fact table of historical and app attempts, both with domains from the question bank."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    attempts = inputs.attempts(session_details=True, rare_repeats=True)
    build_extended_fact(namespace, attempts, inputs["app_attempts"], inputs.questions())
    return namespace.read("fact_attempt_extended")


def all_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical attempts and live app answers into a common schema with a source column."""
    return Inputs(spark, data_dir).all_attempts(session_details=True)


def agg_domain_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt counts, correct answer counts and accuracy by user and domain."""
    return gold.user_domain_accuracy(Inputs(spark, data_dir).fact())


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension, fact and aggregate tables, then roll up the aggregate by domain, lowest accuracy first."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    build_silver(
        namespace,
        {feed: inputs[f"raw_{feed}"] for feed in ("users", "questions", "attempts")},
    )
    build_gold(namespace)
    return accuracy.sort_by_lowest_accuracy(
        accuracy.weighted_domain_accuracy(namespace.read("agg_domain_accuracy"))
    )


def silver_attempts_merge(
    spark: SparkSession, data_dir: str, *, cut_offs: Sequence[date] = CUT_OFFS
) -> DataFrame:
    """Merge the attempt feed into the silver table in batches. ``batch_no`` is each retained row's source batch."""
    namespace = create_scratch_namespace(spark)
    for batch_no, batch_df in incremental.split_into_batches(
        Inputs(spark, data_dir)["raw_attempts"], cut_offs
    ):
        incremental.merge_attempts(namespace, batch_df, batch_no)
    return namespace.read("silver_attempts").drop("replaced")


def agg_accuracy_incremental(
    spark: SparkSession, data_dir: str, *, cut_offs: Sequence[date] = CUT_OFFS
) -> DataFrame:
    """Incrementally update the user-by-domain aggregate table and return a snapshot for each batch."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark, silver_questions=inputs.questions())
    snapshots = []
    for batch_no, batch_df in incremental.split_into_batches(
        inputs["raw_attempts"], cut_offs
    ):
        incremental.merge_attempts(namespace, batch_df, batch_no)
        incremental.update_aggregate(namespace)
        snapshots.append(
            namespace.read("agg_domain_accuracy").select(
                lit(batch_no).alias("batch_no"), "*"
            )
        )
    return reduce(DataFrame.union, snapshots).drop("graded")
