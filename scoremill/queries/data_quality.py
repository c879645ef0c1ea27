"""Data quality checks for the source feeds and the question bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoremill.plans import data_quality
from scoremill.queries.inputs import Inputs


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user and question ids that are still duplicated after cleaning, and the join fan-out they cause."""
    inputs = Inputs(spark, data_dir)
    return data_quality.key_conflicts(
        inputs.users(), inputs.questions(), inputs.attempts()
    )


def attempt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw attempt counts against the rows accepted and the rows dropped at each step."""
    inputs = Inputs(spark, data_dir)
    return data_quality.reconcile_attempts(
        inputs["raw_attempts"], inputs["raw_users"], inputs["raw_questions"]
    )


def repeated_attempt_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate attempts by which columns differ, to show what each deduplication strategy removes."""
    return data_quality.classify_duplicates(Inputs(spark, data_dir)["raw_attempts"])


def gated_vs_ungated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare domain accuracy with and without the quality gate, to explain why the views and the live metric differ."""
    inputs = Inputs(spark, data_dir)
    return data_quality.compare_gated_accuracy(
        inputs.history_tallies(), inputs["app_attempts"]
    )


def app_domain_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app answers whose denormalised domain does not match the question dimension."""
    inputs = Inputs(spark, data_dir)
    return data_quality.domain_mismatches(inputs["app_attempts"], inputs.questions())


def question_bank_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report questions that the app cannot display or grade, with the reason."""
    return data_quality.validate_question_bank(Inputs(spark, data_dir)["raw_questions"])
