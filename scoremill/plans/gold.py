"""Gold layer: the attempt fact table, its core aggregate, user enrichment and unions with live app answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from scoremill.operators.joins import shuffle_hash_if_bounded, join_lookup
from scoremill.operators.tallies import (
    per_attempt_counts,
    count_attempts,
    with_accuracy,
)

# The two sources of attempts: the ingested answer history and the live app.
HISTORY_SOURCE = "seed"
APP_SOURCE = "app"

FACT_COLUMNS = (
    "attempt_id",
    "user_id",
    "question_id",
    "domain",
    "is_correct",
    "mode",
    "session_id",
    "answered_at",
)
FACT_CLUSTERING = ("domain", "user_id")
USER_DETAIL_COLUMNS = ("display_name", "email", "region", "department")


def _app_is_correct() -> Column:
    return col("is_correct") != 0


def with_domain(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Join the question's domain to each attempt. Duplicate question rows fan out; unmatched attempts are dropped."""
    return join_lookup(
        attempts, questions.select("question_id", "domain"), ["question_id"]
    )


def attempt_fact(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Build the attempt fact table, including session columns when present."""
    fact = with_domain(attempts, questions)
    return fact.select(*[name for name in FACT_COLUMNS if name in fact.columns])


def user_domain_accuracy(fact: DataFrame) -> DataFrame:
    """Compute the core metric, accuracy per user and domain. Ungraded attempts count as incorrect."""
    return with_accuracy(count_attempts(fact, ["user_id", "domain"]), among="attempts")


def enriched_attempts(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich attempts with user attributes. Any row filter and column masks on ``users`` also apply to the result."""
    joined = join_lookup(
        fact,
        shuffle_hash_if_bounded(users.select("user_id", *USER_DETAIL_COLUMNS)),
        ["user_id"],
    )
    return joined.select(
        "attempt_id",
        "user_id",
        *USER_DETAIL_COLUMNS,
        "question_id",
        "domain",
        "is_correct",
        "mode",
        "answered_at",
    )


def all_attempts(fact: DataFrame, answers: DataFrame) -> DataFrame:
    """Union history and app answers in a common schema. App rows are not validated, and any non-zero result is true."""
    common_columns = [
        name
        for name in ("question_id", "domain", "is_correct", "mode", "answered_at")
        if name in fact.columns
    ]

    def align_schema(df: DataFrame, source: str, actor_column: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            col(actor_column).cast("string").alias("actor"),
            *common_columns,
        )

    app_attempts = answers.withColumn("is_correct", _app_is_correct())
    return align_schema(fact, HISTORY_SOURCE, "user_id").unionByName(
        align_schema(app_attempts, APP_SOURCE, "principal")
    )


def history_tallies(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute counts by question and domain that sum to the fact table's totals, without building the fact table.

    Attempts are pre-aggregated to one row per question, so hot keys do not skew the join.
    """
    return with_domain(count_attempts(attempts, ["question_id"]), questions)


def all_tallies(history_counts: DataFrame, answers: DataFrame) -> DataFrame:
    """Union :func:`history_tallies` output with app answers as additive counts by source, question and domain."""
    app_counts = per_attempt_counts(
        answers, [lit(APP_SOURCE).alias("source"), "question_id", "domain"]
    )
    return app_counts.unionByName(
        history_counts.withColumn("source", lit(HISTORY_SOURCE))
    )


def extended_fact(
    attempts: DataFrame, answers: DataFrame, questions: DataFrame
) -> DataFrame:
    """Build the fact table from both sources, using the question's domain rather than the copy saved by the app."""
    history = attempts.withColumns(
        {"source": lit(HISTORY_SOURCE), "attempt_id": col("attempt_id").cast("string")}
    )
    app_attempts = answers.drop("domain").withColumns(
        {"source": lit(APP_SOURCE), "is_correct": _app_is_correct()}
    )
    combined = with_domain(
        history.unionByName(app_attempts, allowMissingColumns=True), questions
    )
    return combined.select(
        "source", "attempt_id", "user_id", "principal", *FACT_COLUMNS[2:]
    )
