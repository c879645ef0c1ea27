"""Streaming pipeline that grades, stores, validates and deduplicates live answers."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    struct,
    timestamp_seconds,
    when,
)

from scoremill import schemas
from scoremill.frames import create_small_df
from scoremill.functions.times import SECONDS_PER_DAY, utc_epoch_day
from scoremill.jobs.app import (
    QUESTION_TABLE,
    get_or_create_answer_table,
    append_new_answers,
    get_or_create_submission_table,
)
from scoremill.operators.quality import (
    ALL_RULES,
    ANSWER_RULES,
    filter_valid_rows,
    evaluate_rules,
)
from scoremill.plans.grading import ANSWER_KEY
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import Commit, Table
from scoremill.streaming.sinks import drain_stream

log = logging.getLogger(__name__)

VALIDATED_ANSWERS = "gated_app_attempts"
DISTINCT_ANSWERS = "distinct_app_attempts"
RULE_COUNTS = "rule_counts"
RULE_COUNTS_SCHEMA = "version bigint, rule_name string, passed bigint, failed bigint"
# Sort order for deduplication: the first duplicate in ascending order is kept.
ANSWER_PRECEDENCE = ("answered_at", "attempt_id")


def grade_submissions(namespace: Namespace) -> None:
    """Grade new submissions and store each answer once, even if its session is resubmitted."""

    def grade_batch(commit: Commit, batch_df: DataFrame) -> None:
        append_new_answers(commit, batch_df, namespace.read(QUESTION_TABLE))

    drain_stream(
        get_or_create_submission_table(namespace).read_stream(),
        get_or_create_answer_table(namespace),
        grade_batch,
    )


def get_validated_table(namespace: Namespace) -> Table:
    """Return the table of answers that passed the quality rules, creating it if it does not exist."""
    return namespace.table(VALIDATED_ANSWERS).create(schemas.APP_ATTEMPTS)


def gate_answers(namespace: Namespace, rules: Mapping[str, str] = ANSWER_RULES) -> None:
    """Append new answers that pass all quality rules to the validated table.

    Pass and fail counts per rule are observed during the write and stored in the same commit.
    """

    def validate_batch(commit: Commit, batch_df: DataFrame) -> None:
        observation = Observation()
        counts = [
            array(count_if(is_valid), count_if(~is_valid)).alias(name)
            for name, is_valid in evaluate_rules(rules).items()
        ]
        commit.append(filter_valid_rows(batch_df.observe(observation, *counts), rules))
        rows = [
            (commit.version, name, passed, failed)
            for name, (passed, failed) in observation.get.items()
        ]
        commit.append(
            create_small_df(namespace.spark, rows, RULE_COUNTS_SCHEMA).coalesce(1),
            RULE_COUNTS,
        )
        log.info("new answers that passed and failed each rule: %s", observation.get)

    drain_stream(
        get_or_create_answer_table(namespace).read_stream(),
        get_validated_table(namespace),
        validate_batch,
    )


def get_rule_totals(
    namespace: Namespace, rules: Mapping[str, str] = ANSWER_RULES
) -> DataFrame:
    """Return cumulative pass and fail counts per rule, or zeros if no answers have been processed."""
    batch_counts = (
        get_validated_table(namespace)
        .snapshot()
        .side_table(RULE_COUNTS, RULE_COUNTS_SCHEMA)
    )
    zero_counts = create_small_df(
        namespace.spark,
        [(0, name, 0, 0) for name in (*rules, ALL_RULES)],
        RULE_COUNTS_SCHEMA,
    )
    totals = [F.sum(outcome).alias(outcome) for outcome in ("passed", "failed")]
    return batch_counts.union(zero_counts).groupBy("rule_name").agg(*totals)


def deduplicate_answers(namespace: Namespace) -> None:
    """Keep the earliest valid answer per session and question, since a repeated save generates new attempt ids.

    A duplicate can arrive arbitrarily late and may have the earlier timestamp, so the stream has no watermark. Its
    state holds the earliest record per answer and the days of all its duplicates. The table is partitioned by day, and
    a micro-batch rewrites only the partitions that contain or previously contained its answers.
    """
    day = utc_epoch_day(col("answered_at"))
    valid_df = filter_valid_rows(get_or_create_answer_table(namespace).read_stream())
    earliest = F.min(struct(*ANSWER_PRECEDENCE, struct("*").alias("answer")))["answer"]
    deduplicated_df = valid_df.groupBy(*ANSWER_KEY).agg(
        earliest.alias("answer"), collect_set(day).alias("days")
    )

    def upsert_batch(commit: Commit, batch_df: DataFrame) -> None:
        exploded_df = batch_df.select(
            "answer.*", explode("days").alias("_day")
        ).withColumn("_outdated", col("_day") != day)
        tombstone_time = when(
            col("_outdated"), timestamp_seconds(col("_day") * SECONDS_PER_DAY)
        )
        changes_df = exploded_df.withColumn(
            "answered_at", tombstone_time.otherwise(col("answered_at"))
        )
        commit.upsert(changes_df, ANSWER_KEY, day, delete_where=col("_outdated"))

    drain_stream(
        deduplicated_df,
        namespace.table(DISTINCT_ANSWERS).create(schemas.APP_ATTEMPTS),
        upsert_batch,
        "update",
    )
