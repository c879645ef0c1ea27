"""Accuracy metrics updated incrementally from the answer stream. Late-arriving answers are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, window, xxhash64

from scoremill.functions.text import normalise_text
from scoremill.functions.times import utc_epoch_day
from scoremill.jobs.app import get_or_create_answer_table
from scoremill.jobs.maintenance import get_group_counts
from scoremill.operators.quality import filter_valid_rows
from scoremill.operators.tallies import (
    count_aggregates,
    roll_up,
    count_attempts,
    with_accuracy,
)
from scoremill.plans.accuracy import hardest_per_domain
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import Snapshot
from scoremill.streaming.answers import (
    gate_answers,
    get_validated_table,
    grade_submissions,
    get_rule_totals,
)
from scoremill.streaming.sinks import upsert_changed_groups

DOMAIN_ACCURACY = "live_domain_accuracy"
HOURLY_ACCURACY = "live_hourly_accuracy"
PRINCIPAL_ACCURACY = "live_principal_accuracy"
HARD_QUESTIONS = "live_hard_questions"
SOURCE_VERSIONS_PROPERTY = "source_versions"
VALIDATED_VERSION_PROPERTY = "gated_version"
LIVE_TALLIES = "live_tallies"
# Number of hash partitions for per-user and per-question tables, which do not grow with history.
NUM_BUCKETS = 16


def _refresh_if_stale(
    namespace: Namespace,
    name: str,
    sources: Sequence[str],
    build: Callable[..., DataFrame],
) -> None:
    """Recompute a table from its source snapshots if any source has changed since the last refresh."""
    snapshots = [namespace.table(source).snapshot() for source in sources]
    versions = [snapshot.version for snapshot in snapshots]
    table = namespace.table(name)
    if table.snapshot().notes.get(SOURCE_VERSIONS_PROPERTY) != versions:
        table.replace(build(*snapshots), **{SOURCE_VERSIONS_PROPERTY: versions})


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), lit(NUM_BUCKETS))


def _stream_valid_answers(namespace: Namespace) -> DataFrame:
    return filter_valid_rows(get_or_create_answer_table(namespace).read_stream())


def refresh_domain_accuracy(namespace: Namespace) -> None:
    """Refresh domain accuracy from the fact table and the validated answers.

    Reads only answers validated since the last refresh. The fact table is scanned only if it has changed and has no
    up-to-date precomputed counts.
    """
    _refresh_if_stale(
        namespace,
        "history_domain_tallies",
        ["fact_attempt"],
        lambda fact: get_group_counts(fact, ["domain"]),
    )
    validated = get_validated_table(namespace).snapshot()
    with namespace.table(DOMAIN_ACCURACY).commit() as commit:
        new_df = count_attempts(
            validated.appended_since(commit.notes.get(VALIDATED_VERSION_PROPERTY, 0)),
            ["domain"],
        )
        existing_df = commit.base.side_table(LIVE_TALLIES, new_df.schema)
        live_df = commit.replace(
            roll_up(existing_df.unionByName(new_df), ["domain"]), LIVE_TALLIES
        )
        commit.replace(
            with_accuracy(
                roll_up(
                    live_df.unionByName(namespace.read("history_domain_tallies")),
                    ["domain"],
                )
            )
        )
        commit.notes[VALIDATED_VERSION_PROPERTY] = validated.version


def refresh_live_metrics(namespace: Namespace) -> DataFrame:
    """Validate new answers, refresh domain accuracy, and return cumulative totals for each data quality rule."""
    gate_answers(namespace)
    refresh_domain_accuracy(namespace)
    return get_rule_totals(namespace)


def run_answer_loop(namespace: Namespace) -> DataFrame:
    """Grade, save and validate new submissions, then refresh the metrics. Each stage tracks its own progress."""
    grade_submissions(namespace)
    return refresh_live_metrics(namespace)


def update_hourly_accuracy(namespace: Namespace) -> None:
    """Update accuracy per UTC hour and domain. No watermark is set, so late answers still update their window."""
    counts_df = count_attempts(
        _stream_valid_answers(namespace), [window("answered_at", "1 hour"), "domain"]
    )
    accuracy_df = (
        with_accuracy(counts_df)
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    epoch_day = utc_epoch_day(col("hour_start"))
    upsert_changed_groups(
        accuracy_df,
        namespace.table(HOURLY_ACCURACY),
        ["hour_start", "domain"],
        epoch_day,
    )


def update_principal_accuracy(namespace: Namespace) -> None:
    """Update accuracy and the latest answer timestamp per app user and normalised domain."""
    grouped = _stream_valid_answers(namespace).groupBy(
        "principal", normalise_text("domain").alias("domain")
    )
    counts_df = grouped.agg(
        *count_aggregates(), F.max("answered_at").alias("last_answered_at")
    )
    keys = ["principal", "domain"]
    accuracy_df = with_accuracy(counts_df).select(
        *keys, "attempts", "correct", "accuracy_pct", "last_answered_at"
    )
    upsert_changed_groups(
        accuracy_df,
        namespace.table(PRINCIPAL_ACCURACY),
        keys,
        _hash_bucket("principal"),
    )


def update_hard_questions(namespace: Namespace) -> None:
    """Update the ten hardest questions per domain, ranking per-question counts to avoid rescanning attempts."""

    def aggregate_history(attempts: Snapshot) -> DataFrame:
        return count_attempts(
            attempts.read().filter(col("is_correct").isNotNull()), ["question_id"]
        )

    def rank_questions(
        history: Snapshot, live: Snapshot, questions: Snapshot
    ) -> DataFrame:
        return hardest_per_domain(
            roll_up(history.read().unionByName(live.read()), ["question_id"]),
            questions.read(),
        )

    def refresh_ranking() -> None:
        _refresh_if_stale(
            namespace,
            "history_question_tallies",
            ["silver_attempts"],
            aggregate_history,
        )
        sources = [
            "history_question_tallies",
            "live_question_tallies",
            "silver_questions",
        ]
        _refresh_if_stale(namespace, HARD_QUESTIONS, sources, rank_questions)

    live_counts_df = count_attempts(_stream_valid_answers(namespace), ["question_id"])
    target = namespace.table("live_question_tallies")
    upsert_changed_groups(
        live_counts_df,
        target,
        ["question_id"],
        _hash_bucket("question_id"),
        refresh_ranking,
    )
    refresh_ranking()
