"""Streaming results must match a single batch run, regardless of micro-batch boundaries or job failures."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, timestamp_seconds, unix_seconds

from scoremill import schemas
from scoremill.functions.text import normalise_text
from scoremill.jobs.app import ANSWER_TABLE, QUESTION_TABLE, SUBMISSION_TABLE
from scoremill.jobs.governance import apply_tag_assignments
from scoremill.operators.dedup import keep_first
from scoremill.operators.quality import filter_valid_rows
from scoremill.operators.tallies import count_attempts, with_accuracy
from scoremill.plans import accuracy, gold, grading
from scoremill.queries.inputs import Inputs
from scoremill.queries.policy_sql import DAILY_SENSITIVE_READS_SQL
from scoremill.streaming import answers, audit, metrics
from scoremill.streaming.sinks import LAST_BATCH_PROPERTY
from tests.definitions import assert_matches_reference_sql
from tests.rows import to_multiset
from tests.school import answer


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def valid(inputs):
    return filter_valid_rows(inputs["app_attempts"])


@pytest.fixture
def stream(namespace, inputs, run_with_crashes):
    """Return a helper that runs a job on half the input, on the rest with injected crashes, then with no new input."""

    def run(job, table_name=ANSWER_TABLE, splits=None):
        first_df, second_df = splits or inputs[table_name].randomSplit(
            [1.0, 1.0], seed=0
        )
        namespace.table(table_name).append(first_df)
        job(namespace)
        namespace.table(table_name).append(second_df)
        run_with_crashes(lambda: job(namespace))
        job(namespace)
        return namespace

    return run


def test_validates_and_counts_each_answer_exactly_once(stream, inputs, valid):
    namespace = stream(answers.gate_answers)
    assert to_multiset(namespace.read(answers.VALIDATED_ANSWERS)) == to_multiset(valid)
    totals = {
        name: (passed, failed)
        for name, passed, failed in to_multiset(answers.get_rule_totals(namespace))
    }
    assert totals["all_rules"][0] == valid.count()
    assert (
        totals["valid_answered_at"][1]
        == inputs["app_attempts"].filter("answered_at IS NULL").count()
    )
    assert list(map(sum, totals.values())) == [inputs["app_attempts"].count()] * 4


def test_deduplication_keeps_earliest_record_regardless_of_arrival_order(stream, valid):
    expected = keep_first(valid, grading.ANSWER_KEY, ["answered_at", "attempt_id"])
    assert expected.count() < valid.count()
    assert to_multiset(
        stream(answers.deduplicate_answers).read(answers.DISTINCT_ANSWERS)
    ) == to_multiset(expected)


def test_late_answers_are_aggregated_by_utc_event_hour(stream, valid):
    hour = timestamp_seconds(floor(unix_seconds("answered_at") / 3600) * 3600)
    expected = with_accuracy(count_attempts(valid, [hour, "domain"]))
    assert to_multiset(
        stream(metrics.update_hourly_accuracy).read(metrics.HOURLY_ACCURACY)
    ) == to_multiset(expected)


def test_principal_accuracy_keeps_latest_event_time_regardless_of_arrival_order(
    stream, valid
):
    grouped = valid.groupBy("principal", normalise_text("domain"))
    actual = stream(metrics.update_principal_accuracy).read(metrics.PRINCIPAL_ACCURACY)
    assert to_multiset(actual.drop("accuracy_pct")) == to_multiset(
        grouped.agg(count("*"), F.sum("is_correct"), F.max("answered_at"))
    )


def test_ranking_includes_historical_and_streamed_attempts(
    stream, namespace, inputs, valid
):
    namespace.table("silver_attempts").replace(inputs.attempts())
    namespace.table("silver_questions").replace(inputs.questions())
    history_df = (
        inputs.attempts()
        .selectExpr("question_id", "int(is_correct) AS is_correct")
        .dropna()
    )
    counts_df = count_attempts(
        history_df.union(valid.select(history_df.columns)), ["question_id"]
    )
    expected = accuracy.hardest_per_domain(counts_df, inputs.questions())
    assert to_multiset(
        stream(metrics.update_hard_questions).read(metrics.HARD_QUESTIONS)
    ) == to_multiset(expected)


def test_answer_loop_grades_and_aggregates_each_submission_exactly_once(
    stream, namespace, inputs
):
    namespace.table("fact_attempt").replace(inputs.fact())
    namespace.table(QUESTION_TABLE).replace(inputs["raw_questions"])
    submissions_df = inputs["app_submissions"]
    is_early = expr("submitted_at < TIMESTAMP '2025-03-31 00:00:00Z'").eqNullSafe(True)
    stream(
        metrics.run_answer_loop,
        SUBMISSION_TABLE,
        [submissions_df.filter(is_early), submissions_df.filter(~is_early)],
    )

    graded_df = grading.graded_answers(submissions_df, inputs["raw_questions"])
    assert to_multiset(namespace.read(ANSWER_TABLE)) == to_multiset(graded_df)
    expected = accuracy.domain_summary(
        gold.all_attempts(inputs.fact(), filter_valid_rows(graded_df))
    )
    assert to_multiset(namespace.read(metrics.DOMAIN_ACCURACY)) == to_multiset(expected)


def test_audit_events_are_deduplicated_across_runs(stream, namespace, inputs):
    apply_tag_assignments(namespace, inputs["tag_assignments"])
    stream(audit.count_sensitive_reads, audit.AUDIT_TABLE)
    assert_matches_reference_sql(
        namespace.read(audit.SENSITIVE_READS),
        DAILY_SENSITIVE_READS_SQL,
        inputs.data_dir,
    )


def test_backlog_is_fully_processed_in_bounded_micro_batches(
    namespace, inputs, valid, monkeypatch
):
    monkeypatch.setattr("scoremill.sources.tables.MAX_BYTES_PER_MICRO_BATCH", 1)
    namespace.table(ANSWER_TABLE).append(inputs["app_attempts"].repartition(3))
    answers.gate_answers(namespace)
    assert (
        answers.get_validated_table(namespace).snapshot().notes[LAST_BATCH_PROPERTY]
        == 2
    )
    assert to_multiset(namespace.read(answers.VALIDATED_ANSWERS)) == to_multiset(valid)


def test_late_duplicate_rewrites_only_affected_date_partitions(frame, namespace):
    history = [answer(f"day {day}", question=day, at=day * 1440) for day in range(20)]
    earlier_duplicate = answer("earlier", question=7, at=2 * 1440)
    for rows in (history, [earlier_duplicate]):
        before = namespace.table(answers.DISTINCT_ANSWERS).snapshot()
        namespace.table(ANSWER_TABLE).append(frame(schemas.APP_ATTEMPTS, *rows))
        answers.deduplicate_answers(namespace)
    after = before.table.snapshot()
    assert to_multiset(after.read()) == to_multiset(
        [*history[:7], earlier_duplicate, *history[8:]]
    )
    assert len(set(before.folders()) & set(after.folders())) == 18
