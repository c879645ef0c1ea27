"""Manage the quiz app's question, submission and answer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, current_timestamp

from scoremill import schemas
from scoremill.frames import to_struct_type
from scoremill.functions.casts import conform_to_schema
from scoremill.jobs.bronze import get_feed_files
from scoremill.jobs.maintenance import get_row_counts
from scoremill.operators.joins import prefilter_by_keys, anti_join
from scoremill.plans.grading import ANSWER_KEY, graded_answers
from scoremill.sources.csv_loader import read_all
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import LOOKUP_COLUMN_PROPERTY, Commit, Table

QUESTION_TABLE = "questions_app"
SUBMISSION_TABLE = "app_submissions"
ANSWER_TABLE = "app_attempts"


def get_or_create_submission_table(namespace: Namespace) -> Table:
    """Return the append-only submission table, creating an empty one if it does not exist."""
    return namespace.table(SUBMISSION_TABLE).create(schemas.APP_SUBMISSIONS)


def get_or_create_answer_table(namespace: Namespace) -> Table:
    """Return the append-only answer table, creating an empty one if it does not exist."""
    return namespace.table(ANSWER_TABLE).create(
        schemas.APP_ATTEMPTS, **{LOOKUP_COLUMN_PROPERTY: "session_id"}
    )


def load_app_tables(namespace: Namespace, csv_folder: str) -> DataFrame:
    """Overwrite the question table from its feed, ensure the answer table exists, and return both row counts."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in to_struct_type(schemas.RAW_QUESTIONS)
    }
    namespace.table(QUESTION_TABLE).replace(
        conform_to_schema(
            read_all(get_feed_files(namespace, csv_folder, "questions")), column_types
        )
    )
    get_or_create_answer_table(namespace)
    return get_row_counts(namespace, [QUESTION_TABLE, ANSWER_TABLE])


def submit(namespace: Namespace, submissions: DataFrame) -> None:
    """Append submissions for the streaming job to grade, defaulting a null ``submitted_at`` to the current time."""
    timestamped_submissions = submissions.withColumn(
        "submitted_at", coalesce("submitted_at", current_timestamp())
    )
    append_submissions(namespace, timestamped_submissions)


def append_submissions(namespace: Namespace, submissions: DataFrame) -> None:
    """Append submissions unchanged, repartitioned by answer key.

    Submissions with the same key are written to one file, so no micro-batch reads a later one before an earlier one.
    """
    get_or_create_submission_table(namespace).append(
        submissions.repartition(*ANSWER_KEY)
    )


def append_new_answers(
    commit: Commit, submissions: DataFrame, question_bank: DataFrame
) -> None:
    """Append graded answers to an answer table commit, skipping (session, question) keys that already exist."""
    existing_answers = prefilter_by_keys(commit.base.read(), submissions, "session_id")
    commit.append(
        anti_join(
            graded_answers(submissions, question_bank), existing_answers, ANSWER_KEY
        )
    )


def grade_and_save(
    namespace: Namespace, submissions: DataFrame, question_bank: DataFrame
) -> DataFrame:
    """Grade submissions, save one answer per session and question, and return the newly inserted answers.

    The write is atomic and idempotent, so it is safe to retry after any failure.
    """
    with get_or_create_answer_table(namespace).commit() as commit:
        append_new_answers(commit, submissions, question_bank)
    return commit.outcome().appended_since(commit.base.version)
