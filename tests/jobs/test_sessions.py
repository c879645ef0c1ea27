import re
import uuid
from datetime import UTC, datetime

import pytest

from scoremill import schemas
from scoremill.jobs import app, sessions
from scoremill.queries.inputs import Inputs
from scoremill.queries.quiz import app_session_run, app_submit_and_grade
from tests.rows import to_multiset, records
from tests.school import answer, minute

CHOICES_SCHEMA = "visit_id string, slot int, selected int, submitted_at timestamp"


@pytest.fixture
def school(namespace, csv_folder):
    app.load_app_tables(namespace, csv_folder)
    return namespace


def test_session_id_is_stable_and_unique_per_learner_and_occasion(frame, school):
    learners_df = frame("principal string", ("ann",), ("ann",), ("bo",), (None,))
    monday_df, rerun_df, tuesday_df = (
        sessions.open_sessions(school, learners_df, day)
        for day in ("monday", "monday", "tuesday")
    )
    assert to_multiset(monday_df.select("principal", "question_id")) == to_multiset(
        [("ann", 10), ("ann", 20), ("bo", 10), ("bo", 20)]
    )
    assert to_multiset(monday_df) == to_multiset(rerun_df)
    assert len(to_multiset(monday_df.union(tuesday_df).select("session_id"))) == 4


def test_new_session_ids_are_unique_despite_collisions(frame, school, monkeypatch):
    monkeypatch.setattr("scoremill.functions.identity.SESSION_ID_DIGITS", 1)
    app.get_or_create_answer_table(school).append(
        frame("session_id string", *[(f"app-{digit}",) for digit in range(6)])
    )
    sessions_df = sessions.open_visit_sessions(
        school, frame("visit_id string, principal string", *zip("abcde", "ABCDE"))
    )
    ids = {
        session_id for (session_id,) in to_multiset(sessions_df.select("session_id"))
    }
    assert len(ids) == 5 and min(ids) > "app-5"


def test_sampled_questions_are_graded_and_saved_once(frame, school):
    app.get_or_create_answer_table(school).append(
        frame(schemas.APP_ATTEMPTS, answer("before"))
    )
    sessions_df = sessions.open_visit_sessions(
        school, frame("visit_id string, principal string", ("v", "bo"), ("v", "ann"))
    )
    correct = {10: 0, 20: 1}[sessions_df.filter("slot = 0").first().question_id]
    choices_df = frame(
        CHOICES_SCHEMA,
        ("v", 0, 1 - correct, minute(2)),
        ("v", 0, correct, minute(1)),
        ("v", 0, 1 - correct, None),
    )
    saved_df = sessions.save_sessions(school, choices_df)
    graded_df = saved_df.select("slot", "selected", "is_correct", "principal")
    assert to_multiset(graded_df) == to_multiset(
        [(0, correct, 1, "ann"), (1, None, 0, "ann")]
    )
    assert to_multiset(saved_df.select(sessions_df.columns)) == to_multiset(sessions_df)
    assert sessions.save_sessions(school, choices_df).isEmpty()
    answers_df = school.read(app.ANSWER_TABLE)
    assert to_multiset(answers_df) == to_multiset(
        saved_df.select(answers_df.columns)
    ) + to_multiset([answer("before")])


def test_every_visit_saves_full_session_with_current_timestamp(spark, data_dir):
    started_at = datetime.now(UTC)
    saved_rows = records(app_session_run(spark, data_dir))
    visits = to_multiset(
        Inputs(spark, data_dir)["app_submissions"].select("session_id")
    )
    assert to_multiset(
        (row["visit_id"], row["slot"]) for row in saved_rows
    ) == to_multiset((*visit, slot) for visit in visits for slot in range(10))
    assert len({row["session_id"] for row in saved_rows}) == len(visits)
    assert len({uuid.UUID(row["attempt_id"]) for row in saved_rows}) == len(saved_rows)
    assert all(
        re.fullmatch("app-[0-9a-f]{12}", row["session_id"]) for row in saved_rows
    )
    assert all(
        started_at <= row["answered_at"] <= datetime.now(UTC) for row in saved_rows
    )


def test_missing_choice_timestamps_default_to_submission_time(spark, awkward_dir):
    started_at = datetime.now(UTC)
    timestamps = [
        row["answered_at"] for row in records(app_submit_and_grade(spark, awkward_dir))
    ]
    assert min(timestamps) < started_at < max(timestamps)
