"""The quiz app's session lifecycle: assign a unique id, sample questions, then grade and save the answers."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    current_timestamp,
    lit,
    to_json,
    uuid,
)

from scoremill.functions.identity import generate_session_id
from scoremill.jobs.app import QUESTION_TABLE, get_or_create_answer_table
from scoremill.operators.dedup import keep_first
from scoremill.operators.joins import prefilter_by_keys, semi_join, anti_join
from scoremill.plans.grading import ANSWER_KEY, APP_MODE, sample_questions, grade
from scoremill.scratch import MaterializedSteps, temporary_steps
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import LOOKUP_COLUMN_PROPERTY, Table

SESSION_TABLE = "app_sessions"
SESSION_SCHEMA = (
    "visit_id string, principal string, session_id string, slot int, question_id bigint"
)


def get_or_create_session_table(namespace: Namespace) -> Table:
    """Return the table of questions sampled for each opened session, creating an empty one if it does not exist."""
    return namespace.table(SESSION_TABLE).create(
        SESSION_SCHEMA, **{LOOKUP_COLUMN_PROPERTY: "visit_id"}
    )


def open_visit_sessions(namespace: Namespace, visits: DataFrame) -> DataFrame:
    """Open a session for each new ``visit_id`` under its minimum ``principal``; return sessions of all given visits."""
    visits = (
        visits.dropna(subset="visit_id")
        .groupBy("visit_id")
        .agg(F.min("principal").alias("principal"))
    )
    with get_or_create_session_table(namespace).commit() as commit, temporary_steps(
        namespace.spark
    ) as steps:
        existing = commit.base.read()
        new_visits = anti_join(
            visits, prefilter_by_keys(existing, visits, "visit_id"), ["visit_id"]
        )
        used_ids = existing.select("session_id").union(
            get_or_create_answer_table(namespace).read().select("session_id")
        )
        sessions = _assign_unique_session_ids(steps, new_visits, used_ids)
        session_questions = sessions.join(
            sample_questions(sessions, namespace.read(QUESTION_TABLE)), "session_id"
        )
        commit.append(session_questions.select(existing.columns))
    return _get_visit_sessions(commit.outcome().read(), visits)


def open_sessions(
    namespace: Namespace, learners: DataFrame, event_key: str
) -> DataFrame:
    """Open one session per ``principal`` for the event identified by ``event_key``, such as a practice day."""
    visit_id = to_json(array("principal", lit(event_key))).alias("visit_id")
    return open_visit_sessions(
        namespace, learners.dropna(subset="principal").select(visit_id, "principal")
    )


def save_sessions(namespace: Namespace, choices: DataFrame) -> DataFrame:
    """Grade and save the opened session of each ``visit_id`` in ``choices``; return the newly persisted answers.

    The earliest submitted ``selected`` option in each ``slot`` is graded, and unanswered slots are marked incorrect.
    Each answer gets a UUID and the save timestamp. Sessions that were already saved are skipped.
    """
    order = [asc_nulls_last("submitted_at"), asc_nulls_last("selected")]
    deduped = keep_first(choices, ["visit_id", "slot"], order).select(
        "visit_id", "slot", "selected"
    )
    slots = _get_visit_sessions(
        get_or_create_session_table(namespace).read(), choices
    ).join(deduped, ["visit_id", "slot"], "left")
    with get_or_create_answer_table(namespace).commit() as commit:
        saved = commit.base.read()
        unsaved = anti_join(
            slots, prefilter_by_keys(saved, slots, "session_id"), ["session_id"]
        )
        metadata = {
            "attempt_id": uuid(),
            "mode": lit(APP_MODE),
            "answered_at": current_timestamp(),
        }
        commit.append(
            grade(unsaved, namespace.read(QUESTION_TABLE))
            .withColumns(metadata)
            .select(saved.columns)
        )
    appended = commit.outcome().appended_since(commit.base.version)
    return appended.join(slots.drop("principal"), list(ANSWER_KEY)).select(
        "visit_id", "slot", "selected", *saved.columns
    )


def _get_visit_sessions(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    return semi_join(
        prefilter_by_keys(sessions, visits, "visit_id"), visits, ["visit_id"]
    )


def _assign_unique_session_ids(
    steps: MaterializedSteps, visits: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Assign each visit an unused id, retrying as needed: 12-digit hex ids do collide across millions of sessions."""
    pending = steps.store(visits)
    assigned = visits.limit(0).withColumn("session_id", lit(""))
    for attempt in count():
        candidates = pending.withColumn(
            "session_id", generate_session_id(col("visit_id"), attempt)
        )
        reserved = prefilter_by_keys(used_ids, candidates, "session_id").union(
            assigned.select("session_id")
        )
        unique = steps.store(
            anti_join(
                keep_first(candidates, ["session_id"], ["visit_id"]),
                reserved,
                ["session_id"],
            )
        )
        assigned = assigned.union(unique)
        pending, metrics = steps.store_measured(
            anti_join(pending, unique, ["visit_id"]), visits=F.count("*")
        )
        if not metrics["visits"]:
            return assigned
