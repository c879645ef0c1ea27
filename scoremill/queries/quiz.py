"""Quiz app queries across all sessions: identity resolution, options, question sampling, grading and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoremill.jobs.app import get_or_create_answer_table, grade_and_save, submit
from scoremill.jobs.sessions import open_visit_sessions, save_sessions
from scoremill.plans import grading
from scoremill.queries.inputs import Inputs, create_scratch_namespace
from scoremill.streaming.answers import grade_submissions


def viewer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each session's principals from its forwarded request headers."""
    return grading.session_principals(Inputs(spark, data_dir)["app_submissions"])


def option_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's lettered options and the letter of the correct answer."""
    return grading.option_labels(Inputs(spark, data_dir)["raw_questions"])


def option_pick_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selection count and share for each question's options."""
    inputs = Inputs(spark, data_dir)
    return grading.option_pick_shares(
        inputs["app_submissions"], inputs["raw_questions"]
    )


def session_question_draw(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Randomly sample ten questions per session without replacement."""
    inputs = Inputs(spark, data_dir)
    return grading.sample_questions(
        inputs["app_submissions"], inputs["raw_questions"], seed=seed
    )


def answer_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade, correct answer letter and explanation for each deduplicated submission."""
    inputs = Inputs(spark, data_dir)
    return grading.answer_feedback(inputs["app_submissions"], inputs["raw_questions"])


def session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score for each submitted session."""
    inputs = Inputs(spark, data_dir)
    return grading.session_scores(inputs["app_submissions"], inputs["raw_questions"])


def session_domain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted session's results by domain."""
    inputs = Inputs(spark, data_dir)
    return grading.session_results(
        inputs["app_submissions"], inputs["raw_questions"], "domain"
    )


def app_grade_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all submissions, append the new answers to a copy of the answer table, and return them."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark, app_attempts=inputs["app_attempts"])
    return grade_and_save(namespace, inputs["app_submissions"], inputs["raw_questions"])


def app_session_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a session per visit, sample its questions, then grade the visit's submissions by slot and save them."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(
        spark,
        app_attempts=inputs["app_attempts"],
        questions_app=inputs["raw_questions"],
    )
    visits = grading.with_principal(inputs["app_submissions"]).withColumnRenamed(
        "session_id", "visit_id"
    )
    open_visit_sessions(namespace, visits)
    return save_sessions(namespace, visits)


def app_submit_and_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit all answers, defaulting missing timestamps to the current time, and grade them with the streaming job."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark, questions_app=inputs["raw_questions"])
    submit(namespace, inputs["app_submissions"])
    grade_submissions(namespace)
    return get_or_create_answer_table(namespace).read()
