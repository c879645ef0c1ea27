"""Queries that fit models to the extracts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from scoremill.models.ability import fit_ability_and_difficulty
from scoremill.models.domains import suggest_domains
from scoremill.models.practice import resolve_identities, recommend_questions
from scoremill.models.prediction import predict_later_attempts
from scoremill.models.segments import segment_learners
from scoremill.queries.inputs import Inputs

TRAINING_CUT_OFF = datetime(2025, 5, 12, tzinfo=UTC)


def ability_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate learner ability and question difficulty, controlling for which learners answered which questions."""
    return fit_ability_and_difficulty(Inputs(spark, data_dir).attempts())


def predict_answer_correct(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Train on attempts before the cut-off and predict the probability that each later attempt is correct."""
    inputs = Inputs(spark, data_dir)
    return predict_later_attempts(inputs.attempts(), inputs.questions(), cut_off)


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster learners into four segments by their performance across domains."""
    return segment_learners(Inputs(spark, data_dir).fact())


def question_domain_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's assigned domain and the domain predicted from its text."""
    return suggest_domains(Inputs(spark, data_dir).questions())


def recommend_practice_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five questions per learner, unattempted in history or the app, that similar learners often miss."""
    inputs = Inputs(spark, data_dir)
    return recommend_questions(
        resolve_identities(inputs.all_attempts(), inputs.users()), inputs.questions()
    )
