"""Accuracy reports and learning analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoremill.operators.sequences import find_hot_groups
from scoremill.plans import accuracy, estimates, gold, learning, people
from scoremill.queries.inputs import Inputs


def domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy per domain across historical and app attempts, lowest first."""
    return accuracy.sort_by_lowest_accuracy(
        accuracy.accuracy_by(Inputs(spark, data_dir).all_tallies(), "domain")
    )


def source_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy per source (live app or answer history)."""
    return accuracy.accuracy_by(Inputs(spark, data_dir).all_tallies(), "source")


def hard_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions with at least three attempts, including their text, lowest accuracy first."""
    inputs = Inputs(spark, data_dir)
    return accuracy.sort_by_lowest_accuracy(
        accuracy.question_accuracy(inputs.all_tallies(), inputs.questions())
    )


def questions_below_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hard questions with accuracy below 50%."""
    inputs = Inputs(spark, data_dir)
    return accuracy.question_accuracy(inputs.all_tallies(), inputs.questions()).filter(
        col("accuracy_pct") < 50
    )


def weakest_domain_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's lowest-accuracy domain."""
    return accuracy.weakest_domains(Inputs(spark, data_dir).all_attempts())


def daily_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day accuracy per domain."""
    return accuracy.daily_trend(Inputs(spark, data_dir).all_attempts())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy by attempt number (counted per learner and question), to show whether repetition helps."""
    inputs = Inputs(spark, data_dir)
    hot_keys = find_hot_groups(inputs["raw_attempts"], learning.LEARNER_QUESTION_KEYS)
    return learning.learning_curve(inputs.attempts(), hot_keys)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's questions whose latest attempt was incorrect, as candidates for review sessions."""
    inputs = Inputs(spark, data_dir)
    hot_keys = find_hot_groups(inputs["raw_attempts"], learning.LEARNER_QUESTION_KEYS)
    return learning.review_queue(inputs.attempts(), inputs["raw_questions"], hot_keys)


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each question separates strong from weak learners, to tell hard questions from faulty ones."""
    return learning.question_discrimination(Inputs(spark, data_dir).attempts())


def person_history_vs_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each person's historical and app accuracy, joined on email address."""
    inputs = Inputs(spark, data_dir)
    return people.history_versus_app(
        inputs.users(), inputs.fact(), inputs["app_attempts"]
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs connected by shared email addresses, so re-registered learners count as one person."""
    return people.linked_accounts(Inputs(spark, data_dir).users())


def approx_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active learner counts per domain."""
    return estimates.active_actors(Inputs(spark, data_dir).all_attempts())


def approx_accuracy_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of learner accuracy per domain."""
    return estimates.accuracy_percentiles(
        gold.user_domain_accuracy(Inputs(spark, data_dir).fact())
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and questions with at least 1% of raw attempts, such as shared accounts."""
    return estimates.find_heavy_hitters(
        Inputs(spark, data_dir)["raw_attempts"], ["user_id", "question_id"]
    )
