"""Predict the probability that a learner answers a question correctly.

A logistic regression uses three historical accuracy features: per learner, per learner and domain, and per question.
To prevent target leakage, features are computed from training results only and exclude each training row's own
result, so they match what the model sees at inference time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    struct,
    xxhash64,
    zeroifnull,
)

from scoremill.operators.joins import join_lookup
from scoremill.scratch import materialize, materialize_with_metrics
from scoremill.session import run_concurrently

# Pseudo-count that smooths each feature towards the overall accuracy. New users and questions have only this prior.
PRIOR_ANSWERS = 5
MIN_PROBABILITY = 1e-4
STATS_COLUMNS = ("learner_record", "domain_record", "question_record")
COUNT_COLUMNS = ("trained", "right")
# Bin width in log odds. Training rows are binned so that the fit iterates over weighted bins instead of attempts.
GRID_WIDTH = 0.25


def _sum_counts_struct(name: str) -> Column:
    return struct(*[F.sum(column).alias(column) for column in COUNT_COLUMNS]).alias(
        name
    )


def _with_answer_stats(df: DataFrame) -> DataFrame:
    per_question = df.groupBy("question_id").agg(_sum_counts_struct("question_record"))
    per_domain = df.groupBy("user_id", "domain_key").agg(
        _sum_counts_struct("domain_record")
    )
    # Each window partition has one row per domain, regardless of the learner's attempt count.
    window = Window.partitionBy("user_id")
    learner_totals = struct(
        *[
            F.sum(f"domain_record.{name}").over(window).alias(name)
            for name in COUNT_COLUMNS
        ]
    )
    stats_dfs = [per_question, per_domain.withColumn("learner_record", learner_totals)]
    question_stats, learner_stats = run_concurrently(
        df.sparkSession, materialize, stats_dfs
    )
    return join_lookup(
        join_lookup(df, question_stats, ["question_id"]),
        learner_stats,
        ["user_id", "domain_key"],
    )


def _leave_one_out_log_odds(stats_column: str, base_rate: float) -> Column:
    correct = col(f"{stats_column}.right") - col("right")
    incorrect = col(f"{stats_column}.trained") - col("trained") - correct
    return log(
        (correct + PRIOR_ANSWERS * base_rate)
        / (incorrect + PRIOR_ANSWERS * (1 - base_rate))
    )


def _predicted_probability(features: DataFrame) -> Column:
    binned_columns = [
        (rint(col(name) / GRID_WIDTH) * GRID_WIDTH).alias(name)
        for name in STATS_COLUMNS
    ]
    bin_counts = materialize(
        features.filter("trained = 1").groupBy(*binned_columns, "right").count()
    )
    regression = LogisticRegression(
        labelCol="right", weightCol="count", family="binomial", regParam=1e-3, tol=1e-4
    )
    model = regression.fit(
        bin_counts.withColumn("features", array_to_vector(array(*STATS_COLUMNS)))
    )
    weighted = (
        weight * col(name)
        for weight, name in zip(model.coefficients.tolist(), STATS_COLUMNS, strict=True)
    )
    return 1 / (1 + exp(-sum(weighted, lit(model.intercept))))


def predict_later_attempts(
    attempts: DataFrame, questions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on graded attempts before ``cutoff`` and predict ``p_correct`` for every attempt at or after it."""
    domains = questions.groupBy("question_id").agg(F.min("domain").alias("domain"))
    is_holdout = col("answered_at") >= lit(cutoff)
    is_training = ~is_holdout & col("is_correct").isNotNull()
    dataset = join_lookup(
        attempts.filter(col("answered_at").isNotNull()),
        domains,
        ["question_id"],
        "left",
    ).select(
        "attempt_id",
        "user_id",
        "question_id",
        "is_correct",
        xxhash64("domain").alias("domain_key"),
        is_holdout.alias("later"),
        is_training.cast("int").alias("trained"),
        (is_training & col("is_correct")).cast("int").alias("right"),
    )
    df, totals = materialize_with_metrics(
        dataset, **{name: zeroifnull(F.sum(name)) for name in COUNT_COLUMNS}
    )

    base_rate = (totals["right"] + 1) / (totals["trained"] + 2)
    probability = lit(base_rate)
    if 0 < totals["right"] < totals["trained"]:
        log_odds = {
            name: _leave_one_out_log_odds(name, base_rate) for name in STATS_COLUMNS
        }
        df = _with_answer_stats(df).withColumns(log_odds)
        probability = _predicted_probability(df)
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    return df.filter("later").select(
        "attempt_id", "user_id", "question_id", "is_correct", clipped.alias("p_correct")
    )
