"""Learning analytics: learning curves, review queues and question discrimination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from scoremill.operators.dedup import keep_first
from scoremill.operators.joins import join_lookup, semi_join
from scoremill.operators.sequences import LookBack
from scoremill.operators.tallies import count_aggregates, with_accuracy

LEARNER_QUESTION_KEYS = ("user_id", "question_id")
ATTEMPT_ORDER = ("answered_at", "attempt_id")
# A correlation this close to zero is floating-point noise.
NEGLIGIBLE_CORRELATION = 1e-9


def number_attempts(attempts: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Number graded attempts per user and question (``try_no``) and add the previous result (``was_correct``).

    ``hot_keys`` holds the user-question pairs with too many attempts for one task, as reported by ``find_hot_groups``.
    """
    look_back = LookBack(
        LEARNER_QUESTION_KEYS,
        ATTEMPT_ORDER,
        sums={"tries_before": lit(1)},
        latest={"was_correct": col("is_correct")},
    )
    with_history = look_back.apply(
        attempts.filter(col("is_correct").isNotNull()), hot_keys
    )
    return with_history.withColumn("try_no", col("tries_before") + 1).drop(
        "tries_before"
    )


def learning_curve(attempts: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Compute accuracy by attempt number. ``recovered`` counts correct answers directly after an incorrect one."""
    numbered = number_attempts(
        attempts.filter(col("answered_at").isNotNull()), hot_keys
    )
    recovered = count_if(col("is_correct") & ~col("was_correct")).alias("recovered")
    curve = with_accuracy(
        numbered.groupBy("try_no").agg(*count_aggregates(), recovered)
    )
    return curve.select("try_no", "attempts", "correct", "accuracy_pct", "recovered")


def review_queue(
    attempts: DataFrame, questions: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Return the known questions each learner last answered incorrectly, with the number of consecutive misses."""
    last_success = coalesce(F.max(when(col("is_correct"), col("try_no"))), lit(0))
    attempt_stats = (
        number_attempts(attempts, hot_keys)
        .groupBy(*LEARNER_QUESTION_KEYS)
        .agg(
            count("*").alias("attempts"),
            (count("*") - last_success).alias("misses_in_a_row"),
            F.max("answered_at").alias("last_answered_at"),
        )
    )
    return semi_join(
        attempt_stats.filter(col("misses_in_a_row") > 0), questions, ["question_id"]
    )


def question_discrimination(attempts: DataFrame) -> DataFrame:
    """Correlate each question's first-attempt results with the learners' scores on their other first attempts.

    A hard question that strong learners get right has a high value; one near or below zero is probably faulty.
    """
    graded = attempts.filter(col("is_correct").isNotNull())
    first_attempts = keep_first(graded, LEARNER_QUESTION_KEYS, ATTEMPT_ORDER).select(
        *LEARNER_QUESTION_KEYS, col("is_correct").cast("int").alias("result")
    )
    user_totals = first_attempts.groupBy("user_id").agg(
        count("*").alias("tries"), F.sum("result").alias("successes")
    )
    rest_score = (col("successes") - col("result")) / (col("tries") - 1)
    scored = join_lookup(
        first_attempts, user_totals.filter(col("tries") > 1), ["user_id"]
    ).withColumn("rest", rest_score)

    has_variance = (F.min("result") < F.max("result")) & (F.min("rest") < F.max("rest"))
    correlation = try_divide(
        covar_pop("result", "rest"), stddev_pop("result") * stddev_pop("rest")
    )
    denoised = when(F.abs(correlation) <= NEGLIGIBLE_CORRELATION, 0.0).otherwise(
        correlation
    )
    return scored.groupBy("question_id").agg(
        count("*").alias("learners"),
        avg("result").alias("share_correct"),
        when(has_variance, denoised).alias("discrimination"),
    )
