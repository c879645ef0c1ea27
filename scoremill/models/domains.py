"""Predict a question's domain from its text, to fill in missing domains and detect mislabelled questions.

The model is naive Bayes, which depends only on counts. Subtracting a question's own contribution gives the exact
leave-one-out model, which prevents label leakage without retraining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from scoremill.functions.text import words
from scoremill.operators.dedup import keep_first
from scoremill.operators.joins import join_lookup
from scoremill.scratch import materialize

SMOOTHING = 1.0
# Evidence is summed as integer millionths, so that floating-point summation order cannot affect ties.
EVIDENCE_UNIT = 1e-6


def _most_common_other_label(domain_stats: DataFrame) -> Column:
    """Return the most frequent label among all other questions, the fallback when no words are shared with them."""
    top_domains = (
        domain_stats.orderBy(desc("questions"), "candidate")
        .select("candidate", "questions")
        .take(2)
    )
    if not top_domains:
        return lit(None).cast("string")
    (top_label, top_count), *others = top_domains
    remaining = [
        (-count, label)
        for label, count in [(top_label, top_count - 1), *others]
        if count
    ]
    return when(
        col("domain") == top_label, min(remaining)[1] if remaining else None
    ).otherwise(top_label)


def _most_likely_domains(
    vocabulary: DataFrame, labels: DataFrame, domain_stats: DataFrame
) -> DataFrame:
    """Return each question's top-scoring ``candidate`` among domains where another question shares a word with it."""
    own_count = col("candidate").eqNullSafe(col("domain")).cast("int")
    word_counts = (
        vocabulary.filter(col("domain").isNotNull())
        .groupBy("word", col("domain").alias("candidate"))
        .count()
    )
    leave_one_out_count = col("count") - own_count
    evidence = (
        join_lookup(vocabulary, word_counts, ["word"])
        .filter(leave_one_out_count > 0)
        .groupBy("question_id", "candidate")
        .agg(
            F.sum(
                (log1p(leave_one_out_count / SMOOTHING) / EVIDENCE_UNIT).cast("bigint")
            ).alias("evidence")
        )
    )
    vocab_size = vocabulary.select(count_distinct("word")).scalar()
    unseen_log_prob = log(
        SMOOTHING
        / (col("domain_words") - own_count * col("words") + SMOOTHING * vocab_size)
    )
    score = (
        log(col("questions") - own_count)
        + col("words") * unseen_log_prob
        + col("evidence") * EVIDENCE_UNIT
    )
    scored = join_lookup(
        evidence.join(labels, "question_id"), domain_stats, ["candidate"]
    ).withColumn("score", score)
    return keep_first(scored, ["question_id"], [desc("score"), "candidate"]).select(
        "question_id", "candidate"
    )


def suggest_domains(questions: DataFrame) -> DataFrame:
    """Return each question's ``domain`` (the minimum, if its rows conflict) and predicted ``suggested_domain``."""
    questions_with_text = questions.filter(col("question").isNotNull())
    labels = questions_with_text.groupBy("question_id").agg(
        F.min("domain").alias("domain")
    )
    tokens = join_lookup(
        questions_with_text.drop("domain"), labels, ["question_id"]
    ).select("question_id", "domain", explode(words(col("question"))).alias("word"))
    vocabulary = materialize(tokens.withColumn("word", xxhash64("word")).distinct())
    lengths = vocabulary.groupBy("question_id").agg(F.count("*").alias("words"))
    labels = materialize(labels.join(lengths, "question_id", "left"))
    domain_stats = (
        labels.filter(col("domain").isNotNull())
        .groupBy(col("domain").alias("candidate"))
        .agg(F.count("*").alias("questions"), F.sum("words").alias("domain_words"))
    )
    suggestion = coalesce("candidate", _most_common_other_label(domain_stats)).alias(
        "suggested_domain"
    )
    predictions = _most_likely_domains(vocabulary, labels, domain_stats)
    return labels.join(predictions, "question_id", "left").select(
        "question_id", "domain", suggestion
    )
