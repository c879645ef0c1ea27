"""Batch version of the quiz app's session logic: question sampling, option labels, grading and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    bool_or,
    col,
    count,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from scoremill.functions.identity import generate_answer_id, get_request_principal
from scoremill.functions.options import (
    decode_options,
    is_valid_option_index,
    format_option_label,
    option_letter,
)
from scoremill.functions.ratios import whole_percentage
from scoremill.operators.dedup import keep_first
from scoremill.operators.joins import join_lookup
from scoremill.operators.sequences import number_distinct

QUESTIONS_PER_SESSION = 10
APP_MODE = "app"
ANSWER_KEY = ("session_id", "question_id")


def with_principal(submissions: DataFrame) -> DataFrame:
    """Extract ``principal`` from the request headers and drop the headers."""
    return submissions.withColumn(
        "principal", get_request_principal(col("headers"))
    ).drop("headers")


def session_principals(submissions: DataFrame) -> DataFrame:
    """Count submissions per session and principal."""
    return (
        with_principal(submissions)
        .groupBy("session_id", "principal")
        .agg(count("*").alias("submissions"))
    )


def deduplicate_submissions(submissions: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the earliest submission per session and question, so resubmitting has no effect."""
    valid = submissions.filter(col("question_id").isNotNull())
    order = [asc_nulls_last("submitted_at"), asc_nulls_last("selected"), *tie_breakers]
    return keep_first(
        valid.select(*ANSWER_KEY, "submitted_at", "selected", *tie_breakers),
        ANSWER_KEY,
        order,
    )


def grade(submissions: DataFrame, bank: DataFrame) -> DataFrame:
    """Return submissions for known questions with ``answer``, ``domain`` and ``is_correct`` (0 or 1) added.

    A null selection is incorrect. Conflicting bank rows resolve to the minimum answer and domain, so no submission is
    graded twice.
    """
    answer_lookup = bank.groupBy("question_id").agg(
        F.min("answer").alias("answer"), F.min("domain").alias("domain")
    )
    is_correct = when(col("selected") == col("answer"), 1).otherwise(0)
    return join_lookup(submissions, answer_lookup, ["question_id"]).withColumn(
        "is_correct", is_correct
    )


def graded_answers(submissions: DataFrame, bank: DataFrame) -> DataFrame:
    """Convert submissions to rows for the app's answer table, one per session and known question."""
    return grade(
        deduplicate_submissions(with_principal(submissions), "principal"), bank
    ).select(
        generate_answer_id(col("session_id"), col("question_id")).alias("attempt_id"),
        "principal",
        "session_id",
        lit(APP_MODE).alias("mode"),
        "question_id",
        "domain",
        "is_correct",
        col("submitted_at").alias("answered_at"),
    )


def answer_feedback(submissions: DataFrame, bank: DataFrame) -> DataFrame:
    """Build the feedback for each deduplicated submission: the result, the correct option letter and the explanation.

    The text comes from a bank row with the answer used for grading. The letter is null if that answer is not a valid
    index into the row's options.
    """
    order = [
        asc_nulls_last(name)
        for name in ("answer", "explanation", "concept", "options_json")
    ]
    answer = col("answer")
    answer_lookup = keep_first(
        bank.filter(col("question_id").isNotNull()), ["question_id"], order
    ).withColumn(
        "answer_letter",
        when(
            is_valid_option_index(answer, decode_options(col("options_json"))),
            option_letter(answer),
        ),
    )
    is_correct = (col("selected") == answer).eqNullSafe(True).alias("is_correct")
    joined = join_lookup(
        deduplicate_submissions(submissions), answer_lookup, ["question_id"]
    )
    return joined.select(
        *ANSWER_KEY, "selected", is_correct, "answer_letter", "explanation", "concept"
    )


def session_results(
    submissions: DataFrame, bank: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count ``correct`` and ``total`` answers per session and any extra grouping keys, such as domain."""
    graded = grade(deduplicate_submissions(submissions), bank)
    return graded.groupBy("session_id", *extra_keys).agg(
        F.sum("is_correct").alias("correct"), count("*").alias("total")
    )


def session_scores(submissions: DataFrame, bank: DataFrame) -> DataFrame:
    """Compute each session's score as shown on the results page."""
    score = whole_percentage(col("correct"), col("total"))
    return session_results(submissions, bank).withColumn("score_pct", score)


def _options(bank: DataFrame) -> DataFrame:
    decoded = bank.filter(col("question_id").isNotNull()).select(
        "question_id", "answer", decode_options(col("options_json")).alias("options")
    )
    answer = when(
        is_valid_option_index(col("answer"), col("options")), col("answer")
    ).alias("answer")
    # Use posexplode_outer so the optimizer does not infer a filter that would parse each JSON string two more times.
    options = decoded.select(
        "question_id", answer, posexplode_outer("options").alias("option_no", "option")
    )
    is_answer = col("option_no").eqNullSafe(col("answer"))
    return options.filter(col("option_no").isNotNull()).withColumn(
        "is_answer", is_answer
    )


def option_labels(bank: DataFrame) -> DataFrame:
    """Return the option labels and correct answer letter for every displayable question."""
    return (
        _options(bank)
        .select(
            "question_id",
            "option_no",
            format_option_label(col("option_no"), col("option")).alias("label"),
            option_letter(col("answer")).alias("answer_letter"),
            "is_answer",
        )
        .distinct()
    )


def option_pick_shares(submissions: DataFrame, bank: DataFrame) -> DataFrame:
    """Compute each option's selection count and share, to help identify misleading or unused distractors."""
    keys = ["question_id", "option_no"]
    options = _options(bank).groupBy(*keys).agg(bool_or("is_answer").alias("is_answer"))
    selections = deduplicate_submissions(submissions).withColumnRenamed(
        "selected", "option_no"
    )
    counts = options.join(
        selections.groupBy(*keys).agg(count("*").alias("picks")), keys, "left"
    ).fillna({"picks": 0})
    question_total = F.sum("picks").over(Window.partitionBy("question_id"))
    return counts.withColumn("pick_share", try_divide("picks", question_total))


def _sample_distinct_positions(
    session_id: Column, sample_size: int, population_size: int, seed: int
) -> Column:
    """Sample ``sample_size`` positions from ``[0, population_size)`` uniformly without replacement."""

    def sample_next(sampled: Column, slot: Column) -> Column:
        remaining_index = pmod(
            xxhash64(lit(seed), session_id, slot), population_size - slot.cast("bigint")
        )
        position = aggregate(
            sort_array(sampled),
            remaining_index,
            lambda acc, x: acc + (x <= acc).cast("int"),
        )
        return array_append(sampled, position)

    slots = lit(list(range(sample_size))).cast("array<int>")
    return aggregate(slots, array().cast("array<bigint>"), sample_next)


def sample_questions(
    sessions: DataFrame,
    bank: DataFrame,
    size: int = QUESTIONS_PER_SESSION,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` distinct questions per session, or all if the bank has fewer. Deterministic for a given seed.

    Each session samples positions in the indexed bank, so the cost is ``size`` rows per session for any bank size.
    """
    indexed_bank, bank_size = number_distinct(
        bank.filter(col("question_id").isNotNull()), "question_id", "position"
    )
    positions = _sample_distinct_positions(
        col("session_id"), min(size, bank_size), bank_size, seed
    )
    sampled = (
        sessions.select("session_id")
        .distinct()
        .select("*", posexplode(positions).alias("slot", "position"))
    )
    return sampled.join(indexed_bank, "position").select(
        "session_id", "slot", "question_id"
    )
