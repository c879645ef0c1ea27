"""Accuracy reports. Each pre-aggregates attempts to counts before joining, ranking or expanding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, grouping, unix_date

from scoremill.functions.ratios import percentage
from scoremill.functions.text import concat_matching_names
from scoremill.functions.times import utc_date
from scoremill.operators.dedup import keep_first, top_n_per_key
from scoremill.operators.joins import join_lookup
from scoremill.operators.tallies import (
    roll_up,
    per_attempt_counts,
    rollup_aggregates,
    count_attempts,
    apply_weight,
    with_accuracy,
)

# Below this many attempts, a question's accuracy is too noisy to rank.
MIN_QUESTION_ATTEMPTS = 3
TRAILING_DAYS = 7
DASHBOARD_DIMENSIONS = ("region", "department", "domain", "mode")


def sort_by_lowest_accuracy(report: DataFrame) -> DataFrame:
    """Sort by ascending accuracy for display. Plans defer sorting, as a later join or filter would waste it."""
    return report.orderBy(asc_nulls_first("accuracy_pct"))


def accuracy_by(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute attempts, correct answers and accuracy over graded attempts for each group."""
    return with_accuracy(roll_up(counts, keys))


def domain_summary(attempts: DataFrame) -> DataFrame:
    """Compute accuracy per domain."""
    return with_accuracy(count_attempts(attempts, ["domain"]))


def weighted_domain_accuracy(user_domain_accuracy: DataFrame) -> DataFrame:
    """Roll up user-domain accuracy to the domain level, weighting every attempt equally."""
    return user_domain_accuracy.groupBy("domain").agg(
        F.sum("attempts").alias("attempts"),
        percentage(F.sum("correct"), F.sum("attempts")).alias("accuracy_pct"),
    )


def _with_user_details(
    counts: DataFrame, users: DataFrame, *detail_columns: str
) -> DataFrame:
    """Join user attributes to per-user counts, counting each attempt once per matching user row."""
    user_weights = users.groupBy("user_id", *detail_columns).agg(
        count("*").alias("user_rows")
    )
    return apply_weight(join_lookup(user_weights, counts, ["user_id"]), "user_rows")


def region_summary(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Compute accuracy per region. Any row filter on ``users`` also applies to the result."""
    return accuracy_by(
        _with_user_details(count_attempts(fact, ["user_id"]), users, "region"), "region"
    ).drop("correct")


def question_accuracy(
    counts: DataFrame, questions: DataFrame, min_attempts: int = MIN_QUESTION_ATTEMPTS
) -> DataFrame:
    """Compute accuracy by question, attempt domain and text, counting each attempt once per matching question row.

    The question text is joined after aggregation to avoid copying it onto every attempt.
    """
    question_weights = questions.groupBy("question_id", "question").agg(
        count("*").alias("question_rows")
    )
    joined = join_lookup(
        roll_up(counts, ["question_id", "domain"]), question_weights, ["question_id"]
    )
    eligible = apply_weight(joined, "question_rows").filter(
        col("attempts") >= min_attempts
    )
    return with_accuracy(eligible).select(
        "question_id", "domain", "question", "attempts", "accuracy_pct"
    )


def hard_questions(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute :func:`question_accuracy` from unaggregated attempts, sorted hardest first."""
    return sort_by_lowest_accuracy(
        question_accuracy(
            per_attempt_counts(attempts, ["question_id", "domain"]), questions
        )
    )


def hardest_per_domain(
    question_counts: DataFrame, questions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` questions per domain, ranked by lowest accuracy, then most attempts, then ID."""
    eligible = question_counts.filter(col("attempts") >= MIN_QUESTION_ATTEMPTS)
    domains = (
        questions.filter(col("domain").isNotNull())
        .select("question_id", "domain")
        .distinct()
    )
    order = [col("correct") / col("attempts"), desc("attempts"), "question_id"]
    ranked = top_n_per_key(
        join_lookup(domains, eligible, ["question_id"]), ["domain"], order, top_n
    )
    return with_accuracy(ranked).select(
        "domain", "place", "question_id", "attempts", "correct", "accuracy_pct"
    )


def weakest_domains(attempts: DataFrame) -> DataFrame:
    """Return the domain with the lowest unrounded accuracy for each actor, breaking ties by ascending domain."""
    counts = count_attempts(
        attempts.dropna(subset=["domain", "is_correct"]), ["source", "actor", "domain"]
    )
    return with_accuracy(
        keep_first(
            counts, ["actor", "source"], [col("correct") / col("attempts"), "domain"]
        )
    )


def accuracy_cube(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Cube accuracy over the dashboard dimensions; ``grouped_by`` distinguishes subtotals from null values.

    The cube expands each input row into 16 grouping sets, so attempts are pre-aggregated to its finest grain.
    """
    per_user = _with_user_details(
        count_attempts(fact, ["user_id", "domain", "mode"]),
        users,
        "region",
        "department",
    )
    grouped_by = concat_matching_names(
        {name: grouping(name) == 0 for name in DASHBOARD_DIMENSIONS}
    ).alias("grouped_by")
    cube = (
        roll_up(per_user, DASHBOARD_DIMENSIONS)
        .cube(*DASHBOARD_DIMENSIONS)
        .agg(grouped_by, *rollup_aggregates())
    )
    return with_accuracy(cube).select(
        "grouped_by", *DASHBOARD_DIMENSIONS, "attempts", "correct", "accuracy_pct"
    )


def daily_trend(attempts: DataFrame) -> DataFrame:
    """Compute daily (UTC) and rolling 7-day accuracy per domain. The window holds at most one row per calendar day."""
    answer_date = utc_date(col("answered_at")).alias("answer_date")
    daily_counts = count_attempts(
        attempts.dropna(subset=["answered_at", "is_correct"]), ["domain", answer_date]
    )
    window = (
        Window.partitionBy("domain")
        .orderBy(unix_date("answer_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    rolling_attempts = F.sum("attempts").over(window)
    return with_accuracy(daily_counts).select(
        "domain",
        "answer_date",
        "attempts",
        "accuracy_pct",
        rolling_attempts.alias("attempts_7d"),
        percentage(F.sum("correct").over(window), rolling_attempts).alias(
            "accuracy_7d_pct"
        ),
    )
