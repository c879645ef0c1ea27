"""Data quality checks that explain discrepancies between layers and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from scoremill.functions.casts import conform_to_schema
from scoremill.functions.options import decode_options, is_valid_option_index
from scoremill.functions.ratios import percentage
from scoremill.functions.text import concat_matching_names, normalise_text
from scoremill.operators.dedup import keep_first
from scoremill.operators.joins import join_lookup, join_null_safe
from scoremill.operators.quality import passes_all_rules
from scoremill.operators.tallies import COUNT_COLUMNS, per_attempt_counts
from scoremill.plans.silver import ATTEMPT_KEYS, ATTEMPT_PRECEDENCE, ATTEMPT_TYPES


def _has_multiple_values(column: str) -> Column:
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | (F.min(column) != F.max(column))


def _flag_distinct_keys(df: DataFrame, keys: list[str], flag_column: str) -> DataFrame:
    """Return distinct keys with ``flag_column`` set to true. After a left join, the flag is null for unmatched rows."""
    return df.select(*keys).distinct().withColumn(flag_column, lit(True))


def _summarize_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate ``key_id`` with its row count (``versions``) and conflicting columns (``differing``)."""
    differing = concat_matching_names(
        {name: _has_multiple_values(name) for name in sorted(df.columns) if name != key}
    )
    per_key = df.groupBy(col(key).alias("key_id")).agg(
        count("*").alias("versions"), differing.alias("differing")
    )
    return per_key.filter(col("versions") > 1)


def key_conflicts(
    users: DataFrame, questions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Report IDs still duplicated after cleaning, their conflicting columns and the resulting join fan-out."""
    user_conflicts = _summarize_duplicate_keys(users, "user_id").withColumn(
        "dimension", lit("user")
    )
    conflicts = user_conflicts.union(
        _summarize_duplicate_keys(questions, "question_id").withColumn(
            "dimension", lit("question")
        )
    )
    ids = attempts.select(
        col("user_id").alias("user"), col("question_id").alias("question")
    )
    key_counts = (
        ids.unpivot([], ["user", "question"], "dimension", "key_id")
        .groupBy("dimension", "key_id")
        .count()
    )
    joined = conflicts.join(
        key_counts.withColumnRenamed("count", "attempts"),
        ["dimension", "key_id"],
        "left",
    )
    return joined.fillna({"attempts": 0}).withColumn(
        "surplus_rows", col("attempts") * (col("versions") - 1)
    )


def reconcile_attempts(
    raw_attempts: DataFrame, users: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count accepted rows and the rows dropped at each step, per delivery date.

    The superseded count is derived by subtraction from the daily total, which avoids ranking every duplicate.
    """
    attempts = conform_to_schema(raw_attempts, ATTEMPT_TYPES | {"delivered_on": "date"})
    has_null_key = greatest(*map(isnull, ATTEMPT_KEYS))
    input_counts = attempts.groupBy("delivered_on").agg(
        count("*").alias("rows_in"), count_if(has_null_key).alias("null_key")
    )

    deduped = keep_first(
        attempts.filter(~has_null_key),
        ["attempt_id"],
        [*ATTEMPT_PRECEDENCE, "delivered_on"],
    )
    deduped = join_lookup(
        deduped,
        _flag_distinct_keys(questions, ["question_id"], "question_known"),
        ["question_id"],
        "left",
    )
    deduped = join_lookup(
        deduped,
        _flag_distinct_keys(users, ["user_id"], "user_known"),
        ["user_id"],
        "left",
    )
    outcomes = {
        "unknown_question": isnull("question_known"),
        "unknown_user": col("question_known") & isnull("user_known"),
        "accepted": col("question_known") & col("user_known"),
    }
    outcome_counts = deduped.groupBy("delivered_on").agg(
        *[count_if(rule).alias(name) for name, rule in outcomes.items()]
    )
    report = join_null_safe(
        input_counts, outcome_counts, ["delivered_on"], "left"
    ).fillna(0, list(outcomes))
    superseded = col("rows_in") - sum(map(col, outcomes), col("null_key"))
    return report.select(
        "delivered_on", "rows_in", "null_key", superseded.alias("superseded"), *outcomes
    )


def classify_duplicates(raw_attempts: DataFrame) -> DataFrame:
    """Count duplicate attempt IDs, grouped by their conflicting columns (``differing``).

    Exact duplicates have no conflicting columns. DISTINCT removes only those; the rest need a precedence rule.
    """
    attempts = conform_to_schema(raw_attempts, ATTEMPT_TYPES).dropna(
        subset=ATTEMPT_KEYS
    )
    return (
        _summarize_duplicate_keys(attempts, "attempt_id")
        .groupBy("differing")
        .agg(
            count("*").alias("attempt_ids"),
            F.sum(col("versions") - 1).alias("surplus_rows"),
        )
    )


def compare_gated_accuracy(history_counts: DataFrame, answers: DataFrame) -> DataFrame:
    """Compare domain accuracy for history plus all app answers (as in the views) with history plus valid ones only."""
    app_counts = per_attempt_counts(
        answers, ["domain", passes_all_rules().alias("passes")]
    )
    counts = app_counts.unionByName(
        history_counts.select("domain", lit(True).alias("passes"), *COUNT_COLUMNS)
    )
    valid_sums = {name: F.sum(when(col("passes"), col(name))) for name in COUNT_COLUMNS}
    return counts.groupBy("domain").agg(
        F.sum("attempts").alias("attempts_all"),
        percentage(F.sum("correct"), F.sum("graded")).alias("accuracy_all"),
        zeroifnull(valid_sums["attempts"]).alias("attempts_gated"),
        percentage(valid_sums["correct"], valid_sums["graded"]).alias("accuracy_gated"),
    )


def domain_mismatches(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Count app answers whose saved domain matches none of their question's. These add extra rows to domain reports."""
    answer_counts = (
        answers.filter(col("question_id").isNotNull())
        .groupBy("question_id", "domain")
        .count()
    )
    domains = _flag_distinct_keys(questions, ["question_id", "domain"], "listed")
    unmatched = join_null_safe(
        answer_counts, domains, ["question_id", "domain"], "left_anti"
    )
    normalised = join_null_safe(
        unmatched.withColumn("cleaned", normalise_text("domain")),
        domains.withColumnRenamed("domain", "cleaned"),
        ["question_id", "cleaned"],
        "left",
    )
    flagged = join_lookup(
        normalised,
        _flag_distinct_keys(domains, ["question_id"], "known"),
        ["question_id"],
        "left",
    )
    reason = (
        when(col("listed"), "spelling")
        .when(col("known"), "other_domain")
        .otherwise("unknown_question")
    )
    return flagged.select(
        "question_id", "domain", reason.alias("reason"), col("count").alias("attempts")
    )


def validate_question_bank(bank: DataFrame) -> DataFrame:
    """Count the rows that the app cannot display or grade, by question and problem."""
    answer = col("answer")
    options = col("options")
    error_conditions = {
        "null_id": isnull("question_id"),
        "no_text": isnull("question") | (col("question") == ""),
        "bad_options": options.isNull(),
        "no_answer": answer.isNull(),
        "answer_out_of_range": options.isNotNull()
        & ~is_valid_option_index(answer, options),
    }
    has_answer_conflict = col("question_id").isNotNull() & (
        F.min(answer) != F.max(answer)
    )
    error_counts = (
        bank.withColumn("options", decode_options(col("options_json")))
        .groupBy("question_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ],
            when(has_answer_conflict, count("*")).alias("answer_conflict"),
        )
    )
    return error_counts.unpivot("question_id", None, "problem", "row_count").filter(
        col("row_count") > 0
    )
