"""Named data quality rules, expressed as SQL predicates. A predicate that evaluates to null fails."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

ALL_RULES = "all_rules"

# Rules that a saved app answer must pass to be included in live metrics.
ANSWER_RULES = {
    "valid_is_correct": "is_correct IN (0, 1)",
    "valid_question_id": "question_id IS NOT NULL",
    "valid_answered_at": "answered_at IS NOT NULL",
}


def passes_all_rules(rules: Mapping[str, str] = ANSWER_RULES) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return reduce(and_, map(expr, rules.values()), lit(True))


def filter_valid_rows(
    df: DataFrame, rules: Mapping[str, str] = ANSWER_RULES
) -> DataFrame:
    """Filter a batch or streaming DataFrame to the rows that pass every rule."""
    return df.filter(passes_all_rules(rules))


def evaluate_rules(rules: Mapping[str, str] = ANSWER_RULES) -> dict[str, Column]:
    """Return a non-null pass/fail column for each rule and for all rules combined."""
    conditions = {name: expr(rule) for name, rule in rules.items()} | {
        ALL_RULES: passes_all_rules(rules)
    }
    return {
        name: coalesce(condition, lit(False)) for name, condition in conditions.items()
    }
