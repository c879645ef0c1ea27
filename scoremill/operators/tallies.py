"""Additive counts for accuracy metrics.

The counts are ``attempts`` (all rows), ``graded`` (rows with a result) and ``correct`` (true results, null if nothing
was graded). They can be summed across sources, increments and groups, so every metric pre-aggregates to counts and
computes its ratio last. Percentages are never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from scoremill.functions.ratios import percentage

COUNT_COLUMNS = ("attempts", "graded", "correct")


def count_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the counts from ``is_correct`` (boolean or 0/1)."""
    return [
        count("*").alias("attempts"),
        count("is_correct").alias("graded"),
        F.sum(col("is_correct").cast("int")).alias("correct"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum the count columns."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def count_attempts(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate attempts to one row of counts per group."""
    return df.groupBy(*keys).agg(*count_aggregates())


def per_attempt_counts(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Convert each attempt to a row of counts, so it can be rolled up with other counts in a single shuffle."""
    is_correct = col("is_correct")
    values = [lit(1), is_correct.isNotNull(), is_correct.cast("boolean")]
    return df.select(
        *keys,
        *[
            value.cast("bigint").alias(name)
            for name, value in zip(COUNT_COLUMNS, values, strict=True)
        ],
    )


def roll_up(counts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum counts to the coarser grain defined by ``keys``."""
    return counts.groupBy(*keys).agg(*rollup_aggregates())


def apply_weight(counts: DataFrame, weight_column: str) -> DataFrame:
    """Multiply counts by ``weight_column`` to reproduce join fan-out without duplicating rows."""
    return counts.withColumns(
        {name: col(name) * col(weight_column) for name in COUNT_COLUMNS}
    ).drop(weight_column)


def with_accuracy(counts: DataFrame, among: str = "graded") -> DataFrame:
    """Replace ``graded`` with ``accuracy_pct``. With ``among="attempts"``, ungraded attempts count as incorrect."""
    return counts.withColumn(
        "accuracy_pct", percentage(col("correct"), col(among))
    ).drop("graded")
