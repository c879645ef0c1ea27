"""Helpers for collecting DataFrames as plain Python values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, in order. Using Arrow keeps timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame, in order."""
    (column,) = df.toArrow().columns
    return column.to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparisons."""
    return (
        Counter(tuple(row.values()) for row in records(rows))
        if isinstance(rows, DataFrame)
        else Counter(rows)
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
