"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scoremill.operators.joins import is_worth_splitting, split_by_key_uniqueness


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in column ``rank``.

    Spark applies the limit to each input partition before the shuffle, so a hot key shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Plain column names sort ascending with nulls first."""
    return top_n_per_key(rows, keys, order, 1, rank="_place").drop("_place")


def drop_rare_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but shuffle only possible duplicates, at the cost of extra input scans."""
    if not is_worth_splitting(rows):
        return keep_first(rows, keys, order)
    ((unique_rows, possible_duplicates),) = split_by_key_uniqueness([rows], keys)
    return unique_rows.union(keep_first(possible_duplicates, keys, order))
