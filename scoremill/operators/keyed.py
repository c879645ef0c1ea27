"""Bulk operations by key: UPDATE, delete-then-insert and the matching step of a MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from scoremill.operators.joins import (
    is_worth_splitting,
    join_lookup,
    join_null_safe,
    split_by_key_uniqueness,
    anti_join,
)


def update_by_key(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update all matching rows with the column values in ``updates``, including nulls.

    ``updates`` must have one row per key. Unmatched updates are ignored, and rows with a null key are never updated.
    """
    update_columns = [name for name in updates.columns if name not in keys]
    joined = join_lookup(
        df, updates.select(*keys, struct(*update_columns).alias("_new")), keys, "left"
    )
    new_row = col("_new")
    values = {
        name: when(new_row.isNotNull(), new_row[name]).otherwise(col(name))
        for name in update_columns
    }
    return joined.withColumns(values).select(*df.columns)


def replace_by_key(
    df: DataFrame, replacements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete all rows with matching keys and insert ``replacements``, filling missing columns with null."""
    return anti_join(df, replacements, keys).unionByName(
        replacements, allowMissingColumns=True
    )


def unchanged_rows(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows with no null-safe key match in ``changes``. Large inputs shuffle only possible matches."""
    changed_keys = changes.select(*keys)
    if not is_worth_splitting(existing):
        return join_null_safe(existing, changed_keys, keys, "left_anti")
    (unmatched_rows, candidate_rows), (_, candidate_keys) = split_by_key_uniqueness(
        [existing, changed_keys], keys
    )
    return unmatched_rows.union(
        join_null_safe(candidate_rows, candidate_keys, keys, "left_anti")
    )


def with_stored_row(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the matching existing row to each incoming row as the struct ``stored``, which is null for new keys."""
    return join_null_safe(
        incoming, existing.select(*keys, struct("*").alias("stored")), keys, "left"
    )


def is_new_or_earlier(order: Sequence[str]) -> Column:
    """Check whether a :func:`with_stored_row` row has a new key or sorts strictly before ``stored``, nulls first."""
    return isnull("stored") | (
        struct(*order) < struct(*[f"stored.{name}" for name in order])
    )
