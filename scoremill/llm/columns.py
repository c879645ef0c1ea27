"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in a text."""
    return size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would re-evaluate it per element if a lambda used it directly."""
    return transform(array(value), lambda x: body(x))[0]


def row_key(*content_cols: str) -> Column:
    """Build a ``key`` for joining results back to rows, even if ids are null or shared by rows with different content."""
    return struct(
        "doc_id", xxhash64(*map(xxhash64, content_cols)).alias("content")
    ).alias("key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's working columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the struct from :func:`pack_row`. Each of ``extra_cols`` replaces the same-named column or is appended."""
    remaining_cols = {name.lower(): col(name) for name in extra_cols}
    field_names = df.schema["row"].dataType.names
    row_cols = [
        remaining_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in field_names
    ]
    return df.select(*row_cols, *remaining_cols.values())
