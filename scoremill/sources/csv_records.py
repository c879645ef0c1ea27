"""Reassemble multiline CSV records from individual lines.

Spark's multiline reader processes each file in a single task and accepts only one kind of line ending. A line starts
inside a quoted field if and only if an odd number of quotes precedes it, and that running count can be computed in
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    when,
)

from scoremill.functions.text import is_full_match
from scoremill.operators.sequences import LookBack

CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def count_occurrences(character: str) -> Column:
    """Count the occurrences of an ASCII character in the ``line`` column."""
    return octet_length("line") - octet_length(replace("line", lit(character)))


def is_non_empty_line() -> Column:
    """Return whether the ``line`` column contains anything besides a line ending."""
    return ~col("line").isin("", "\r")


def find_misquoted_files(lines: DataFrame, large_files: DataFrame | None) -> DataFrame:
    """Return the ``path`` of each file with a quote that neither delimits a field nor is escaped by doubling.

    Each line with quotes is validated as starting both inside and outside a quoted field, to avoid shuffling its text.
    """
    quote_parity = count_occurrences('"') % 2

    def is_well_formed(prefix: str) -> Column:
        balanced_line = concat_ws(
            "", lit(prefix), "line", when(quote_parity != len(prefix), '"')
        )
        return is_full_match(
            balanced_line, rf"﻿?{CELL_PATTERN}(?:,{CELL_PATTERN})*+\r?"
        )

    checked_df = lines.filter(col("line").contains('"')).select(
        "path",
        "position",
        quote_parity.alias("flip"),
        is_well_formed('"').alias("inside"),
        is_well_formed("").alias("outside"),
    )
    cumulative_df = LookBack(["path"], ["position"], sums={"flips": col("flip")}).apply(
        checked_df, large_files
    )
    is_valid = when(col("flips") % 2 == 1, col("inside")).otherwise(col("outside"))
    return cumulative_df.filter(~is_valid).select("path").distinct()


def assign_record_keys(lines: DataFrame, large_files: DataFrame | None) -> DataFrame:
    """Assign each line a ``record`` grouping key, dropping empty lines outside quoted fields.

    ``is_first`` marks the first non-empty line of each file.
    """
    quote_parity = count_occurrences('"') % 2
    prefix_sums = LookBack(
        ["path"],
        ["position"],
        sums={"flips": quote_parity, "filled": is_non_empty_line().cast("int")},
    )
    starts_in_quotes = col("flips") % 2 == 1
    ends_in_quotes = (col("flips") + quote_parity) % 2 == 1
    is_multiline = starts_in_quotes | ends_in_quotes
    return (
        prefix_sums.apply(lines, large_files)
        .filter(starts_in_quotes | is_non_empty_line())
        .select(
            "path",
            "position",
            "line",
            struct(
                when(is_multiline, shiftright("flips", 1)),
                when(~is_multiline, col("position")),
            ).alias("record"),
            (col("filled") == 0).alias("is_first"),
        )
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records, returning the ``text`` of each with an ``is_header`` flag.

    Expects the output of :func:`assign_record_keys` for correctly quoted files.
    """
    record_text = array_join(
        sort_array(collect_list(struct("position", "line")))["line"], "\n"
    )
    return lines.groupBy("path", "record").agg(
        regexp_replace(record_text, r"\r\z", "").alias("text"),
        bool_or("is_first").alias("is_header"),
    )
