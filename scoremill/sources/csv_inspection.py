"""Compute per-file CSV metadata in a single pass, independent of how files are split across tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    ifnull,
    instr,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from scoremill.sources.csv_records import is_non_empty_line, count_occurrences

SOURCE_FILE = "_source_file"
FILE_STATUS = ("path", "size", "modified_ms")

_HEADER_CELL = re.compile(r',(?:"((?:[^"]|"")*+)"[^,]*|([^,]*))')
_SINGLE_LINE_RECORD = r'\A(?=[\x00-\x20]*+[^\x00-\x20])(?:[^"\r]++|"[^"\r]*+")*+\r?\z'
# A prime modulus and one of its primitive roots, for a polynomial hash over the lines of a file.
_PRIME, _BASE = 2**31 - 1, 48_271


@dataclass(frozen=True)
class CsvFile:
    """Metadata collected for a CSV file before parsing. The defaults describe an empty file.

    An ``irregular`` file has records that cannot be parsed line by line, or lines before its header. A ``broken`` file
    has unbalanced or misplaced quotes.
    """

    path: str
    size: int = 0
    modified_ms: int | None = None
    digest: int | None = None
    lines: int = 0
    most_commas: int = 0
    irregular: bool = False
    broken: bool = False
    header: str = ""

    @property
    def columns(self) -> tuple[str, ...]:
        """Column names in header order, trimmed and lowercased. Unusable names become empty strings."""
        return (
            () if self.broken or not self.header else _parse_header_names(self.header)
        )

    def positions_of(self, names: Sequence[str]) -> list[int | None]:
        """Return the first column index of each name, or None for a name missing from the header."""
        first_positions = {
            name: position for position, name in reversed(list(enumerate(self.columns)))
        }
        return list(map(first_positions.get, names))


@lru_cache(maxsize=1024)
def _parse_header_names(header: str) -> tuple[str, ...]:
    cells = _HEADER_CELL.findall(f",{header.removeprefix('﻿')}")
    names = [
        (quoted.replace('""', '"') or unquoted).strip().lower()
        for quoted, unquoted in cells
    ]
    return tuple("" if name == SOURCE_FILE else name for name in names)


def column_names(files: Sequence[CsvFile]) -> list[str]:
    """Return the distinct column names across all files, in order of first appearance."""
    return list(dict.fromkeys(name for file in files for name in file.columns if name))


def _multiply_by_base_power(factor: str, exponent: str) -> Column:
    """Compute ``factor * _BASE ** exponent`` modulo ``_PRIME``, using a lookup table for each byte of the exponent."""
    for shift in range(0, 32, 8):
        powers = ",".join(str(pow(_BASE, byte << shift, _PRIME)) for byte in range(256))
        lookup_table = f"CAST(split('{powers}', ',') AS array<bigint>)"
        factor = f"{factor} * {lookup_table}[int(shiftright({exponent}, {shift}) & 255)] % {_PRIME}L"
    return expr(factor)


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Aggregate ``line`` and ``position`` rows into the :class:`CsvFile` fields for each file.

    The header is the first non-empty line. At this stage, only an unclosed quote marks a file as broken. The digest
    weights each line's hash by its position, which is block-relative until the line counts of all blocks are known.
    """
    line = col("line")
    line_no = col("position.line_no")
    # Line-by-line parsing would split a record at an unclosed quote or a bare CR, and skip whitespace-only records.
    maybe_irregular = (
        line.contains('"')
        | (line < "!")
        | (line.contains("\r") & (instr(line, "\r") < length(line)))
    )
    hashed_lines = lines.withColumns(
        {"hash": shiftrightunsigned(xxhash64(line), 1), "place": line_no % (_PRIME - 1)}
    )
    block_stats = hashed_lines.groupBy(*FILE_STATUS, "position.file_block_start").agg(
        count("*").alias("lines"),
        F.min(line_no).alias("first_no"),
        F.sum(shiftright("hash", 39)).alias("content"),
        (F.sum(_multiply_by_base_power(f"hash % {_PRIME}L", "place")) % _PRIME).alias(
            "order"
        ),
        F.max(count_occurrences(",")).alias("most_commas"),
        F.sum(when(line.contains('"'), count_occurrences('"')).otherwise(0)).alias(
            "quotes"
        ),
        bool_or(
            maybe_irregular & is_non_empty_line() & ~line.rlike(_SINGLE_LINE_RECORD)
        ).alias("irregular"),
        min_by(is_non_empty_line(), line_no).alias("starts_filled"),
        min_by(line, when(is_non_empty_line(), line_no)).alias("header"),
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("path").orderBy("file_block_start")
    ) - col("lines")
    blocks_with_offsets = block_stats.withColumn(
        "shift", pmod(line_offset - col("first_no"), lit(_PRIME - 1))
    )
    first_header = min_by("header", when(isnotnull("header"), col("file_block_start")))
    return blocks_with_offsets.groupBy(*FILE_STATUS).agg(
        xxhash64(
            "size",
            F.sum("content"),
            F.sum(_multiply_by_base_power("`order`", "shift")) % _PRIME,
        ).alias("digest"),
        F.sum("lines").alias("lines"),
        F.max("most_commas").alias("most_commas"),
        (bool_or("irregular") | ~min_by("starts_filled", "file_block_start")).alias(
            "irregular"
        ),
        (F.sum("quotes") % 2 == 1).alias("broken"),
        ifnull(first_header, lit("")).alias("header"),
    )
