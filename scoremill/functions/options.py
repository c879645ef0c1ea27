"""Parse and format answer options, which the question bank stores as JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    char,
    concat,
    decode,
    from_json,
    lit,
    lpad,
    unhex,
    when,
)

from scoremill.functions.text import is_full_match

# A non-empty JSON array of strings (RFC 8259). Possessive quantifiers keep matching linear on very long inputs.
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ITEM = f"{_SPACE}{_STRING}{_SPACE}"
_STRING_ARRAY = rf"{_SPACE}\[{_ITEM}(?:,{_ITEM})*+\]{_SPACE}"


def decode_options(options_json: Column) -> Column:
    """Parse the options into an array; null unless the input is a valid, non-empty JSON array of strings.

    ``from_json`` alone would also accept numbers, nulls, single quotes and trailing text, which the app cannot display.
    """
    return when(
        is_full_match(options_json, _STRING_ARRAY),
        from_json(options_json, "array<string>"),
    )


def is_valid_option_index(position: Column, options: Column) -> Column:
    """Check whether a zero-based index is within the bounds of the options array."""
    return (position >= 0) & (position < array_size(options))


def option_letter(position: Column) -> Column:
    """Map index 0 to A, 1 to B, and so on through Unicode; ``char`` alone would wrap after code point 255."""
    code_point = position + ord("A")
    unicode_char = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return when(code_point < 256, char(code_point)).otherwise(unicode_char)


def format_option_label(position: Column, option: Column) -> Column:
    """Format an option for display in the app, such as ``B. pressure``."""
    return concat(option_letter(position), lit(". "), option)
