"""Type inference for string values.

A value's compatible types are encoded as a bitmask, so ``bit_and`` gives the types compatible with a whole column,
file or table. The aggregate is one small, order-independent integer that Spark combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length, shiftright, when

from scoremill.functions.casts import DATE_PATTERN, TIME_PATTERN
from scoremill.functions.text import is_full_match

# Candidate types, narrowest first. Every value is compatible with "string".
TYPE_BITS = {
    "int": 1,
    "bigint": 2,
    "double": 4,
    "timestamp": 8,
    "boolean": 16,
    "date": 32,
}
TEXT_ONLY = 0
# Any decimal with up to this many digits round-trips through a double without precision loss.
DOUBLE_DIGITS = 15


def _type_bitmask(*type_names: str) -> int:
    return sum(TYPE_BITS[name] for name in type_names)


def _infer_integer_types(value: Column, lossless: bool) -> Column:
    """Return the type bitmask for an integer string, checking length first so only values near a limit are cast."""
    length = octet_length(value)
    number = value.try_cast("bigint")
    may_fit_int = lit(not lossless) | (length <= len(str(-(2**31))))
    fits_int = (length < len(str(2**31))) | (
        may_fit_int & shiftright(number, 31).isin(-1, 0)
    )
    fits_bigint = (length < len(str(2**63))) | number.isNotNull()
    fits_double = (
        lit(not lossless) | (length <= DOUBLE_DIGITS) | number.between(-(2**53), 2**53)
    )
    wider_types = when(fits_bigint, _type_bitmask("bigint")).otherwise(0) + when(
        fits_double, _type_bitmask("double")
    ).otherwise(0)
    return when(fits_int, _type_bitmask("int", "bigint", "double")).otherwise(
        wider_types
    )


def _infer_fractional_types(value: Column, lossless: bool) -> Column:
    fits_double = (octet_length(value) <= DOUBLE_DIGITS + 1) | (
        value.cast("double").cast("string") == value
    )
    return when(lit(not lossless) | fits_double, _type_bitmask("double")).otherwise(
        TEXT_ONLY
    )


def _infer_datetime_types(value: Column) -> Column:
    is_date = (
        (octet_length(value) == 10)
        & is_full_match(value, DATE_PATTERN)
        & value.try_cast("date").isNotNull()
    )
    is_timestamp = (
        is_full_match(value, f"{DATE_PATTERN} {TIME_PATTERN}")
        & value.try_cast("timestamp_ntz").isNotNull()
    )
    return (
        when(is_date, _type_bitmask("date"))
        .when(is_timestamp, _type_bitmask("timestamp"))
        .otherwise(TEXT_ONLY)
    )


def fitting_types(value: Column, lossless: bool = False) -> Column:
    """Return the bitmask of types compatible with an untrimmed value. Nulls return null and do not affect inference.

    With ``lossless``, values that would lose digits as numbers (leading zeros, long codes) remain strings. Failed casts
    are very slow and regexes are slow, so comparisons select one pattern and only matching values are cast.
    """
    integer_pattern = "-?(?:[1-9][0-9]{0,18}+|0)" if lossless else "-?[0-9]++"
    has_non_numeric_prefix = (value >= ":") | (value < "-")
    is_boolean = octet_length(value).isin(4, 5) & is_full_match(value, "(?i)true|false")
    return (
        when(
            has_non_numeric_prefix,
            when(is_boolean, _type_bitmask("boolean")).otherwise(TEXT_ONLY),
        )
        .when(
            value.contains("-") & ~value.startswith("-"), _infer_datetime_types(value)
        )
        .when(
            is_full_match(value, integer_pattern), _infer_integer_types(value, lossless)
        )
        .when(
            is_full_match(value, rf"{integer_pattern}\.[0-9]+"),
            _infer_fractional_types(value, lossless),
        )
        .when(value.isNotNull(), TEXT_ONLY)
    )


def narrowest_type(bitmask: Column, candidates: Sequence[str]) -> Column:
    """Return the name of the first candidate type set in the bitmask, defaulting to "string"."""
    matches = [
        when(bitmask.bitwiseAND(TYPE_BITS[name]) != 0, name) for name in candidates
    ]
    return coalesce(*matches, lit("string"))


def narrowest_type_name(bitmask: int | None) -> str:
    """Return the name of the narrowest type in a precomputed bitmask."""
    return next(
        (name for name, bit in TYPE_BITS.items() if bit & (bitmask or TEXT_ONLY)),
        "string",
    )
