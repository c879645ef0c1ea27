"""Type casts for CSV values. Invalid values become null instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lower, rtrim, when

from scoremill.functions.text import column_named, is_full_match
from scoremill.functions.times import parse_utc_timestamp

DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Accepted boolean strings for results in exports (case-insensitive).
TRUE_STRINGS = ("1", "t", "true", "y", "yes")
FALSE_STRINGS = ("0", "f", "false", "n", "no")


def strict_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if malformed or outside the 64-bit range."""
    return when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast("bigint"))


def strict_flag(text: Column) -> Column:
    """Parse an accepted true or false string as a boolean; null for any other value."""
    lowercased = lower(text)
    return when(lowercased.isin(*TRUE_STRINGS), True).when(
        lowercased.isin(*FALSE_STRINGS), False
    )


def strict_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, allowing a T separator and a trailing Z; null if invalid."""
    is_well_formed = is_full_match(text, f"{DATE_PATTERN}[ T]{TIME_PATTERN}Z?")
    return when(is_well_formed, parse_utc_timestamp(rtrim(text, lit("Z"))))


def lenient_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Apply ``try_cast``, but treat non-zero numeric strings as true and timestamp strings without a zone as UTC."""
    if source_type == target_type:
        return value
    if (source_type, target_type) == ("string", "boolean"):
        return coalesce(value.try_cast("boolean"), value.try_cast("double") != 0)
    if (source_type, target_type) == ("string", "timestamp"):
        return coalesce(parse_utc_timestamp(value), value.try_cast("timestamp"))
    return value.try_cast(target_type)


def conform_to_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``target_types``, filling any that are missing from ``df`` with null."""
    source_types = dict(df.dtypes)

    def conform_column(name: str) -> Column:
        if name not in source_types:
            return lit(None).cast(target_types[name])
        return lenient_cast(column_named(name), source_types[name], target_types[name])

    return df.select(*[conform_column(name).alias(name) for name in target_types])
