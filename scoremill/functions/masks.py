"""PII masking functions and the classification tags that select them."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    split,
    when,
)

# Tags that classify a column as PII.
EMAIL_TAG = "class.email_address"
PHONE_TAG = "class.phone_number"
SSN_TAG = "class.ssn"

# Mask levels, from least to most restrictive.
MASK_LEVELS = ("none", "partial", "full")

REDACTED = "***"

# Patterns that detect each PII type anywhere in a string. Numbers must not be part of a longer code or a date.
_STANDALONE_PATTERN = r"(?:^|[^0-9A-Za-z.+-])(?:{})(?:[^0-9A-Za-z-]|$)"
PII_PATTERNS = {
    EMAIL_TAG: r"[^@\s]@[^@\s.]+\.[^@\s]",
    PHONE_TAG: _STANDALONE_PATTERN.format(
        r"\+(?:[ ()-]*[0-9]){7,15}|(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
    ),
    SSN_TAG: _STANDALONE_PATTERN.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
}


def mask_email(address: Column) -> Column:
    """Mask an email address, keeping only the domain. Return null if it has no @, so malformed values do not leak."""
    return concat(lit(f"{REDACTED}@"), get(split(address, "@", 3), 1))


def mask_digits(number: Column) -> Column:
    """Replace all but the last four ASCII digits with asterisks, preserving punctuation."""
    return regexp_replace(number, r"[0-9](?=(?:[^0-9]*+[0-9]){4})", "*")


def mask_email_unless_allowed(address: Column, is_allowed: Column) -> Column:
    """Return the unmasked address where ``is_allowed`` is true, and mask it where false or null."""
    return when(is_allowed, address).otherwise(mask_email(address))


def mask_email_by_level(address: Column, level: Column) -> Column:
    """Return the address unmasked, domain-only or fully redacted by ``level``. Full redaction also hides nulls."""
    return (
        when(level == "none", address)
        .when(level == "partial", mask_email(address))
        .otherwise(REDACTED)
    )


def least_restrictive_mask_level(level: Column) -> Column:
    """Aggregate mask levels to the least restrictive one, treating null or unknown levels as the strictest."""
    *lenient_levels, strictest_level = MASK_LEVELS
    return coalesce(
        *[when(bool_or(level == name), name) for name in lenient_levels],
        lit(strictest_level),
    )


def hide(_: Column) -> Column:
    """Fully redact every value, including nulls."""
    return lit(REDACTED)


MASK_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "email": mask_email,
    "digits": mask_digits,
    "hidden": hide,
}
# Mask name for each classification tag. If a column has several tags, the first one listed here takes precedence.
MASK_BY_TAG = {EMAIL_TAG: "email", PHONE_TAG: "digits", SSN_TAG: "digits"}


def get_mask_for_tags(tags: Collection[str]) -> str | None:
    """Return the name of the mask for the given tags, or ``None`` if no mask applies."""
    return next((mask for tag, mask in MASK_BY_TAG.items() if tag in tags), None)


def detect_pii_tags(value: Column) -> Column:
    """Return the tags of all PII patterns that match the value."""
    return array_compact(
        array(
            *[when(value.rlike(pattern), tag) for tag, pattern in PII_PATTERNS.items()]
        )
    )
