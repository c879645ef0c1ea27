"""Silver layer: cast, trim, drop null keys and deduplicate. Inputs may be typed or raw strings from CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from scoremill.functions.casts import conform_to_schema
from scoremill.functions.text import normalise_text
from scoremill.operators.dedup import drop_rare_repeats, keep_first

USER_TYPES = {
    "user_id": "bigint",
    "display_name": "string",
    "email": "string",
    "region": "string",
    "department": "string",
    "is_owner": "boolean",
}
QUESTION_TYPES = {"question_id": "bigint", "domain": "string", "question": "string"}
ACCESS_CONTROL_TYPES = {
    "principal_email": "string",
    "allowed_region": "string",
    "pii_access": "boolean",
}
ATTEMPT_TYPES = {
    "attempt_id": "bigint",
    "user_id": "bigint",
    "session_id": "string",
    "mode": "string",
    "question_id": "bigint",
    "is_correct": "boolean",
    "answered_at": "timestamp",
}
ATTEMPT_KEYS = ("attempt_id", "user_id", "question_id")
# Deduplication order: keep the earliest row, breaking ties on the remaining columns (all ascending, nulls first).
ATTEMPT_PRECEDENCE = (
    "answered_at",
    "user_id",
    "question_id",
    "is_correct",
    "session_id",
    "mode",
)
SESSION_DETAIL_COLUMNS = ("session_id", "mode")


def _drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def clean_users(bronze: DataFrame) -> DataFrame:
    """Clean users and drop exact duplicates. Conflicting rows for an id are all kept, since none is authoritative."""
    trimmed = {name: trim(name) for name in ("display_name", "region", "department")}
    users = _drop_missing_keys(conform_to_schema(bronze, USER_TYPES), ["user_id"])
    return users.withColumns(trimmed | {"email": normalise_text("email")}).distinct()


def clean_questions(bronze: DataFrame) -> DataFrame:
    """Return distinct questions with normalised domains. Rows with conflicting text or domains for an id are all kept."""
    questions = _drop_missing_keys(
        conform_to_schema(bronze, QUESTION_TYPES), ["question_id"]
    )
    return questions.withColumn("domain", normalise_text("domain")).distinct()


def clean_access_control(bronze: DataFrame) -> DataFrame:
    """Clean entitlements and drop exact duplicates. A principal may still have several, possibly conflicting, rows."""
    entitlements = _drop_missing_keys(
        conform_to_schema(bronze, ACCESS_CONTROL_TYPES), ["principal_email"]
    )
    cleaned = {
        "principal_email": normalise_text("principal_email"),
        "allowed_region": trim("allowed_region"),
    }
    return entitlements.withColumns(cleaned).distinct()


def clean_attempts(
    bronze: DataFrame, session_details: bool = True, rare_repeats: bool = False
) -> DataFrame:
    """Drop rows with a null in any of ``ATTEMPT_KEYS``, then deduplicate by attempt id using ``ATTEMPT_PRECEDENCE``.

    Session details are the last tie-breakers, so omitting them never affects other columns. Metrics that do not need
    them disable ``session_details`` to prune the only two string columns from the scan and shuffle. Jobs that write
    full rows set ``rare_repeats`` instead: the result is the same, but attempts without duplicates are not shuffled.
    """
    schema = {
        name: dtype
        for name, dtype in ATTEMPT_TYPES.items()
        if session_details or name not in SESSION_DETAIL_COLUMNS
    }
    attempts = _drop_missing_keys(conform_to_schema(bronze, schema), ATTEMPT_KEYS)
    deduplicate = drop_rare_repeats if rare_repeats else keep_first
    return deduplicate(
        attempts,
        ["attempt_id"],
        [name for name in ATTEMPT_PRECEDENCE if name in schema],
    )


def typed_attempts(bronze: DataFrame) -> DataFrame:
    """Cast attempts to the silver schema and drop rows with null keys, without deduplicating."""
    return _drop_missing_keys(conform_to_schema(bronze, ATTEMPT_TYPES), ATTEMPT_KEYS)
