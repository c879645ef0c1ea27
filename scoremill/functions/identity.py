"""Resolve request principals and generate session and answer IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, get, left, lit, sha2

# Request headers that identify the viewer, most trusted first, and the fallback principal if none is set.
IDENTITY_HEADERS = (
    "X-Forwarded-Email",
    "x-forwarded-email",
    "X-Forwarded-Preferred-Username",
    "x-forwarded-preferred-username",
    "X-Forwarded-User",
    "x-forwarded-user",
)
DEFAULT_PRINCIPAL = "app_user"
SESSION_ID_DIGITS = 12


def get_request_principal(headers: Column) -> Column:
    """Return the first non-empty identity, unmodified, from an array of ``(header_name, header_value)`` structs."""

    def get_header_value(name: str) -> Column:
        matches = F.filter(
            headers,
            lambda header: (header["header_name"] == name)
            & (header["header_value"] != ""),
        )
        return get(matches, 0)["header_value"]

    return coalesce(*map(get_header_value, IDENTITY_HEADERS), lit(DEFAULT_PRINCIPAL))


def generate_session_id(visit_id: Column, attempt: int) -> Column:
    """Generate a candidate session ID for a visit. It varies with ``attempt`` but is stable across task retries."""
    return concat(
        lit("app-"),
        left(sha2(concat(lit(f"{attempt}:"), visit_id), 256), lit(SESSION_ID_DIGITS)),
    )


def generate_answer_id(session_id: Column, question_id: Column) -> Column:
    """Hash the question and session IDs into a deterministic answer ID that is stable across task and save retries."""
    return sha2(concat_ws(":", question_id.cast("string"), session_id), 256)
