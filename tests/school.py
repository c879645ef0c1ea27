"""A school dataset small enough to verify by hand. All users and email addresses are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

STEWARD = "steward@school.test"

# Attempts after cleaning: 3 in optics (2 correct) and 2 in law (1 correct); by region, 3 in north and 2 in south.
FEEDS = {
    "users.csv": """user_id,display_name,email,region,department,is_owner
1, Ann ,Ann@North.test,north,sales,1
1,Ann,ann@north.test,north,sales,1
2,Bo,bo@south.test,south,care,0
,Nobody,,north,,0
""",
    "questions.csv": """question_id,domain,question,options_json,answer,explanation,concept
10, Optics,"Is light
a wave?","[""yes"",""no""]",0,"Yes, and more.",waves
20,law,What is a tort?,"[""a cake"",""a wrong""]",1,,
""",
    "attempts/day-1.csv": """attempt_id,user_id,session_id,mode,question_id,is_correct,answered_at
1,1,s1,drill,10,1,2025-03-01 10:00:00
2,1,s1,drill,20,0,2025-03-01 10:01:00
2,1,s1,drill,20,1,2025-03-01 10:02:00
3,1,s2,drill,10,1,2025-03-01 11:00:00
4,2,s3,drill,10,0,2025-03-01 12:00:00
5,2,s3,drill,20,1,2025-03-01 12:01:00
6,2,s3,drill,99,1,2025-03-01 12:02:00
7,,s4,drill,10,1,2025-03-01 13:00:00
""",
    "access_control.csv": "principal_email,allowed_region,pii_access\nCoach@School.test,north,0\n",
}
DOMAIN_SUMMARY = [("optics", 3, 2, 66.7), ("law", 2, 1, 50.0)]


def minute(offset: float | None) -> datetime | None:
    """Return the timestamp ``offset`` minutes after 2025-03-10 00:00 UTC, or None if ``offset`` is None."""
    return (
        None
        if offset is None
        else datetime(2025, 3, 10, tzinfo=UTC) + timedelta(minutes=offset)
    )


def attempt(
    attempt_id: int, user: int, question: int, result: int | None, at: float | None = 0
) -> tuple:
    """Build a row for the attempt feed."""
    return (
        attempt_id,
        user,
        "s",
        "drill",
        question,
        result,
        minute(at),
        minute(0).date(),
    )


def answer(
    attempt_id: str,
    question: int | None = 10,
    result: int | None = 1,
    at: float | None = 0,
) -> tuple:
    """Build a row for the app's answer table."""
    return (
        attempt_id,
        "ann@north.test",
        "s",
        "app",
        question,
        "optics",
        result,
        minute(at),
    )


def submission(
    session_id: str, question: int | None, selected: int | None, at: float | None = 0
) -> tuple:
    """Build an app submission row with no request headers."""
    return session_id, 0, question, selected, None, minute(at)
