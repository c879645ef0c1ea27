"""Reference SQL for the ``layers`` queries. The other SQL modules build on these definitions."""


def percent(part: str, total: str) -> str:
    """Return SQL for an exact percentage, rounded half up to one decimal place."""
    return f"((2000 * ({part}) + ({total})) // nullif(2 * ({total}), 0))::DOUBLE / 10"


CORRECT = "sum(is_correct::BOOLEAN::INT)::BIGINT"
ACCURACY = percent(CORRECT, "count(is_correct)")
ACCURACY_COLUMNS = (
    f"count(*) AS attempts, {CORRECT} AS correct, {ACCURACY} AS accuracy_pct"
)
ATTEMPT_ORDER = (
    "answered_at NULLS FIRST, user_id, question_id, is_correct <> 0 NULLS FIRST, "
    "session_id NULLS FIRST, mode NULLS FIRST"
)

SILVER_USERS_SQL = """
SELECT DISTINCT user_id, trim(display_name, ' ') AS display_name, lower(trim(email, ' ')) AS email,
       trim(region, ' ') AS region, trim(department, ' ') AS department, is_owner <> 0 AS is_owner
FROM raw_users WHERE user_id IS NOT NULL
"""

SILVER_QUESTIONS_SQL = """
SELECT DISTINCT question_id, lower(trim(domain, ' ')) AS domain, question
FROM raw_questions WHERE question_id IS NOT NULL
"""

SILVER_ACCESS_CONTROL_SQL = """
SELECT DISTINCT lower(trim(principal_email, ' ')) AS principal_email, trim(allowed_region, ' ') AS allowed_region,
       pii_access <> 0 AS pii_access
FROM raw_access_control WHERE principal_email IS NOT NULL
"""


def deduplicated_attempts_sql(relation: str) -> str:
    """Return SQL that drops null keys and deduplicates a relation with the ``raw_attempts`` schema by attempt ID."""
    return f"""
    SELECT * FROM {relation}
    WHERE NOT (attempt_id IS NULL OR user_id IS NULL OR question_id IS NULL)
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY {ATTEMPT_ORDER}, delivered_on) = 1
    """


def user_domain_accuracy_sql(relation: str) -> str:
    """Return SQL for accuracy by user and domain over a relation with the ``raw_attempts`` schema."""
    return f"""
    SELECT user_id, domain, count(*) AS attempts, {CORRECT} AS correct, {percent(CORRECT, "count(*)")} AS accuracy_pct
    FROM ({deduplicated_attempts_sql(relation)}) JOIN ({SILVER_QUESTIONS_SQL}) USING (question_id)
    GROUP BY ALL
    """


_SILVER_COLUMNS = "attempt_id, user_id, session_id, mode, question_id, is_correct <> 0 AS is_correct, answered_at"
_BATCH_NO = "CASE WHEN delivered_on < '2025-04-01' THEN 1 WHEN delivered_on < '2025-05-01' THEN 2 ELSE 3 END"

SILVER_ATTEMPTS_SQL = (
    f"SELECT {_SILVER_COLUMNS} FROM ({deduplicated_attempts_sql('raw_attempts')})"
)

SILVER_ATTEMPTS_MERGE_SQL = f"SELECT {_SILVER_COLUMNS}, {_BATCH_NO} AS batch_no FROM ({deduplicated_attempts_sql('raw_attempts')})"

SILVER_BUILD_SQL = " UNION ALL ".join(
    f"""
    SELECT table_name, rows_in, rows_null_key, rows_in - rows_null_key - rows_out AS rows_repeated, rows_out
    FROM (SELECT 'silver_{feed}' AS table_name, count(*) AS rows_in, count(*) FILTER ({null_key}) AS rows_null_key,
                 (SELECT count(*) FROM ({silver_sql})) AS rows_out
          FROM raw_{feed})
    """
    for feed, null_key, silver_sql in [
        ("users", "user_id IS NULL", SILVER_USERS_SQL),
        ("questions", "question_id IS NULL", SILVER_QUESTIONS_SQL),
        (
            "attempts",
            "attempt_id IS NULL OR user_id IS NULL OR question_id IS NULL",
            SILVER_ATTEMPTS_SQL,
        ),
        ("access_control", "principal_email IS NULL", SILVER_ACCESS_CONTROL_SQL),
    ]
)

FACT_ATTEMPT_SQL = f"""
SELECT attempt_id, user_id, question_id, domain, is_correct, mode, session_id, answered_at
FROM ({SILVER_ATTEMPTS_SQL}) JOIN ({SILVER_QUESTIONS_SQL}) USING (question_id)
"""

FACT_WITH_APP_ANSWERS_SQL = f"""
SELECT source, attempt_id, user_id, principal, question_id, domain, is_correct, mode, session_id, answered_at
FROM (SELECT 'seed' AS source, * REPLACE (attempt_id::VARCHAR AS attempt_id) FROM ({SILVER_ATTEMPTS_SQL})
      UNION ALL BY NAME
      SELECT 'app' AS source, * EXCLUDE (domain) REPLACE (is_correct <> 0 AS is_correct) FROM app_attempts)
JOIN ({SILVER_QUESTIONS_SQL}) USING (question_id)
"""

ALL_ATTEMPTS_SQL = f"""
SELECT source, actor, question_id, domain, is_correct, mode, answered_at
FROM (SELECT 'seed' AS source, user_id::VARCHAR AS actor, * EXCLUDE (attempt_id) FROM ({FACT_ATTEMPT_SQL})
      UNION ALL BY NAME
      SELECT 'app' AS source, principal AS actor, * REPLACE (is_correct <> 0 AS is_correct) FROM app_attempts)
"""

AGG_DOMAIN_ACCURACY_SQL = user_domain_accuracy_sql("raw_attempts")

AGG_ACCURACY_INCREMENTAL_SQL = " UNION ALL ".join(
    f"SELECT {batch} AS batch_no, * FROM ({user_domain_accuracy_sql(f'(FROM raw_attempts WHERE {_BATCH_NO} <= {batch})')})"
    for batch in (1, 2, 3)
)

GOLD_BUILD_SQL = f"""
SELECT domain, count(*) AS attempts, {percent(CORRECT, "count(*)")} AS accuracy_pct
FROM ({FACT_ATTEMPT_SQL}) GROUP BY ALL ORDER BY accuracy_pct NULLS FIRST
"""

VALID_ANSWERS_SQL = """
SELECT * FROM app_attempts WHERE is_correct BETWEEN 0 AND 1 AND NOT (question_id IS NULL OR answered_at IS NULL)
"""
