"""Reference SQL for the ``data_quality`` queries."""

from scoremill.queries.layers_sql import (
    ACCURACY,
    ACCURACY_COLUMNS,
    ALL_ATTEMPTS_SQL,
    ATTEMPT_ORDER,
    FACT_ATTEMPT_SQL,
    SILVER_ATTEMPTS_SQL,
    SILVER_QUESTIONS_SQL,
    SILVER_USERS_SQL,
    VALID_ANSWERS_SQL,
)
from scoremill.queries.quiz_sql import DECODED_BANK_SQL


def _differing_columns_sql(columns: list[str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in columns
    )
    return f"concat_ws(',', {case_exprs})"


def _key_conflicts_sql(dimension: str, rows: str, columns: list[str]) -> str:
    return f"""
    SELECT *, attempts * (versions - 1) AS surplus_rows
    FROM (SELECT '{dimension}' AS dimension, *,
                 (SELECT count(*) FROM ({SILVER_ATTEMPTS_SQL}) WHERE {dimension}_id = key_id) AS attempts
          FROM (SELECT {dimension}_id AS key_id, count(*) AS versions, {_differing_columns_sql(columns)} AS differing
                FROM ({rows}) GROUP BY ALL HAVING versions > 1))
    """


DIMENSION_KEY_CONFLICTS_SQL = f"""
{_key_conflicts_sql("user", SILVER_USERS_SQL, ["department", "display_name", "email", "is_owner", "region"])}
UNION ALL
{_key_conflicts_sql("question", SILVER_QUESTIONS_SQL, ["domain", "question"])}
"""

ATTEMPT_RECONCILIATION_SQL = f"""
WITH delivered AS (
    SELECT *, attempt_id IS NULL OR user_id IS NULL OR question_id IS NULL AS lacks_key FROM raw_attempts
), outcomes AS (
    SELECT delivered_on, CASE
        WHEN lacks_key THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY attempt_id, lacks_key ORDER BY {ATTEMPT_ORDER}, delivered_on) > 1
            THEN 'superseded'
        WHEN (question_id IN (SELECT question_id FROM raw_questions)) IS NOT TRUE THEN 'unknown_question'
        WHEN (user_id IN (SELECT user_id FROM raw_users)) IS NOT TRUE THEN 'unknown_user'
        ELSE 'accepted' END AS outcome
    FROM delivered
)
SELECT delivered_on, count(*) AS rows_in,
       count(*) FILTER (outcome = 'null_key') AS null_key,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'unknown_question') AS unknown_question,
       count(*) FILTER (outcome = 'unknown_user') AS unknown_user,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM outcomes GROUP BY ALL
"""

REPEATED_ATTEMPT_KINDS_SQL = f"""
SELECT differing, count(*) AS attempt_ids, sum(copies - 1)::BIGINT AS surplus_rows
FROM (SELECT {_differing_columns_sql(["answered_at", "is_correct", "mode", "question_id", "session_id", "user_id"])} AS differing,
             count(*) AS copies
      FROM (SELECT * REPLACE (is_correct <> 0 AS is_correct) FROM raw_attempts)
      WHERE NOT (attempt_id IS NULL OR user_id IS NULL OR question_id IS NULL) GROUP BY attempt_id HAVING copies > 1)
GROUP BY ALL
"""

GATED_DOMAIN_ACCURACY_SQL = f"""
SELECT domain, {ACCURACY_COLUMNS}
FROM (SELECT domain, is_correct FROM ({FACT_ATTEMPT_SQL})
      UNION ALL
      SELECT domain, is_correct = 1 FROM ({VALID_ANSWERS_SQL}))
GROUP BY ALL
"""

GATED_VS_UNGATED_ACCURACY_SQL = f"""
SELECT u.*, coalesce(g.attempts, 0) AS attempts_gated, g.accuracy_pct AS accuracy_gated
FROM (SELECT domain, count(*) AS attempts_all, {ACCURACY} AS accuracy_all FROM ({ALL_ATTEMPTS_SQL}) GROUP BY ALL) u
LEFT JOIN ({GATED_DOMAIN_ACCURACY_SQL}) g ON g.domain IS NOT DISTINCT FROM u.domain
"""

APP_DOMAIN_MISMATCH_SQL = f"""
WITH questions AS ({SILVER_QUESTIONS_SQL}),
saved AS (SELECT question_id, domain, count(*) AS attempts FROM app_attempts WHERE question_id IS NOT NULL GROUP BY ALL)
SELECT s.question_id, s.domain,
       CASE WHEN count(q.question_id) = 0 THEN 'unknown_question'
            WHEN bool_or(q.domain IS NOT DISTINCT FROM lower(trim(s.domain, ' '))) THEN 'spelling'
            ELSE 'other_domain' END AS reason,
       s.attempts
FROM saved s LEFT JOIN questions q ON q.question_id = s.question_id
GROUP BY s.question_id, s.domain, s.attempts
HAVING NOT bool_or(q.question_id IS NOT NULL AND q.domain IS NOT DISTINCT FROM s.domain)
"""

QUESTION_BANK_VALIDATION_SQL = f"""
SELECT question_id, problem, count(*) AS row_count
FROM (SELECT question_id, unnest([
          CASE WHEN question_id IS NULL THEN 'null_id' END,
          CASE WHEN coalesce(question, '') = '' THEN 'no_text' END,
          CASE WHEN options IS NULL THEN 'bad_options' END,
          CASE WHEN answer IS NULL THEN 'no_answer' END,
          CASE WHEN options IS NOT NULL AND answer NOT BETWEEN 0 AND len(options) - 1 THEN 'answer_out_of_range' END,
          CASE WHEN question_id IN (SELECT question_id FROM raw_questions
                                    GROUP BY ALL HAVING count(DISTINCT answer) > 1)
               THEN 'answer_conflict' END]) AS problem
      FROM ({DECODED_BANK_SQL}))
WHERE problem IS NOT NULL GROUP BY ALL
"""
