"""Reference SQL for the results that the ``reports`` queries return or estimate."""

from scoremill.queries.layers_sql import (
    ACCURACY,
    ACCURACY_COLUMNS,
    AGG_DOMAIN_ACCURACY_SQL,
    ALL_ATTEMPTS_SQL,
    CORRECT,
    FACT_ATTEMPT_SQL,
    SILVER_ATTEMPTS_SQL,
    SILVER_QUESTIONS_SQL,
    SILVER_USERS_SQL,
    VALID_ANSWERS_SQL,
    percent,
)

DOMAIN_SUMMARY_SQL = f"""
SELECT domain, {ACCURACY_COLUMNS} FROM ({ALL_ATTEMPTS_SQL}) GROUP BY ALL ORDER BY accuracy_pct NULLS FIRST
"""

SOURCE_ACCURACY_SQL = (
    f"SELECT source, {ACCURACY_COLUMNS} FROM ({ALL_ATTEMPTS_SQL}) GROUP BY ALL"
)

HARD_QUESTIONS_SQL = f"""
SELECT question_id, domain, question, count(*) AS attempts, {ACCURACY} AS accuracy_pct
FROM ({ALL_ATTEMPTS_SQL}) JOIN (SELECT question_id, question FROM ({SILVER_QUESTIONS_SQL})) USING (question_id)
GROUP BY ALL HAVING attempts >= 3 ORDER BY accuracy_pct NULLS FIRST
"""

QUESTIONS_BELOW_HALF_SQL = (
    f"SELECT * FROM ({HARD_QUESTIONS_SQL}) WHERE accuracy_pct < 50"
)

WEAKEST_DOMAIN_PER_ACTOR_SQL = f"""
SELECT *
FROM (SELECT source, actor, domain, {ACCURACY_COLUMNS} FROM ({ALL_ATTEMPTS_SQL})
      WHERE domain IS NOT NULL AND is_correct IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY source, actor ORDER BY correct / attempts, domain) = 1
"""

DAILY_ACCURACY_TREND_SQL = f"""
WITH days AS (
    SELECT domain, timezone('UTC', answered_at)::DATE AS answer_date, {ACCURACY_COLUMNS}
    FROM ({ALL_ATTEMPTS_SQL}) WHERE answered_at IS NOT NULL AND is_correct IS NOT NULL GROUP BY ALL
)
SELECT d.domain, d.answer_date, d.attempts, d.accuracy_pct, sum(w.attempts)::BIGINT AS attempts_7d,
       {percent("sum(w.correct)", "sum(w.attempts)")} AS accuracy_7d_pct
FROM days d JOIN days w ON w.domain IS NOT DISTINCT FROM d.domain AND d.answer_date - w.answer_date BETWEEN 0 AND 6
GROUP BY ALL
"""

LEARNING_CURVE_SQL = f"""
SELECT try_no, {ACCURACY_COLUMNS}, count(*) FILTER (is_correct AND NOT was_correct) AS recovered
FROM (SELECT is_correct, row_number() OVER tries AS try_no, lag(is_correct) OVER tries AS was_correct
      FROM ({SILVER_ATTEMPTS_SQL}) WHERE answered_at IS NOT NULL AND is_correct IS NOT NULL
      WINDOW tries AS (PARTITION BY user_id, question_id ORDER BY answered_at, attempt_id))
GROUP BY ALL
"""

REVIEW_QUEUE_SQL = f"""
SELECT user_id, question_id, len(results) AS attempts,
       coalesce(list_position(results, true) - 1, len(results)) AS misses_in_a_row, times[1] AS last_answered_at
FROM (SELECT user_id, question_id,
             list(is_correct ORDER BY answered_at DESC NULLS LAST, attempt_id DESC) AS results,
             list(answered_at ORDER BY answered_at DESC NULLS LAST) AS times
      FROM ({SILVER_ATTEMPTS_SQL})
      WHERE is_correct IS NOT NULL AND question_id IN (SELECT question_id FROM raw_questions) GROUP BY ALL)
WHERE NOT results[1]
"""

QUESTION_DISCRIMINATION_SQL = f"""
WITH first_tries AS (
    SELECT user_id, question_id, is_correct::INT AS result
    FROM ({SILVER_ATTEMPTS_SQL}) WHERE is_correct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, question_id ORDER BY answered_at NULLS FIRST, attempt_id) = 1
), scored AS (
    SELECT *, (sum(result) OVER learner - result)::DOUBLE / (count(*) OVER learner - 1) AS rest
    FROM first_tries WINDOW learner AS (PARTITION BY user_id) QUALIFY count(*) OVER learner > 1
)
SELECT question_id, count(*) AS learners, avg(result) AS share_correct,
       CASE WHEN count(DISTINCT result) = 1 OR count(DISTINCT rest) = 1 THEN NULL
            WHEN abs(corr(result, rest)) <= 1e-9 THEN 0 ELSE corr(result, rest) END AS discrimination
FROM scored GROUP BY ALL
"""

PERSON_HISTORY_VS_APP_SQL = f"""
SELECT email, accounts, history_rows, history_pct, app_rows, app_pct
FROM (SELECT email, count(DISTINCT user_id) AS accounts, count(is_correct) AS history_rows, {ACCURACY} AS history_pct
      FROM (SELECT DISTINCT email, user_id FROM ({SILVER_USERS_SQL})) LEFT JOIN ({FACT_ATTEMPT_SQL}) USING (user_id)
      GROUP BY ALL)
JOIN (SELECT lower(trim(principal, ' ')) AS email, count(*) AS app_rows, {percent(CORRECT, "count(*)")} AS app_pct
      FROM ({VALID_ANSWERS_SQL}) GROUP BY ALL) USING (email)
"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE users AS ({SILVER_USERS_SQL}),
links AS (
    SELECT DISTINCT a.user_id AS near, b.user_id AS far
    FROM users a JOIN users b USING (email) WHERE contains(email, '@')
),
reached(user_id, other) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT user_id, far FROM reached JOIN links ON near = other
)
SELECT user_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY ALL
"""

APPROX_HEAVY_KEYS_SQL = """
SELECT key_column, key_id, count(*) AS rows_estimate
FROM (UNPIVOT raw_attempts ON user_id, question_id INTO NAME key_column VALUE key_id)
GROUP BY ALL HAVING 100 * rows_estimate >= (SELECT count(*) FROM raw_attempts)
"""

EXACT_ACTIVE_ACTORS_SQL = f"""
WITH dated AS (
    SELECT domain, timezone('UTC', answered_at)::DATE AS answer_date, (source, actor) AS actor
    FROM ({ALL_ATTEMPTS_SQL}) WHERE answered_at IS NOT NULL
)
SELECT *, (SELECT count(DISTINCT actor) FROM dated w
           WHERE w.domain IS NOT DISTINCT FROM d.domain AND d.answer_date - w.answer_date BETWEEN 0 AND 6) AS actors_7d
FROM (SELECT domain, answer_date, count(*) AS attempts, count(DISTINCT actor) AS actors_day FROM dated GROUP BY ALL) d
"""

LEARNER_ACCURACIES_SQL = f"""
SELECT domain, list(accuracy_pct) AS accuracies
FROM ({AGG_DOMAIN_ACCURACY_SQL}) WHERE accuracy_pct IS NOT NULL GROUP BY ALL
"""
