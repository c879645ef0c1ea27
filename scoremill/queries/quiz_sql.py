"""Reference SQL for the deterministic ``quiz`` queries."""

from scoremill.functions.identity import IDENTITY_HEADERS

_SENT = f"""
SELECT * EXCLUDE (headers), coalesce(
    flatten([[h.header_value FOR h IN coalesce(headers, []) IF h.header_name = wanted AND h.header_value <> '']
             FOR wanted IN {list(IDENTITY_HEADERS)}])[1], 'app_user') AS principal
FROM app_submissions
"""

_COUNTED = f"""
SELECT * FROM ({_SENT})
QUALIFY row_number() OVER (PARTITION BY session_id, question_id
                           ORDER BY submitted_at NULLS LAST, selected NULLS LAST, principal) = 1
"""

GRADED_CHOICES_SQL = f"""
SELECT *, coalesce(selected = answer, false)::INT AS is_correct
FROM ({_COUNTED})
JOIN (SELECT question_id, min(answer) AS answer, min(domain) AS domain FROM raw_questions GROUP BY ALL)
    USING (question_id)
"""

DECODED_BANK_SQL = """
SELECT *, CASE WHEN json_valid(options_json) THEN
          CASE WHEN json_type(options_json) = 'ARRAY' AND list_distinct(json_type(options_json, '$[*]')) = ['VARCHAR']
                AND NOT regexp_matches(options_json, ',\\s*\\]\\s*$')
               THEN json_extract_string(options_json, '$[*]') END END AS options
FROM raw_questions
"""

VIEWER_IDENTITY_SQL = (
    f"SELECT session_id, principal, count(*) AS submissions FROM ({_SENT}) GROUP BY ALL"
)

OPTION_LABELS_SQL = f"""
SELECT DISTINCT question_id, option_no, chr(65 + option_no) || '. ' || options[option_no + 1] AS label,
       CASE WHEN answer BETWEEN 0 AND len(options) - 1 THEN chr(65 + answer) END AS answer_letter,
       coalesce(option_no = answer, false) AS is_answer
FROM (SELECT *, unnest(range(len(options)))::INT AS option_no FROM ({DECODED_BANK_SQL}) WHERE question_id IS NOT NULL)
"""

OPTION_PICK_SHARES_SQL = f"""
SELECT *, picks / nullif(sum(picks) OVER (PARTITION BY question_id), 0) AS pick_share
FROM (SELECT o.question_id, option_no, is_answer, count(c.session_id) AS picks
      FROM (SELECT question_id, option_no, bool_or(is_answer) AS is_answer FROM ({OPTION_LABELS_SQL}) GROUP BY ALL) o
      LEFT JOIN ({_COUNTED}) c ON c.question_id = o.question_id AND c.selected = o.option_no
      GROUP BY ALL)
"""

ANSWER_FEEDBACK_SQL = f"""
SELECT session_id, question_id, selected, coalesce(selected = answer, false) AS is_correct,
       CASE WHEN answer BETWEEN 0 AND len(options) - 1 THEN chr(65 + answer) END AS answer_letter, explanation, concept
FROM ({_COUNTED}) JOIN ({DECODED_BANK_SQL}) USING (question_id)
QUALIFY row_number() OVER (PARTITION BY session_id, question_id ORDER BY answer, explanation, concept, options_json) = 1
"""

SESSION_SCORES_SQL = f"""
SELECT session_id, sum(is_correct)::BIGINT AS correct, count(*) AS total,
       round_even(100 * sum(is_correct) / count(*), 0)::INT AS score_pct
FROM ({GRADED_CHOICES_SQL}) GROUP BY ALL
"""

SESSION_DOMAIN_BREAKDOWN_SQL = f"""
SELECT session_id, domain, sum(is_correct)::BIGINT AS correct, count(*) AS total
FROM ({GRADED_CHOICES_SQL}) GROUP BY ALL
"""

APP_GRADE_AND_SAVE_SQL = f"""
SELECT sha256(question_id || ':' || session_id) AS attempt_id, principal, session_id, 'app' AS mode, question_id,
       domain, is_correct, submitted_at AS answered_at
FROM ({GRADED_CHOICES_SQL}) ANTI JOIN app_attempts USING (session_id, question_id)
"""
