"""Reference SQL for the ``policy`` queries."""


def _latest_changes_sql(change_type: str) -> str:
    return f"""
    SELECT principal, pii_access, allowed_region FROM policy_changes
    WHERE change_type = '{change_type}'
    QUALIFY row_number() OVER (PARTITION BY principal ORDER BY changed_at DESC, change_id DESC) = 1
    """


def _policy_as_of_sql(lookup_sql: str) -> str:
    """Return SQL for the policy rows created and not yet removed as of each ``(moment_id, who, until)`` lookup."""
    return f"""
    WITH steps AS (SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step FROM policy_changes),
    created AS (
        SELECT *, 0 AS step, '-infinity'::TIMESTAMPTZ AS changed_at FROM access_policy
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, change_type) FROM steps WHERE change_type IN ('insert', 'register')
    ),
    followed AS (
        SELECT m.moment_id, r.*,
               (SELECT list(s ORDER BY s.step DESC) FROM steps s
                WHERE s.principal = r.principal AND s.step > r.step AND s.changed_at <= m.until
                  AND s.change_type IN ('update', 'delete', 'register')) AS later
        FROM ({lookup_sql}) m JOIN created r ON r.principal = m.who AND r.changed_at <= m.until
    )
    SELECT moment_id, principal,
           CASE WHEN later IS NULL THEN pii_access ELSE later[1].pii_access END AS pii_access,
           CASE WHEN later IS NULL THEN allowed_region ELSE later[1].allowed_region END AS allowed_region,
           mask_level, job_role, department
    FROM followed WHERE later IS NULL OR len([c FOR c IN later IF c.change_type <> 'update']) = 0
    """


POLICY_BULK_REGISTER_SQL = f"""
SELECT * FROM access_policy ANTI JOIN ({_latest_changes_sql("register")}) USING (principal)
UNION ALL BY NAME ({_latest_changes_sql("register")})
"""

POLICY_BULK_UPDATE_SQL = f"""
SELECT * FROM access_policy ANTI JOIN ({_latest_changes_sql("update")}) USING (principal)
UNION ALL
SELECT principal, c.pii_access, c.allowed_region, mask_level, job_role, department
FROM access_policy JOIN ({_latest_changes_sql("update")}) c USING (principal)
"""

POLICY_BULK_DELETE_SQL = f"SELECT * FROM access_policy ANTI JOIN ({_latest_changes_sql('delete')}) USING (principal)"

_EVERYONE_AT_THE_END = """
SELECT 0 AS moment_id, principal AS who, 'infinity'::TIMESTAMPTZ AS until
FROM (SELECT principal FROM access_policy UNION SELECT principal FROM policy_changes)
"""

POLICY_CHANGE_REPLAY_SQL = f"""
SELECT * EXCLUDE (moment_id) FROM ({_policy_as_of_sql(_EVERYONE_AT_THE_END)})
UNION ALL
SELECT * FROM access_policy WHERE principal IS NULL
"""

TABLE_READS_SQL = """
SELECT DISTINCT event_id, event_time, user_identity.email AS email, request_params.full_name_arg AS full_name_arg
FROM audit_log WHERE action_name = 'getTable'
"""

AUDIT_PII_READS_SQL = f"""
SELECT email, full_name_arg, count(*) AS read_count, min(event_time) AS first_read, max(event_time) AS last_read
FROM ({TABLE_READS_SQL}) WHERE regexp_matches(full_name_arg, 'dim.user', 's') GROUP BY ALL
"""

AUDIT_READS_AGAINST_POLICY_SQL = f"""
WITH logged AS (FROM ({TABLE_READS_SQL}) WHERE full_name_arg = 'learn_prod.study.dim_user')
SELECT event_id, event_time, email, count(moment_id) AS policy_rows,
       CASE WHEN count(moment_id) = 0 THEN 'none' WHEN bool_or(pii_access) THEN 'clear' ELSE 'masked' END
           AS access_level
FROM logged
LEFT JOIN ({_policy_as_of_sql("SELECT event_id AS moment_id, email AS who, event_time AS until FROM logged")})
    ON moment_id = event_id
GROUP BY ALL
"""

SENSITIVE_READS_SQL = f"""
SELECT * FROM ({TABLE_READS_SQL})
WHERE full_name_arg IN (
    SELECT concat_ws('.', catalog_name, schema_name, table_name) FROM tag_assignments
    WHERE column_name IS NOT NULL AND tag_name IN ('class.email_address', 'class.phone_number', 'class.ssn'))
"""

DAILY_SENSITIVE_READS_SQL = f"""
SELECT timezone('UTC', event_time)::DATE AS event_date, email, full_name_arg, count(*) AS read_count
FROM ({SENSITIVE_READS_SQL}) GROUP BY ALL
"""

PII_RIGHT_USAGE_SQL = f"""
SELECT principal, count(DISTINCT event_id) AS read_count, max(event_time) AS last_read
FROM access_policy LEFT JOIN ({SENSITIVE_READS_SQL}) ON email = principal
WHERE pii_access AND principal IS NOT NULL GROUP BY ALL
"""
