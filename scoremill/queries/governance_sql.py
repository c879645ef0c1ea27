"""Reference SQL for the ``governance`` queries."""

from scoremill.functions.masks import PII_PATTERNS
from scoremill.queries.inputs import ANALYST, COACH, STEWARD_REGION, VIEWERS
from scoremill.queries.layers_sql import (
    ACCURACY,
    ACCURACY_COLUMNS,
    ALL_ATTEMPTS_SQL,
    FACT_ATTEMPT_SQL,
    SILVER_ACCESS_CONTROL_SQL,
    SILVER_USERS_SQL,
)

TEXT_COLUMNS = {
    "raw_users": [
        "display_name",
        "email",
        "region",
        "department",
        "backup_email",
        "phone",
        "ssn",
    ],
    "app_attempts": ["attempt_id", "principal", "session_id", "mode", "domain"],
    "raw_access_control": ["principal_email", "allowed_region"],
}
_SCHEMA_TAGS = (
    "(FROM tag_assignments WHERE catalog_name = 'learn_prod' AND schema_name = 'study')"
)


def masked(email: str) -> str:
    return f"'***@' || string_split({email}, '@')[2]"


def _mask_digits_sql(column: str) -> str:
    last_four = f"regexp_extract({column}, '([0-9][^0-9]*){{0,4}}$')"
    return f"regexp_replace(left({column}, length({column}) - length({last_four})), '[0-9]', '*', 'g') || {last_four}"


def has_pii_access_sql(viewer: str, policy: str = "access_policy") -> str:
    return f"EXISTS (FROM {policy} p WHERE p.principal = {viewer} AND p.pii_access)"


def has_tag_sql(table: str, column: str, *tags: str) -> str:
    predicate = f"table_name = '{table}' AND column_name = '{column}' AND list_contains({list(tags)}, tag_name)"
    return f"EXISTS (FROM {_SCHEMA_TAGS} WHERE {predicate})"


def visible_users_sql(policy: str, predicate: str = "true") -> str:
    return f"""
    SELECT DISTINCT p.principal AS viewer, u.*
    FROM ({SILVER_USERS_SQL}) u JOIN {policy} p ON p.allowed_region IN ('ALL', u.region) AND {predicate}
    """


def _governed_users_sql(policy: str) -> str:
    email = f"CASE WHEN {has_pii_access_sql('viewer', policy)} THEN email ELSE {masked('email')} END"
    return f"SELECT * REPLACE ({email} AS email) FROM ({visible_users_sql(policy)})"


VIEWERS_POLICY = f"(FROM access_policy WHERE principal IN {VIEWERS})"

GOVERNED_USERS_SQL = _governed_users_sql(VIEWERS_POLICY)

MASK_LEVELS_SQL = f"""
SELECT viewer, user_id, region, mask_level,
       CASE mask_level WHEN 'none' THEN email WHEN 'partial' THEN {masked("email")} ELSE '***' END AS email
FROM ({visible_users_sql(VIEWERS_POLICY)})
JOIN (SELECT principal AS viewer,
             ['none', 'partial', 'full'][min(CASE mask_level WHEN 'none' THEN 1 WHEN 'partial' THEN 2 ELSE 3 END)]
                 AS mask_level
      FROM access_policy GROUP BY principal) USING (viewer)
"""

ROLE_RULE = "p.job_role IN ('admin', 'trainer') AND (p.department IS NULL OR p.department IN ('ALL', u.department))"

MULTI_ATTRIBUTE_FILTER_SQL = f"""
SELECT viewer, user_id, display_name, region, department FROM ({visible_users_sql(VIEWERS_POLICY, ROLE_RULE)})
"""

NESTED_GROUP_MEMBERSHIP_SQL = """
WITH RECURSIVE reached(member_name, group_name, depth) USING KEY (member_name, group_name) AS (
    SELECT DISTINCT member_name, group_name, 1 FROM group_members
    UNION ALL
    SELECT DISTINCT r.member_name, g.group_name, r.depth + 1
    FROM reached r JOIN group_members g ON g.member_name = r.group_name
    WHERE NOT EXISTS (FROM recurring.reached k WHERE k.member_name = r.member_name AND k.group_name = g.group_name)
)
SELECT * FROM reached WHERE member_name <> group_name
"""

GROUP_GOVERNED_USERS_SQL = f"""
WITH belongs AS (SELECT member_name AS viewer, list(group_name) AS names FROM ({NESTED_GROUP_MEMBERSHIP_SQL})
                 WHERE member_name IN {VIEWERS} GROUP BY ALL)
SELECT viewer, user_id, display_name,
       CASE WHEN list_contains(names, 'pii_readers') THEN email ELSE {masked("email")} END AS email, region
FROM ({SILVER_USERS_SQL})
JOIN belongs ON list_contains(names, 'region_ALL') OR list_contains(names, 'region_' || region)
"""

ENTITLEMENT_MATRIX_SQL = f"""
WITH entitlements AS (SELECT principal_email AS principal, * FROM ({SILVER_ACCESS_CONTROL_SQL}))
SELECT DISTINCT viewer AS principal_email, user_id, email AS shown_email FROM ({_governed_users_sql("entitlements")})
"""

PRINCIPAL_VISIBILITY_SQL = f"""
WITH rights AS (
    SELECT principal, count(*) FILTER (pii_access) > 0 AS pii_access,
           count(*) FILTER (allowed_region = 'ALL') > 0 AS all_regions, list(allowed_region) AS regions
    FROM access_policy WHERE principal IS NOT NULL GROUP BY principal
), users AS (
    FROM ({SILVER_USERS_SQL})
    LEFT JOIN (SELECT user_id, count(*) AS attempts FROM ({FACT_ATTEMPT_SQL}) GROUP BY ALL) USING (user_id)
)
SELECT principal, pii_access, all_regions, count(user_id) AS user_rows, coalesce(sum(attempts), 0)::BIGINT AS attempts
FROM rights LEFT JOIN users ON all_regions OR list_contains(regions, region) GROUP BY ALL
"""

ATTEMPT_ENRICHED_SQL = f"""
SELECT attempt_id, user_id, display_name, email, region, department, question_id, domain, is_correct, mode, answered_at
FROM ({FACT_ATTEMPT_SQL}) JOIN ({GOVERNED_USERS_SQL}) USING (user_id) WHERE viewer = '{ANALYST}'
"""

ACCURACY_BREAKDOWNS_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END,
                      CASE WHEN grouping(department) = 0 THEN 'department' END,
                      CASE WHEN grouping(domain) = 0 THEN 'domain' END,
                      CASE WHEN grouping(mode) = 0 THEN 'mode' END) AS grouped_by,
       region, department, domain, mode, {ACCURACY_COLUMNS}
FROM ({ATTEMPT_ENRICHED_SQL}) GROUP BY CUBE (region, department, domain, mode) HAVING attempts > 0
"""

REGION_SUMMARY_SQL = f"""
SELECT viewer, region, count(*) AS attempts, {ACCURACY} AS accuracy_pct
FROM ({FACT_ATTEMPT_SQL}) JOIN ({GOVERNED_USERS_SQL}) USING (user_id) GROUP BY ALL
"""

TAG_REGISTRY_UPSERT_SQL = """
SELECT catalog_name, schema_name, table_name, column_name, tag_name,
       first(tag_value ORDER BY assignment_id DESC) AS tag_value,
       CASE WHEN column_name IS NULL THEN 'table' ELSE 'column' END AS tag_level
FROM tag_assignments GROUP BY ALL
"""

TAGGED_COLUMNS_SQL = f"""
SELECT * EXCLUDE (tag_level) FROM ({TAG_REGISTRY_UPSERT_SQL})
WHERE (catalog_name, schema_name, tag_name, tag_level) = ('learn_prod', 'study', 'class.email_address', 'column')
ORDER BY table_name, column_name
"""

_TAGGED_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS cell FROM {table} "
    f"WHERE {has_tag_sql(table, column, 'class.email_address')}"
    for table, columns in TEXT_COLUMNS.items()
    for column in columns
)

TAG_POLICY_MASKS_SQL = f"""
SELECT viewer, table_name, column_name, shown_value, count(*) AS row_count
FROM (SELECT *, CASE WHEN {has_pii_access_sql("viewer")} THEN cell ELSE {masked("cell")} END AS shown_value
      FROM (SELECT unnest(['{ANALYST}', '{COACH}']) AS viewer, * FROM ({_TAGGED_VALUES})))
GROUP BY ALL
"""

_SHOWN_BY_TAG = ", ".join(
    f"""CASE WHEN {has_pii_access_sql(repr(ANALYST))} THEN u.{column}
             WHEN {has_tag_sql("raw_users", column, "class.email_address")} THEN {masked(f"u.{column}")}
             WHEN {has_tag_sql("raw_users", column, "class.phone_number", "class.ssn")} THEN {_mask_digits_sql(f"u.{column}")}
             ELSE u.{column} END AS {column}""" for column in TEXT_COLUMNS["raw_users"]
)

MULTI_PII_MASKS_SQL = f"SELECT * REPLACE ({_SHOWN_BY_TAG}) FROM raw_users u"

_SCANNED_COLUMNS = TEXT_COLUMNS | {
    "raw_attempts": ["session_id", "mode"],
    "raw_questions": ["domain", "question", "options_json", "explanation", "concept"],
    "export_files": ["file_path", "csv_text"],
    "app_submissions": ["session_id", "headers.header_name", "headers.header_value"],
    "app_saves": ["attempt_id"],
    "access_policy": [
        "principal",
        "allowed_region",
        "mask_level",
        "job_role",
        "department",
    ],
    "policy_changes": ["change_type", "principal", "allowed_region"],
    "group_members": ["group_name", "member_name"],
    "tag_assignments": [
        "catalog_name",
        "schema_name",
        "table_name",
        "column_name",
        "tag_name",
        "tag_value",
    ],
    "audit_log": [
        "user_identity.email",
        "user_identity.subject_kind",
        "action_name",
        "request_params.full_name_arg",
        "request_params.client",
    ],
}
_SCANNED_VALUES = " UNION ALL ".join(
    f"SELECT {column.replace('headers', 'unnest(headers)')} AS cell, '{table}' AS table_name, '{column}' AS column_name"
    f" FROM {table}"
    for table, columns in _SCANNED_COLUMNS.items()
    for column in columns
)
_KINDS = ", ".join(
    f"CASE WHEN regexp_matches(cell, '{pattern}') THEN '{tag}' END"
    for tag, pattern in PII_PATTERNS.items()
)

PERSONAL_DATA_SCAN_SQL = f"""
SELECT table_name, column_name, tag_name, count(*) AS matching, filled,
       EXISTS (FROM {_SCHEMA_TAGS} t WHERE t.table_name = c.table_name AND t.column_name = c.column_name
                                       AND t.tag_name = c.tag_name) AS is_tagged
FROM (SELECT table_name, column_name, filled, unnest([{_KINDS}]) AS tag_name
      FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name) AS filled FROM ({_SCANNED_VALUES}))) c
WHERE tag_name IS NOT NULL GROUP BY table_name, column_name, tag_name, filled
"""

GOVERNANCE_SETUP_SQL = f"""
WITH users AS ({SILVER_USERS_SQL})
SELECT 'full' AS phase, user_id, display_name, email, region FROM users
UNION ALL
SELECT 'restricted', user_id, display_name, {masked("email")}, region FROM users WHERE region = '{STEWARD_REGION}'
"""

GOVERNANCE_AFTER_REBUILD_SQL = f"""
SELECT region, email, count(*) AS user_rows FROM ({GOVERNED_USERS_SQL}) WHERE viewer = '{ANALYST}' GROUP BY ALL
"""

ANALYSIS_VIEWS_BUILD_SQL = (
    f"SELECT source, count(*) AS attempts FROM ({ALL_ATTEMPTS_SQL}) GROUP BY ALL"
)

GOVERNED_SQL_REPORT_SQL = f"""
SELECT '{ANALYST}' AS viewer, region, email, count(*) AS attempts, count(*) FILTER (is_correct) AS correct
FROM ({ATTEMPT_ENRICHED_SQL}) GROUP BY region, email
"""
