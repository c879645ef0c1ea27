"""Reference SQL for the ``access`` queries."""

from scoremill.queries.governance_sql import (
    GROUP_GOVERNED_USERS_SQL,
    MASK_LEVELS_SQL,
    NESTED_GROUP_MEMBERSHIP_SQL,
    ROLE_RULE,
    TEXT_COLUMNS,
    VIEWERS_POLICY,
    has_tag_sql,
    masked,
    has_pii_access_sql,
    visible_users_sql,
)
from scoremill.queries.inputs import ANALYST, COACH, VIEWERS
from scoremill.queries.layers_sql import (
    AGG_DOMAIN_ACCURACY_SQL,
    FACT_ATTEMPT_SQL,
    SILVER_USERS_SQL,
)

_APP = "app@svc.example"
_UNFILTERED = {
    "bronze_users": "raw_users",
    "silver_users": f"({SILVER_USERS_SQL})",
    "agg_domain_accuracy": f"({AGG_DOMAIN_ACCURACY_SQL})",
    "questions_app": "raw_questions",
    "app_attempts": "app_attempts",
}
_OBJECTS = f"(SELECT unnest({[*_UNFILTERED, 'dim_user', 'v_attempt_enriched']}) AS object_name)"


def _privileges(*use_schema_groups: str) -> str:
    return f"""
    WITH principals AS (
        SELECT member_name AS principal FROM group_members EXCEPT SELECT group_name FROM group_members
        UNION SELECT '{_APP}'
    ), belongs AS (
        SELECT principal, principal = '{_APP}' AS is_app,
               list_append(list(coalesce(group_name, '')), min(principal)) AS names
        FROM principals LEFT JOIN ({NESTED_GROUP_MEMBERSHIP_SQL}) ON member_name = principal GROUP BY ALL
    )
    SELECT principal, object_name, 'SELECT' AS privilege FROM belongs, {_OBJECTS}
    WHERE (is_app OR 'everyone' IN names AND list_has_any(names, {list(use_schema_groups)}))
      AND ('hq_stewards' IN names
           OR object_name = 'agg_domain_accuracy' AND 'everyone' IN names
           OR object_name = 'v_attempt_enriched' AND 'pii_readers' IN names
           OR object_name IN ('questions_app', 'app_attempts') AND is_app)
    UNION ALL SELECT '{_APP}', 'app_attempts', 'MODIFY'
    """


EFFECTIVE_PRIVILEGES_SQL = _privileges("pii_readers", "region_Velmora")

_SIZES = " ".join(
    f"WHEN '{name}' THEN (SELECT count(*) FROM {relation})"
    for name, relation in _UNFILTERED.items()
)

LEAST_PRIVILEGE_RUN_SQL = f"""
WITH held AS (
    SELECT 'granted' AS phase, * FROM ({EFFECTIVE_PRIVILEGES_SQL})
    UNION ALL SELECT 'revoked', * FROM ({_privileges("pii_readers")})
), visible AS ({visible_users_sql("access_policy")})
SELECT phase, viewer, object_name, privilege IS NOT NULL AS allowed,
       CASE WHEN allowed THEN CASE object_name {_SIZES}
            WHEN 'dim_user' THEN (SELECT count(*) FROM visible v WHERE v.viewer = t.viewer)
            ELSE (SELECT count(*) FROM visible v JOIN ({FACT_ATTEMPT_SQL}) USING (user_id) WHERE v.viewer = t.viewer)
       END END AS row_count
FROM (FROM (SELECT unnest(['granted', 'revoked']) AS phase),
           (SELECT unnest({[*VIEWERS, _APP]}) AS viewer), {_OBJECTS}) t
LEFT JOIN (SELECT principal AS viewer, * FROM held WHERE privilege = 'SELECT') USING (phase, viewer, object_name)
"""

STORED_RULE_SETS_SQL = f"""
SELECT rule_set, viewer, region, email, count(*) AS attempts, count(DISTINCT user_id) AS learners
FROM (SELECT 'groups' AS rule_set, viewer, user_id, region, email FROM ({GROUP_GOVERNED_USERS_SQL})
      UNION ALL
      SELECT 'roles', viewer, user_id, region, CASE WHEN {has_pii_access_sql("viewer")} THEN email ELSE {masked("email")} END
      FROM ({visible_users_sql(VIEWERS_POLICY, ROLE_RULE)})
      UNION ALL
      SELECT 'levels', viewer, user_id, region, email FROM ({MASK_LEVELS_SQL}))
JOIN ({FACT_ATTEMPT_SQL}) USING (user_id) GROUP BY ALL
"""

_MASKED_TABLES = {
    "raw_users": ("raw_users", TEXT_COLUMNS["raw_users"]),
    "dim_user": (
        f"({SILVER_USERS_SQL})",
        ["display_name", "email", "region", "department"],
    ),
}
_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS cell,
               CASE WHEN {has_tag_sql(table, column, "pii")} THEN 'pii_tag'
                    WHEN {has_tag_sql(table, column, "class.email_address")} THEN 'email_tag' END AS by_tag
        FROM {relation}"""
    for table, (relation, columns) in _MASKED_TABLES.items()
    for column in columns
)

NAMED_MASK_POLICIES_SQL = f"""
WITH governed AS (
    SELECT *, CASE WHEN (phase, table_name, column_name) = ('created', 'dim_user', 'email') THEN 'user_email'
                   ELSE by_tag END AS policy_name, {has_pii_access_sql("viewer")} AS clear
    FROM (SELECT unnest(['created', 'dropped']) AS phase), (SELECT unnest({[ANALYST, COACH]}) AS viewer), ({_CELLS})
)
SELECT phase, viewer, table_name, column_name, policy_name,
       CASE WHEN clear THEN cell WHEN policy_name = 'pii_tag' THEN '***' ELSE {masked("cell")} END AS shown_value,
       count(*) AS row_count
FROM governed WHERE policy_name IS NOT NULL GROUP BY ALL
"""
