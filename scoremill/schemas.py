"""DDL schemas for the platform's input tables."""

RAW_ATTEMPTS = (
    "attempt_id bigint, user_id bigint, session_id string, mode string, question_id bigint, is_correct int, "
    "answered_at timestamp, delivered_on date"
)
RAW_USERS = (
    "user_id bigint, display_name string, email string, region string, department string, is_owner int, "
    "backup_email string, phone string, ssn string"
)
RAW_QUESTIONS = (
    "question_id bigint, domain string, question string, options_json string, answer int, explanation string, "
    "concept string"
)
RAW_ACCESS_CONTROL = "principal_email string, allowed_region string, pii_access int"
EXPORT_FILES = (
    "upload_id bigint, file_path string, uploaded_at timestamp, csv_text string"
)
APP_SUBMISSIONS = (
    "session_id string, slot int, question_id bigint, selected int, "
    "headers array<struct<header_name: string, header_value: string>>, submitted_at timestamp"
)
APP_ATTEMPTS = (
    "attempt_id string, principal string, session_id string, mode string, question_id bigint, domain string, "
    "is_correct int, answered_at timestamp"
)
APP_SAVES = "save_id bigint, attempt_id string, saved_at timestamp"
ACCESS_POLICY = (
    "principal string, pii_access boolean, allowed_region string, mask_level string, job_role string, "
    "department string"
)
POLICY_CHANGES = (
    "change_id bigint, changed_at timestamp, change_type string, principal string, pii_access boolean, "
    "allowed_region string"
)
GROUP_MEMBERS = "group_name string, member_name string"
TAG_ASSIGNMENTS = (
    "assignment_id bigint, catalog_name string, schema_name string, table_name string, column_name string, "
    "tag_name string, tag_value string"
)
AUDIT_LOG = (
    "event_id bigint, event_time timestamp, user_identity struct<email: string, subject_kind: string>, "
    "action_name string, request_params struct<full_name_arg: string, client: string>"
)

BY_TABLE = {
    "raw_attempts": RAW_ATTEMPTS,
    "raw_users": RAW_USERS,
    "raw_questions": RAW_QUESTIONS,
    "raw_access_control": RAW_ACCESS_CONTROL,
    "export_files": EXPORT_FILES,
    "app_submissions": APP_SUBMISSIONS,
    "app_attempts": APP_ATTEMPTS,
    "app_saves": APP_SAVES,
    "access_policy": ACCESS_POLICY,
    "policy_changes": POLICY_CHANGES,
    "group_members": GROUP_MEMBERS,
    "tag_assignments": TAG_ASSIGNMENTS,
    "audit_log": AUDIT_LOG,
}
