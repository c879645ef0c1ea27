"""Check set-based policy replay and auditing against sequential reference implementations."""

import pytest

from scoremill import schemas
from scoremill.operators.sequences import HOT_GROUP_ROWS
from scoremill.plans.audit import reads_against_policy
from scoremill.plans.policy import after_replay
from tests.awkward import generate_edge_case_tables
from tests.rows import to_multiset

TABLE = "learn_prod.study.dim_user"


def _create_dataframes(frame, tables, *names):
    return [
        frame(
            schemas.BY_TABLE[name],
            *[_in_schema_order(name, row) for row in tables[name]]
        )
        for name in names
    ]


def _in_schema_order(table, row):
    return tuple(row[name] for name in sorted(row, key=schemas.BY_TABLE[table].index))


def _apply_changes_sequentially(policy, changes):
    for change in sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    ):
        change_type, principal = change["change_type"], change["principal"]
        grant = {
            name: change[name] for name in ("principal", "pii_access", "allowed_region")
        }
        if change_type in ("delete", "register"):
            policy = [row for row in policy if row["principal"] != principal]
        if change_type in ("insert", "register"):
            policy = [
                *policy,
                grant | dict.fromkeys(["mask_level", "job_role", "department"]),
            ]
        if change_type == "update":
            policy = [
                row | grant if row["principal"] == principal else row for row in policy
            ]
    return policy


def _evaluate_reads_sequentially(tables):
    for event in {event["event_id"]: event for event in tables["audit_log"]}.values():
        if (
            event["action_name"] == "getTable"
            and (event["request_params"] or {}).get("full_name_arg") == TABLE
        ):
            email = (event["user_identity"] or {}).get("email")
            prior_changes = [
                change
                for change in tables["policy_changes"]
                if change["changed_at"] <= event["event_time"]
            ]
            policy = _apply_changes_sequentially(tables["access_policy"], prior_changes)
            pii_flags = [
                row["pii_access"]
                for row in policy
                if email is not None and row["principal"] == email
            ]
            access_level = (
                "clear" if any(pii_flags) else "masked" if pii_flags else "none"
            )
            yield event["event_id"], event["event_time"], email, len(
                pii_flags
            ), access_level


@pytest.mark.parametrize("seed", range(4))
def test_replay_matches_sequential_reference(frame, seed):
    tables = generate_edge_case_tables(seed)
    expected = _apply_changes_sequentially(
        tables["access_policy"], tables["policy_changes"]
    )
    replayed = after_replay(
        *_create_dataframes(frame, tables, "access_policy", "policy_changes")
    )
    assert to_multiset(replayed) == to_multiset(tuple(row.values()) for row in expected)


@pytest.mark.parametrize(
    "hot_group_rows", [15, HOT_GROUP_ROWS], ids=["hot readers", "no hot readers"]
)
@pytest.mark.parametrize("seed", [2, 3])
def test_reads_are_evaluated_against_point_in_time_policy(
    frame, setting, seed, hot_group_rows
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = generate_edge_case_tables(seed)
    inputs = _create_dataframes(
        frame, tables, "audit_log", "access_policy", "policy_changes"
    )
    assert to_multiset(
        reads_against_policy(*inputs, TABLE, hot_group_rows)
    ) == to_multiset(_evaluate_reads_sequentially(tables))
