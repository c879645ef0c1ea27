"""Tests for the access policy jobs, using synthetic principals and permissions."""

from scoremill import schemas
from scoremill.jobs import policy
from tests.rows import to_multiset
from tests.school import minute


def _rights(namespace):
    return to_multiset(
        namespace.read(policy.POLICY_TABLE).select(
            "principal", "pii_access", "allowed_region"
        )
    )


def test_register_and_update_affect_only_target_principal(namespace):
    for principal in ("o'neil", "o'neil", "O'Neil"):
        policy.register_principal(
            namespace, principal, pii_access=True, allowed_region="ALL"
        )
    policy.update_principal(
        namespace, "o'neil", pii_access=False, allowed_region="north"
    )
    policy.update_principal(
        namespace, "' OR ''='", pii_access=False, allowed_region="south"
    )
    assert _rights(namespace) == to_multiset(
        [("o'neil", False, "north"), ("O'Neil", True, "ALL")]
    )


def test_replaying_growing_change_log_applies_each_change_once(frame, namespace):
    change_log = [
        (2, minute(0), "insert", "ann", True, "north"),
        (1, minute(1), "insert", "ann", True, "north"),
    ]
    for _ in range(2):
        policy.replay_changes(namespace, frame(schemas.POLICY_CHANGES, *change_log))
    assert _rights(namespace) == to_multiset([("ann", True, "north")] * 2)

    change_log += [
        (4, minute(2), "insert", "ann", True, "east"),
        (3, minute(2), "update", "ann", None, "south"),
    ]
    policy.replay_changes(namespace, frame(schemas.POLICY_CHANGES, *change_log))
    assert _rights(namespace) == to_multiset(
        [("ann", None, "south"), ("ann", None, "south"), ("ann", True, "east")]
    )


def test_bulk_changes_are_idempotent(frame, namespace):
    changes_df = frame(
        schemas.POLICY_CHANGES,
        (1, minute(0), "register", "ann", True, "ALL"),
        (2, minute(0), "register", "bo", True, "ALL"),
        (3, minute(0), "update", "ann", False, "north"),
        (4, minute(0), "delete", "bo", None, None),
    )
    for job in (
        policy.register_principals,
        policy.update_principals,
        policy.revoke_principals,
    ):
        job(namespace, changes_df)
        first_run_rights = _rights(namespace)
        job(namespace, changes_df)
        assert _rights(namespace) == first_run_rights
    assert first_run_rights == to_multiset([("ann", False, "north")])
