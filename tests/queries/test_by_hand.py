"""Check reports against hand-calculated results on a small dataset. All users and email addresses are synthetic."""

import inspect
from datetime import date

import pytest

from scoremill import schemas
from scoremill.cli import QUERIES
from scoremill.frames import to_struct_type
from scoremill.queries import (
    access,
    data_quality,
    governance,
    layers,
    models,
    policy,
    quiz,
    reports,
)
from tests.awkward import write_extracts
from tests.rows import to_multiset, records
from tests.school import attempt, minute, submission

VIEWER = "nia@school.test"
READ_EVENT = (
    {"email": "cy@school.test"},
    "getTable",
    {"full_name_arg": "learn_prod.study.raw_users"},
)
# First attempts at questions 10 and 20: Ann gets only 20 right, Bo both, Cy neither. Ann then gets 10 right and 20 wrong.
# Attempt 8 has an exact duplicate and a later conflicting one. The last three rows have null or unmatched foreign keys.
ATTEMPT_RESULTS = [
    (1, 10, 0),
    (1, 20, 1),
    (2, 10, 1),
    (2, 20, 1),
    (3, 10, 0),
    (3, 20, 0),
    (1, 10, 1),
    (1, 20, 0),
]
TABLES = {
    "raw_attempts": [
        *[
            attempt(attempt_id, *row, at=attempt_id)
            for attempt_id, row in enumerate(ATTEMPT_RESULTS, start=1)
        ],
        attempt(8, 1, 20, 0, at=8),
        attempt(8, 1, 20, 1, at=9),
        attempt(9, None, 10, 1),
        attempt(10, 1, 99, None),
        attempt(11, 99, 10, None),
    ],
    "raw_users": [
        (1, "Ann", "ann@north.test", "north", "sales"),
        (2, "Bo", "bo@south.test", "south", "care"),
        (3, "Cy, 000-555-0100", None, "south", "care"),
    ],
    "raw_questions": [
        (10, "optics", "Wave?", '["no","yes"]', 1, "It is.", "waves"),
        (20, "law", "Tort?", "[]", 0),
    ],
    "app_submissions": [
        submission("s", 10, 1),
        submission("s", 10, 0, at=1),
        submission("s", 20, None),
    ],
    "access_policy": [
        (VIEWER, False, "north", "partial", "trainer"),
        ("cy@school.test", True),
        ("idle", True),
    ],
    "group_members": [
        ("region_north", VIEWER),
        ("everyone", "region_north"),
        ("region_Velmora", VIEWER),
    ],
    "tag_assignments": [
        (1, "learn_prod", "study", "raw_users", "email", "class.email_address")
    ],
    "audit_log": [
        (1, minute(1), *READ_EVENT),
        (1, minute(1), *READ_EVENT),
        (2, minute(2), *READ_EVENT),
    ],
}
VIEWER_QUERIES = {
    name: query
    for name, query in QUERIES.items()
    if "viewers" in inspect.signature(query).parameters
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    columns = {table: to_struct_type(schemas.BY_TABLE[table]).names for table in TABLES}
    tables = {
        table: [dict(zip(columns[table], row, strict=False)) for row in rows]
        for table, rows in TABLES.items()
    }
    data_dir = write_extracts(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda query, /, **options: query(spark, data_dir, **options)


def test_learning_curve_and_review_queue(run):
    assert to_multiset(run(reports.learning_curve)) == to_multiset(
        [(1, 6, 3, 50.0, 0), (2, 2, 1, 50.0, 1)]
    )
    expected_queue = [
        (1, 20, 2, 1, minute(8)),
        (3, 10, 1, 1, minute(5)),
        (3, 20, 1, 1, minute(6)),
    ]
    assert to_multiset(run(reports.review_queue)) == to_multiset(expected_queue)


def test_question_discrimination(run):
    optics, law = sorted(to_multiset(run(reports.question_discrimination)))
    assert (*optics, *law) == pytest.approx((10, 3, 1 / 3, 0.5, 20, 3, 2 / 3, 0.5))


def test_reconciliation_accounts_for_every_source_row(run):
    assert to_multiset(run(data_quality.attempt_reconciliation)) == to_multiset(
        [(minute(0).date(), 13, 1, 2, 1, 1, 8)]
    )
    assert to_multiset(run(data_quality.repeated_attempt_kinds)) == to_multiset(
        [("answered_at,is_correct", 1, 2)]
    )


def test_breakdowns_are_restricted_to_viewer_region(run):
    cube = run(governance.accuracy_breakdowns, viewer=VIEWER)
    metrics = cube.select("domain", "attempts", "correct", "accuracy_pct")
    assert to_multiset(metrics) == to_multiset(
        [(None, 4, 2, 50.0), ("optics", 2, 1, 50.0), ("law", 2, 1, 50.0)] * 8
    )


def test_answer_feedback(run):
    expected = [
        ("s", 10, 1, True, "B", "It is.", "waves"),
        ("s", 20, None, False, None, None, None),
    ]
    assert to_multiset(run(quiz.answer_feedback)) == to_multiset(expected)


def test_detects_pii_in_nested_fields_and_free_text(run):
    findings = run(governance.personal_data_scan).select(
        "table_name", "column_name", "tag_name", "matching", "is_tagged"
    )
    assert to_multiset(findings) == to_multiset(
        [
            ("raw_users", "email", "class.email_address", 2, True),
            ("raw_users", "display_name", "class.phone_number", 1, False),
            ("access_policy", "principal", "class.email_address", 2, False),
            ("group_members", "member_name", "class.email_address", 2, False),
            ("audit_log", "user_identity.email", "class.email_address", 3, False),
        ]
    )


def test_pii_access_usage_and_effective_privileges(run):
    assert to_multiset(run(policy.pii_right_usage)) == to_multiset(
        [("cy@school.test", 2, minute(2)), ("idle", 0, None)]
    )
    user_privileges = run(access.effective_privileges).filter(
        f"principal != '{access.APP}'"
    )
    assert to_multiset(user_privileges) == to_multiset(
        [(VIEWER, "agg_domain_accuracy", "SELECT")]
    )


def test_published_view_enforces_each_rule_set(run):
    expected = [
        (rule_set, VIEWER, "north", "***@north.test", 4, 1)
        for rule_set in ("groups", "roles", "levels")
    ]
    assert to_multiset(
        run(access.stored_rule_sets, viewers=[VIEWER, "idle"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("name", VIEWER_QUERIES)
def test_reports_include_only_requested_viewers(run, name):
    rows = records(run(VIEWER_QUERIES[name], viewers=[VIEWER]))
    assert {row["viewer"] for row in rows} == {VIEWER}
    assert not [
        row for row in rows if {"ann@north.test", "bo@south.test"} & set(row.values())
    ]


def test_queries_apply_permissions_of_requested_viewer(run):
    assert to_multiset(
        run(governance.attempt_enriched, viewer=VIEWER).select("email")
    ) == to_multiset([("***@north.test",)] * 4)
    assert to_multiset(
        run(governance.governance_after_rebuild, viewer=VIEWER)
    ) == to_multiset([("north", "***@north.test", 1)])
    assert ("bo@south.test",) in to_multiset(
        run(governance.multi_pii_masks, viewer="idle").select("email")
    )
    assert to_multiset(
        run(governance.analysis_views_build, viewer=VIEWER)
    ) == to_multiset([("seed", 9)])
    query = "SELECT :viewer, email FROM v_attempt_enriched GROUP BY email HAVING count(*) = :min_attempts"
    report = run(
        governance.governed_sql_report, viewer=VIEWER, query=query, min_attempts=4
    )
    assert to_multiset(report) == to_multiset([(VIEWER, "***@north.test")])


def test_cut_offs_and_seeds_take_effect(run):
    early_cut_offs = [date(2025, 1, 1)]
    assert to_multiset(
        run(layers.silver_attempts_merge, cut_offs=early_cut_offs).select("batch_no")
    ) == to_multiset([(2,)] * 10)
    assert to_multiset(
        run(layers.agg_accuracy_incremental, cut_offs=early_cut_offs).select("batch_no")
    ) == to_multiset([(2,)] * 7)
    assert run(models.predict_answer_correct, cut_off=minute(6.5)).count() == 2
    assert (
        len(
            {
                frozenset(to_multiset(run(quiz.session_question_draw, seed=seed)))
                for seed in range(5)
            }
        )
        == 2
    )
