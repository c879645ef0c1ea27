"""Check the physical plans Spark chooses when no input is small enough to broadcast."""

import re

import pytest

from scoremill.plans import gold
from scoremill.queries import data_quality, governance, layers, policy, quiz, reports
from scoremill.queries.inputs import Inputs
from tests.rows import executed_plan

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange|SinglePartition|EvalPython"


@pytest.fixture
def plan_of(spark, sample_dir, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        layers.agg_domain_accuracy,
        reports.hard_questions,
        reports.daily_accuracy_trend,
        reports.question_discrimination,
        reports.review_queue,
        governance.entitlement_matrix,
        governance.multi_attribute_filter,
        governance.principal_visibility,
        governance.region_summary,
        policy.audit_reads_against_policy,
        quiz.session_scores,
        data_quality.attempt_reconciliation,
    ],
)
def test_plan_has_no_unscalable_operators(plan_of, query):
    assert not re.findall(UNSCALABLE_OPERATORS, plan_of(query))


def test_domain_summary_prunes_unused_columns(plan_of):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan_of(reports.domain_summary))
    assert sorted(re.sub(r":\w+", "", scan) for scan in scans) == [
        "attempt_id,user_id,question_id,is_correct,answered_at",
        "domain,is_correct",
        "question_id,domain,question",
    ]


def test_audit_scan_pushes_down_filter_and_prunes_unused_fields(plan_of):
    plan = plan_of(policy.audit_pii_reads)
    assert "EqualTo(action_name,getTable)" in plan
    assert "subject_kind" not in plan


def test_attempt_enrichment_uses_shuffled_hash_join(
    spark, awkward_dir, namespace, setting
):
    inputs = Inputs(spark, awkward_dir)
    fact = (
        namespace.table("fact_attempt").append(inputs.fact(session_details=True)).read()
    )
    users = namespace.table("dim_user").append(inputs.users()).read()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    plan = executed_plan(gold.enriched_attempts(fact, users).select("user_id", "email"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
