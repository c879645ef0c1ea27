"""Check every exact (non-approximate) query against its reference SQL."""

import pytest

from scoremill.queries import (
    access,
    access_sql,
    data_quality,
    data_quality_sql,
    governance,
    governance_sql,
    layers,
    layers_sql,
    policy,
    policy_sql,
    quiz,
    quiz_sql,
    reports,
    reports_sql,
)
from tests.definitions import (
    assert_matches_reference_sql,
    get_queries_with_reference_sql,
)

QUERIES_WITH_REFERENCE_SQL = (
    get_queries_with_reference_sql(layers, layers_sql)
    | get_queries_with_reference_sql(reports, reports_sql)
    | get_queries_with_reference_sql(governance, governance_sql)
    | get_queries_with_reference_sql(access, access_sql)
    | get_queries_with_reference_sql(policy, policy_sql)
    | get_queries_with_reference_sql(quiz, quiz_sql)
    | get_queries_with_reference_sql(data_quality, data_quality_sql)
)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES_WITH_REFERENCE_SQL[name]
    assert_matches_reference_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "query", [reports.domain_summary, reports.hard_questions, layers.gold_build]
)
def test_reports_are_sorted_by_ascending_accuracy(spark, awkward_dir, query):
    percentages = [row["accuracy_pct"] for row in query(spark, awkward_dir).collect()]
    assert len(set(percentages)) > 1
    assert percentages == sorted(
        percentages, key=lambda value: -1 if value is None else value
    )


def test_tagged_columns_are_sorted_by_table_and_column(spark, sample_dir):
    names = [
        (row["table_name"], row["column_name"])
        for row in governance.tagged_columns(spark, sample_dir).collect()
    ]
    assert len(names) > 1
    assert names == sorted(names)
