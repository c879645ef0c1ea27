"""Check that approximate aggregates are within tolerance of exact results computed by DuckDB."""

from scoremill.queries import reports
from scoremill.queries.reports_sql import (
    EXACT_ACTIVE_ACTORS_SQL,
    LEARNER_ACCURACIES_SQL,
)
from tests.definitions import run_reference_sql
from tests.rows import records


def test_active_actors(spark, data_dir):
    daily_counts = run_reference_sql(EXACT_ACTIVE_ACTORS_SQL, data_dir).to_pylist()
    exact = {(row["domain"], row["answer_date"]): row for row in daily_counts}
    for estimate in records(reports.approx_active_actors(spark, data_dir)):
        expected = exact.pop((estimate["domain"], estimate["answer_date"]))
        assert estimate["attempts"] == expected["attempts"]
        for column in ("actors_day", "actors_7d"):
            assert abs(estimate[column] - expected[column]) <= 0.03 * expected[column]
    assert not exact


def test_accuracy_percentiles(spark, data_dir):
    exact = {
        row["domain"]: row["accuracies"]
        for row in run_reference_sql(LEARNER_ACCURACIES_SQL, data_dir).to_pylist()
    }
    for estimate in records(reports.approx_accuracy_percentiles(spark, data_dir)):
        accuracies = exact.pop(estimate["domain"])
        assert estimate["learners"] == len(accuracies)
        for percentile in (10, 50, 90):
            value, rank, tolerance = (
                estimate[f"p{percentile}"],
                percentile / 100 * len(accuracies),
                0.002 * len(accuracies) + 1,
            )
            assert value in accuracies
            assert sum(accuracy < value for accuracy in accuracies) <= rank + tolerance
            assert sum(accuracy <= value for accuracy in accuracies) >= rank - tolerance
    assert not exact
