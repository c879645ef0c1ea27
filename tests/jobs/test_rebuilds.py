"""Tests that rebuilds and merges of a large history keep shuffle volume low, using synthetic attempts."""

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from scoremill.jobs.gold import build_fact
from scoremill.jobs.incremental import merge_attempts
from scoremill.jobs.silver import build_silver
from scoremill.operators import joins
from scoremill.plans import silver
from scoremill.queries import layers, layers_sql
from scoremill.queries.inputs import Inputs
from tests.definitions import assert_matches_reference_sql
from tests.effort import effort
from tests.rows import to_multiset

ATTEMPTS = 100_000


@pytest.fixture
def history(spark, namespace):
    attempts_df = spark.range(ATTEMPTS).selectExpr(
        "id AS attempt_id",
        "id % 500 AS user_id",
        "sha2(string(id), 512) AS session_id",
        "id % 50 AS question_id",
        "id % 3 > 0 AS is_correct",
        "timestamp_seconds(id + 1) AS answered_at",
    )
    return namespace.table("delivered").append(attempts_df).read()


def _make_corrections(history):
    return history.filter("attempt_id % 100 = 0").withColumn(
        "answered_at", timestamp_seconds(lit(0))
    )


def test_silver_rebuild_shuffles_full_rows_only_for_duplicate_attempts(
    spark, namespace, history
):
    with effort(spark) as task_metrics:
        build_silver(namespace, {"attempts": history.union(_make_corrections(history))})
    silver_df = namespace.read("silver_attempts")
    assert silver_df.selectExpr(
        "count(*)", "count_if(unix_seconds(answered_at) = 0)"
    ).first() == (ATTEMPTS, 1000)
    assert 0 < task_metrics.shuffled_bytes < 30 * ATTEMPTS


@pytest.mark.parametrize(
    "cells", [1, joins.FILTER_CELLS], ids=["full filter", "sparse filter"]
)
def test_duplicate_prefilter_matches_full_deduplication(
    spark, awkward_dir, monkeypatch, cells
):
    monkeypatch.setattr(joins, "SHUFFLED_WHOLE_BYTES", 0)
    monkeypatch.setattr(joins, "FILTER_CELLS", cells)
    bronze_df = Inputs(spark, awkward_dir)["raw_attempts"]
    assert to_multiset(
        silver.clean_attempts(bronze_df, rare_repeats=True)
    ) == to_multiset(silver.clean_attempts(bronze_df))


@pytest.mark.parametrize(
    "fits", [True, False], ids=["domains fit in memory", "domains do not fit"]
)
def test_fact_is_shuffled_once_when_domains_can_be_broadcast(
    spark, namespace, history, setting, monkeypatch, fits
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    if not fits:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    questions_df = spark.range(50).selectExpr(
        "id AS question_id", "string(id % 5) AS domain"
    )
    with effort(spark) as task_metrics:
        build_fact(namespace, history, questions_df)
    assert to_multiset(
        namespace.read("fact_attempt").groupBy("domain").count()
    ) == to_multiset((d, ATTEMPTS // 5) for d in "01234")
    assert (task_metrics.shuffled_rows < 1.1 * ATTEMPTS) == fits


def test_stored_table_is_smaller_than_default_parquet(spark, history, tmp_path):
    history.write.parquet(baseline_path := str(tmp_path / "plain"))
    assert joins.input_bytes(history) < 0.7 * joins.input_bytes(
        spark.read.parquet(baseline_path)
    )


def test_merge_shuffles_existing_attempts_only_on_write(
    spark, namespace, history, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    with effort(spark) as single_shuffle_metrics:
        history.repartition("attempt_id").write.format("noop").mode("append").save()
    merge_attempts(namespace, history, 1)
    with effort(spark) as merge_metrics:
        merge_attempts(namespace, _make_corrections(history), 2)
    assert to_multiset(
        namespace.read("silver_attempts").groupBy("batch_no").count()
    ) == to_multiset([(1, ATTEMPTS - 1000), (2, 1000)])
    assert merge_metrics.shuffled_bytes < 1.5 * single_shuffle_metrics.shuffled_bytes


def test_incremental_aggregate_with_duplicate_prefilter_matches_reference(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "SHUFFLED_WHOLE_BYTES", 0)
    states_df = layers.agg_accuracy_incremental(spark, awkward_dir)
    assert_matches_reference_sql(
        states_df, layers_sql.AGG_ACCURACY_INCREMENTAL_SQL, awkward_dir
    )
