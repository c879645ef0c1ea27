import pytest
from pyspark.sql.functions import col, lit, rand, when

from scoremill.operators import joins
from scoremill.operators.dedup import keep_first
from scoremill.operators.keyed import (
    with_stored_row,
    is_new_or_earlier,
    replace_by_key,
    update_by_key,
)
from scoremill.scratch import materialize
from tests.effort import effort
from tests.rows import to_multiset, executed_plan, values


@pytest.fixture
def a_third_on_one_key(spark):
    return spark.range(0, 30_000, 1, 6).withColumn(
        "key", when(rand(0) < 1 / 3, 7).otherwise(col("id"))
    )


@pytest.fixture
def history(spark, monkeypatch):
    """Return a table above the small-table threshold, so joins should avoid shuffling it unnecessarily."""
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 1000)
    return materialize(spark.range(5000))


def test_uses_skew_join_when_lookup_cannot_be_broadcast(a_third_on_one_key, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    key_counts = a_third_on_one_key.groupBy("key").count()
    assert "skew=true" in executed_plan(
        joins.join_lookup(a_third_on_one_key, key_counts, ["key"])
    )


def test_hot_key_is_deduplicated_before_shuffle(a_third_on_one_key):
    assert "1, Partial" in executed_plan(
        keep_first(a_third_on_one_key, ["key"], ["id"])
    )


def test_small_increment_keys_are_pushed_down_to_scan(frame, history):
    filtered = joins.prefilter_by_keys(
        history, frame("id bigint", (3,), (3,), (None,), (9999,)), "id"
    )
    assert values(filtered) == [3]
    assert "PushedFilters: [In(id" in executed_plan(filtered)


def test_large_increment_prefilters_history_with_bounded_broadcast(
    spark, history, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_CELLS", 512)
    filtered = joins.prefilter_by_keys(history, spark.range(2500), "id")
    candidate_ids = values(filtered)
    assert set(candidate_ids) >= set(range(2500)) and len(candidate_ids) < 2600
    assert "BroadcastHashJoin" in executed_plan(filtered)


def test_join_key_filter_is_pushed_down_to_scan_only_lookup(history):
    joined = joins.join_lookup(
        history, history.select("id", lit(1).alias("one")), ["id"]
    ).filter("id = 1")
    assert (
        executed_plan(joined).split("== Initial Plan ==")[0].count("EqualTo(id,1)") == 2
    )


def test_update_and_replace_affect_all_rows_with_matching_key(frame):
    target = frame(
        "key string, level int, note string",
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("b", 3, "z"),
        (None, 4, "n"),
    )
    changes = frame("key string, level int", ("a", None), ("c", 9))
    unchanged = [("b", 3, "z"), (None, 4, "n")]
    assert to_multiset(update_by_key(target, changes, ["key"])) == to_multiset(
        [("a", None, "x"), ("a", None, "y"), *unchanged]
    )
    assert to_multiset(replace_by_key(target, changes, ["key"])) == to_multiset(
        [("a", None, None), ("c", 9, None), *unchanged]
    )


def test_merge_selects_only_new_or_strictly_earlier_rows(frame):
    stored = frame(
        "key string, at int",
        ("earlier", 5),
        ("equal", 5),
        ("later", 5),
        ("untimed", 5),
        (None, 5),
    )
    increment = [
        ("earlier", 4),
        ("equal", 5),
        ("later", 6),
        ("untimed", None),
        (None, 6),
        ("new", 9),
    ]
    upserts = with_stored_row(
        frame("key string, at int", *increment), stored, ["key"]
    ).filter(is_new_or_earlier(["at"]))
    assert sorted(values(upserts.select("key"))) == ["earlier", "new", "untimed"]


def test_duplicate_key_detection_uses_bounded_task_memory(spark):
    df = spark.range(0, 6_000_000, 1, 1).union(spark.range(3))
    with effort(spark) as metrics:
        ((_, duplicates),) = joins.split_by_key_uniqueness([df], ["id"])
        assert sorted(values(duplicates)) == [0, 0, 1, 1, 2, 2]
    assert 0 < metrics.most_memory_bytes < 300 * 2**20


@pytest.mark.parametrize("hot", [7, None])
def test_detects_hot_key_duplicates_without_shuffling_them(spark, hot):
    hot_key_df = spark.range(500_000).select(lit(hot).cast("bigint").alias("id"))
    df = spark.range(100, 1100).union(spark.range(100, 101)).union(hot_key_df)
    with effort(spark) as metrics:
        ((unique, duplicates),) = joins.split_by_key_uniqueness([df], ["id"])
        assert to_multiset(duplicates.groupBy("id").count()) == to_multiset(
            [(hot, 500_000), (100, 2)]
        )
    assert metrics.shuffled_rows < 2000
    assert sorted(values(unique)) == list(range(101, 1100))


@pytest.mark.parametrize("threshold", ["1", "-1"], ids=["too large", "broadcasts off"])
def test_non_broadcast_lookup_uses_shuffled_hash_join(
    a_third_on_one_key, spark, setting, monkeypatch, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    setting("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    lookup = joins.broadcast_if_bounded(
        spark.range(50).selectExpr("id AS key", "string(id % 5) AS domain")
    )
    plan = executed_plan(joins.join_lookup(a_third_on_one_key, lookup, ["key"]))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
