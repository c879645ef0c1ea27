import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from scoremill.operators.sequences import LookBack, find_hot_groups, number_distinct
from tests.rows import to_multiset

SCHEMA = "key string, at int, amount bigint, mark int"


def _make_look_back():
    return LookBack(
        ["key"],
        ["at"],
        sums={"total": col("amount")},
        latest={"mark_before": col("mark")},
    )


def _generate_events():
    rng = random.Random(0)
    return [
        (
            key,
            event_time,
            rng.choice([None, -1, 2]),
            event_time if rng.random() < 0.01 else None,
        )
        for key, size in {"hot": 900, None: 300, "small": 3, "single": 1}.items()
        for event_time in [None, *range(size - 1)]
    ]


def _expected_look_back_rows(events):
    totals, latest_marks = {}, {}
    for key, event_time, amount, mark in events:
        yield key, event_time, amount, mark, totals.get(key, 0), latest_marks.get(key)
        totals[key] = totals.get(key, 0) + (amount or 0)
        latest_marks[key] = latest_marks.get(key) if mark is None else mark


@pytest.mark.parametrize("hot_from", [1, 100, 10_000])
def test_running_values_are_independent_of_hot_group_threshold(frame, hot_from):
    df = frame(SCHEMA, *_generate_events()).repartition(5)
    result = _make_look_back().apply(df, find_hot_groups(df, ["key"], hot_from))
    assert to_multiset(result) == to_multiset(
        _expected_look_back_rows(_generate_events())
    )


def test_hot_group_is_split_across_partitions(frame, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = frame(SCHEMA, *_generate_events())
    hot_groups = find_hot_groups(df, ["key"], 100)
    assert to_multiset(hot_groups) == to_multiset([("hot",), (None,)])
    rows = (
        _make_look_back()
        .apply(df, hot_groups)
        .select("*", spark_partition_id().alias("task"))
        .collect()
    )
    assert (
        max(to_multiset(row["task"] for row in rows if row["key"] == "hot").values())
        <= 600
    )


def test_distinct_values_get_contiguous_indices_regardless_of_partitioning(spark):
    ids = spark.range(3000).select((col("id") / 3).cast("bigint").alias("id"))
    numbered, total = number_distinct(ids, "id", "position")
    assert total == 1000
    assert sorted(position for _, position in to_multiset(numbered)) == list(
        range(1000)
    )
    assert to_multiset(
        number_distinct(ids.repartition(7), "id", "position")[0]
    ) == to_multiset(numbered)
