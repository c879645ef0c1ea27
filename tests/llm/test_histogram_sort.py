"""Tests that shards are complete, balanced and have contiguous slots, regardless of document sizes or duplicates."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

from scoremill.llm.histogram_sort import shard_by_bytes, write_shards
from tests.llm.corpus import edge_case_documents, random_text
from tests.rows import to_multiset, executed_plan, records

VARIED_DOCS = [
    (n, random_text(n % 2500, random.Random(n % 2500).randrange(1, 30)), "web")
    for n in range(3000)
]
DUPLICATE_DOCS = [(n, random_text(0, 20), "web") for n in range(3000, 5000)]


def collect_and_check_shards(
    docs_df, expected_rows: list[tuple], n_shards: int
) -> list[dict]:
    sharded_rows = records(shard_by_bytes(docs_df, n_shards))
    shards = defaultdict(list)
    assert to_multiset(
        (row["doc_id"], row["text"], row["source"]) for row in sharded_rows
    ) == to_multiset(expected_rows)
    for row in sharded_rows:
        assert (row["size"], row["part"]) == (
            len((row["text"] or "").encode()) + 1,
            "mine",
        )
        shards[row["shard"]].append(row)
    assert set(shards) <= set(range(n_shards))
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    target_bytes = sum(row["size"] for row in sharded_rows) / n_shards
    max_doc_bytes = max(row["size"] for row in sharded_rows)
    cumulative_bytes = accumulate(
        sum(row["size"] for row in shards[shard]) for shard in range(n_shards)
    )
    assert all(
        abs(size - target_bytes * n) <= max(0.001 * target_bytes, max_doc_bytes / 2)
        for n, size in enumerate(cumulative_bytes, 1)
    )
    return sharded_rows


def test_large_duplicate_group_is_split_across_shards(table):
    sharded_rows = collect_and_check_shards(
        table(VARIED_DOCS + DUPLICATE_DOCS), VARIED_DOCS + DUPLICATE_DOCS, 16
    )
    assert len({row["shard"] for row in sharded_rows if row["doc_id"] >= 3000}) > 6


def test_shard_assignment_is_independent_of_shuffle_partition_count(table, setting):
    baseline_rows = collect_and_check_shards(
        table(VARIED_DOCS + DUPLICATE_DOCS), VARIED_DOCS + DUPLICATE_DOCS, 7
    )
    setting("spark.sql.shuffle.partitions", "40")
    repartitioned_rows = collect_and_check_shards(
        table(DUPLICATE_DOCS + VARIED_DOCS), VARIED_DOCS + DUPLICATE_DOCS, 7
    )
    assert to_multiset(tuple(row.values()) for row in baseline_rows) == to_multiset(
        tuple(row.values()) for row in repartitioned_rows
    )


def test_small_duplicate_groups_stay_in_one_shard(table):
    rows = [*VARIED_DOCS, (5000, random_text(1, 100), "web")]
    sharded_rows = collect_and_check_shards(table(rows), rows, 16)
    assert len({(row["text"], row["shard"]) for row in sharded_rows}) == len(
        {row["text"] for row in sharded_rows}
    )


def test_edge_case_rows_and_fewer_rows_than_shards(table):
    collect_and_check_shards(table(edge_case_documents()), edge_case_documents(), 32)
    collect_and_check_shards(
        table(edge_case_documents()[:1]), edge_case_documents()[:1], 1
    )
    assert not to_multiset(shard_by_bytes(table([]), 16))


def test_documents_are_shuffled_once_and_written_by_shard(spark, frame, tmp_path):
    docs_df = frame("doc_id bigint, text string, source string", *VARIED_DOCS)
    assert (
        executed_plan(shard_by_bytes(docs_df, 4))
        .split("== Initial Plan ==")[0]
        .count("Exchange")
        == 1
    )
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    columns = ["doc_id", "text", "shard", "slot"]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards"))[columns]
    ) == to_multiset(shard_by_bytes(docs_df, 4)[columns])
