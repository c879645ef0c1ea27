import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull

from scoremill.session import run_concurrently
from scoremill.sources import tables
from scoremill.sources.folders import Folder
from scoremill.sources.journal import ConcurrentChangeError
from scoremill.sources.namespace import Namespace
from tests.rows import to_multiset, values


@pytest.fixture
def table(namespace):
    return namespace.table("numbers")


def test_create_does_not_modify_existing_table(spark, table):
    with pytest.raises(tables.MissingTableError):
        table.read()
    assert table.create("id bigint").read().dtypes == [("id", "bigint")]
    table.append(spark.range(1))
    assert values(table.create("other string").read()) == [0]


def test_replacing_table_from_itself_preserves_snapshot_isolation(spark, table):
    original_df = table.append(spark.range(1)).read()
    table.replace(original_df.select((col("id") + 1).alias("next")))
    assert (values(original_df), values(table.read())) == ([0], [1])


def test_failed_commit_leaves_rows_side_tables_and_metadata_unchanged(spark, table):
    table.append(spark.range(1))
    with pytest.raises(PySparkException), table.commit() as commit:
        commit.notes["seen"] = True
        commit.append(spark.range(1), "ledger")
        commit.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    snapshot = table.snapshot()
    assert (
        values(snapshot.read()),
        values(snapshot.side_table("ledger", "id bigint")),
    ) == ([0], [])
    assert snapshot.notes == {}


def test_commit_from_stale_version_raises_conflict(spark, table):
    with pytest.raises(ConcurrentChangeError), table.commit() as stale_commit:
        stale_commit.append(spark.range(5))
        table.append(spark.range(1))
    assert values(table.read()) == [0]


def test_concurrent_appends_all_commit(spark, table):
    run_concurrently(
        spark, lambda i: table.append(spark.range(i, i + 1, 1, 1)), range(6)
    )
    assert sorted(values(table.read())) == list(range(6))


def test_append_allows_new_columns_but_rejects_type_changes(frame, table):
    first_snapshot = table.append(frame("id int", (1,)))
    table.append(frame("note string, id int", ("x", 2)))
    assert to_multiset(table.read()) == to_multiset([(1, None), (2, "x")])
    assert to_multiset(
        table.snapshot().appended_since(first_snapshot.version)
    ) == to_multiset([(2, "x")])
    with pytest.raises(TypeError, match="id"):
        table.append(frame("id string", ("3",)))


def test_upserts_and_deletes_match_dict_semantics(frame, table):
    rng, expected, schema = (
        random.Random(0),
        {"a": -1, "z": -1},
        "key string, value int",
    )
    table.replace(frame(schema, *expected.items()))
    for step in range(8):
        changes = {
            key: rng.choice([step, step, None])
            for key in rng.sample([None, *"abcde"], 3)
        }
        with table.commit() as commit:
            commit.upsert(
                frame(schema, *changes.items()),
                ["key"],
                F.ascii("key") % 3,
                isnull("value"),
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert to_multiset(table.read()) == to_multiset(expected.items())
        assert len(table.snapshot().folders()) <= 3


@pytest.mark.parametrize("noticed_in_time", [True, False])
def test_append_retry_after_conflict_does_not_duplicate_rows(
    spark, table, monkeypatch, noticed_in_time
):
    stale_snapshot = table.create("id bigint").snapshot()
    table.append(spark.range(1))
    snapshots = iter([stale_snapshot, table.snapshot()])
    with monkeypatch.context() as patch:
        patch.setattr(table, "snapshot", lambda: next(snapshots))
        exists_results = iter([noticed_in_time])
        original_exists = table.journal.folder.exists
        patch.setattr(
            table.journal.folder,
            "exists",
            lambda name: next(exists_results, True) and original_exists(name),
        )
        table.append(spark.range(1, 2))
    assert sorted(values(table.read())) == [0, 1]
    assert not table.journal.folder.matching("_draft-*")


def test_repeated_appends_do_not_grow_journal_entry_or_list_directories(
    spark, table, monkeypatch
):
    monkeypatch.delattr(Folder, "matching")
    monkeypatch.delattr(Folder, "last_matching")
    for version in range(1, 10):
        assert (
            table.append(spark.range(version, version + 1, 1, 1)).version
            == table.snapshot().version
            == version
        )
    assert len(table.snapshot().parts[tables.ROWS_FOLDER]["runs"]) == 1
    assert values(table.snapshot().appended_since(8)) == [9]


def test_namespace_lists_only_committed_tables(spark, namespace):
    assert namespace.table_names() == []
    namespace.table("kept").create("id int")
    namespace.journal("views").update(unrelated=True)
    with pytest.raises(InterruptedError), namespace.table(
        "abandoned"
    ).commit() as commit:
        commit.append(spark.range(1))
        raise InterruptedError
    assert namespace.table_names() == ["kept"]


@pytest.mark.parametrize("name", ["", "..", "a/b", "_views", "a b", "DIM_USER"])
def test_rejects_invalid_table_and_catalog_names(spark, namespace, name):
    with pytest.raises(ValueError, match="not a valid name"):
        namespace.table(name)
    with pytest.raises(ValueError, match="not a valid name"):
        Namespace(spark, namespace.warehouse, catalog=name).table("numbers")
