from itertools import pairwise

from pyspark.sql.functions import col, lit

from scoremill.jobs import maintenance
from scoremill.operators import layout
from scoremill.queries.layers import fact_file_ranges, fact_with_app_answers
from scoremill.queries.layers_sql import FACT_ATTEMPT_SQL, FACT_WITH_APP_ANSWERS_SQL
from tests.definitions import assert_matches_reference_sql, run_reference_sql
from tests.effort import effort
from tests.rows import to_multiset, records

CLUSTERING = ("domain", "user_id")


def _assert_file_ranges_ordered(files):
    def get_boundary_key(file, side):
        return (
            file[f"{side}_domain"] is not None,
            file[f"{side}_domain"],
            file[f"{side}_user_id"],
        )

    assert len(files) > 1
    for prev_file, next_file in pairwise(
        sorted(files, key=lambda file: file["file_no"])
    ):
        assert get_boundary_key(prev_file, "last") <= get_boundary_key(
            next_file, "first"
        )


def test_recluster_preserves_rows_and_splits_skewed_key_across_files(frame, namespace):
    table = namespace.table("fact")
    rows = [("law", 7)] * 700 + [
        (domain, user_id) for domain in (None, "law", "é") for user_id in range(100)
    ]
    for _ in range(3):
        table.append(frame("domain string, user_id bigint", *rows).repartition(2))
    original_df = table.read()

    report = maintenance.recluster(table, CLUSTERING, rows_per_file=600)
    assert report == maintenance.ReclusterReport(
        (), CLUSTERING, files_before=6, files_after=5
    )
    assert (
        to_multiset(table.read()) == to_multiset(original_df) == to_multiset(rows * 3)
    )
    files = records(maintenance.get_file_ranges(table, CLUSTERING))
    _assert_file_ranges_ordered(files)
    assert max(file["row_count"] for file in files) < 900


def test_keyed_table_supports_upsert_after_recluster(spark, namespace):
    table = namespace.table("keyed")
    for step in range(3):
        with table.commit() as commit:
            commit.upsert(
                spark.range(step, step + 2).withColumn("step", lit(step)),
                ["id"],
                col("id"),
            )
        if step == 1:
            maintenance.recluster(table, ["id"])
    assert to_multiset(table.read()) == to_multiset([(0, 0), (1, 1), (2, 2), (3, 2)])
    superseded = {
        folder.removeprefix(f"{table.path}/")
        for folder in maintenance.list_superseded_folders(table)
    }
    assert "v0000000001/rows/_partition=1" in superseded
    assert not [folder for folder in superseded if folder.startswith("v0000000004")]


def test_fact_files_cover_all_rows_in_ordered_ranges(spark, awkward_dir):
    files = records(fact_file_ranges(spark, awkward_dir))
    _assert_file_ranges_ordered(files)
    assert (
        sum(file["row_count"] for file in files)
        == run_reference_sql(FACT_ATTEMPT_SQL, awkward_dir).num_rows
    )


def test_inventory_describes_every_table(spark, namespace):
    assert maintenance.build_table_inventory(namespace).isEmpty()
    namespace.table("empty").create("id int")
    maintenance.replace_clustered(namespace.table("numbers"), spark.range(1), ["id"])
    tables = [
        tuple(table.values())
        for table in records(maintenance.build_table_inventory(namespace))
    ]
    assert tables == [("empty", 1, 0, [], 0), ("numbers", 1, 1, ["id"], 1)]


def test_only_earlier_rebuilds_are_superseded(spark, namespace):
    table = namespace.table("numbers")
    for write in (table.append, table.replace, table.replace, table.append):
        write(spark.range(1))
    assert maintenance.list_superseded_folders(table) == [
        f"{table.path}/v0000000002/rows"
    ]


def _make_compressible_rows(spark):
    """Return a DataFrame that takes a few megabytes as Parquet but over 600 MB of memory to sort."""
    return spark.range(1_600_000).select(
        "id", *[lit(0).alias(f"zero_{i}") for i in range(50)]
    )


def test_clustered_table_is_split_by_in_memory_size(spark, namespace):
    table = namespace.table("wide")
    maintenance.replace_clustered(table, _make_compressible_rows(spark), ["id"])
    row_counts = [
        file["row_count"]
        for file in records(maintenance.get_file_ranges(table, ["id"]))
    ]
    assert sum(row_counts) == 1_600_000
    assert max(row_counts) * 51 * 8 < layout.SORT_BYTES_PER_RANGE


def test_fact_with_app_answers_file_count_scales_with_data_size(
    spark, awkward_dir, monkeypatch
):
    row_count = run_reference_sql(FACT_WITH_APP_ANSWERS_SQL, awkward_dir).num_rows
    monkeypatch.setattr(layout, "SORT_BYTES_PER_RANGE", row_count * 20)
    fact_df = fact_with_app_answers(spark, awkward_dir)
    assert len(fact_df.inputFiles()) > 2 * maintenance.MIN_FILES
    assert_matches_reference_sql(fact_df, FACT_WITH_APP_ANSWERS_SQL, awkward_dir)


def test_recluster_sizes_partitions_to_fit_sort_memory(spark, namespace):
    table = namespace.table("wide")
    table.append(_make_compressible_rows(spark))
    assert maintenance.recluster(table, ["id"]).files_after == 6
    assert table.read().count() == 1_600_000


def test_range_partitioning_splits_large_input_file_across_tasks(
    spark, namespace, setting, tmp_path
):
    df = spark.range(0, 400_000, 1, 1).selectExpr("id", "sha2(string(id), 512) AS text")
    df.write.option("parquet.block.size", 2**20).parquet(
        path := str(tmp_path / "large"), compression="none"
    )
    # Simulate a large table, where Spark would not split the file just to use idle cores.
    setting("spark.sql.files.openCostInBytes", "128m")
    table = namespace.table("clustered")
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with effort(spark) as task_metrics:
        maintenance.replace_clustered(table, spark.read.parquet(path), ["id"])
    assert 0 < task_metrics.most_shuffled_rows < 150_000
    assert table.read().count() == 400_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
