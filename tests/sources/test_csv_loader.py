import os
from datetime import UTC, datetime
from itertools import count

import pytest

from scoremill.jobs.maintenance import recluster
from scoremill.sources.csv_folder import CsvFolder
from scoremill.sources.csv_inspection import SOURCE_FILE
from scoremill.sources.csv_loader import (
    CsvLoader,
    LoadReport,
    build_file_report,
    read_ledger,
)
from tests.awkward import write_files
from tests.effort import effort
from tests.rows import to_multiset, values


@pytest.fixture
def table(namespace):
    return namespace.table("bronze")


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes files to the landing folder and returns a fresh ``CsvFolder``."""
    return lambda files: CsvFolder(spark, write_files(tmp_path / "landing", files))


def test_loads_only_new_paths(table, land):
    loader = CsvLoader(table)
    assert loader.load(land({})) == LoadReport(0, 0, 0, 0)
    assert loader.load(land({"a.csv": "id\n1\n1\n", "empty.csv": ""})) == LoadReport(
        2, 0, 2, 2
    )
    assert loader.load(land({})) == LoadReport(0, 0, 0, 2)
    assert loader.load(land({"copy of a.csv": "id\n1\n1\n"})) == LoadReport(1, 0, 2, 4)


def test_compaction_preserves_file_ledger_and_inferred_types(table, land):
    loader = CsvLoader(table, infer_types=True, files_per_commit=1)
    loader.load(land({"a.csv": "id\n1\n", "b.csv": "id\n2\n"}))
    recluster(table, ["id"])
    assert len(read_ledger(table.snapshot()).inputFiles()) == 1
    assert loader.load(land({"c.csv": "id\n3\n"})) == LoadReport(1, 0, 1, 3)
    assert sorted(values(table.read().select("id"))) == [1, 2, 3]


def test_changed_file_is_reported_and_reloaded_only_when_forced(
    table, land, tmp_path, any_size
):
    loader = CsvLoader(table)
    loader.load(land({"changed.csv": "id\n1\n", "same.csv": "id\n2\n"}))
    land({"changed.csv": "id\n3\n", "same.csv": "id\n2\n"})
    for file in (tmp_path / "landing").iterdir():
        os.utime(file, (0, 0))
    folder = land({})
    assert loader.load(folder) == LoadReport(0, 1, 0, 2)
    assert loader.load(folder, force=True) == LoadReport(2, 0, 2, 4)
    assert sorted(values(table.read().select("id"))) == ["1", "2", "2", "3"]


def test_schema_evolution_adds_columns_and_widens_types(table, land):
    loader = CsvLoader(table, infer_types=True)
    loader.load(land({"a.csv": "id,code\n1,7\n"}))
    assert table.read().drop(SOURCE_FILE).dtypes == [("id", "int"), ("code", "int")]
    loader.load(land({"b.csv": "AT,Code,ID\n2025-03-01 12:00:00,007,5000000000\n"}))
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    assert to_multiset(table.read().drop(SOURCE_FILE)) == to_multiset(
        [(1, "7", None), (5_000_000_000, "007", noon)]
    )


@pytest.mark.parametrize("commits_before_the_stop", [0, 1, 2])
def test_interrupted_load_exposes_only_committed_rows_and_resumes(
    table, land, commits_before_the_stop
):
    commit_counter = count()

    class FailingLoader(CsvLoader):
        def record_files(self, commit, files):
            if next(commit_counter) == commits_before_the_stop:
                raise InterruptedError
            super().record_files(commit, files)

    with pytest.raises(InterruptedError):
        FailingLoader(table, files_per_commit=1).load(
            land({f"{name}.csv": "id\n1\n2\n" for name in "abc"})
        )
    assert table.read().count() == 2 * commits_before_the_stop

    assert CsvLoader(table).load(land({})).files_loaded == 3 - commits_before_the_stop
    assert to_multiset(
        build_file_report(table.snapshot()).select("row_count", "times_loaded")
    ) == to_multiset([(2, 1)] * 3)


def test_digest_detects_reordered_lines_and_ignores_block_boundaries(
    table, land, tmp_path, request
):
    lines = ["id", "a", "b", "b", "a", "", *map(str, range(9000))]
    variants = {
        "same": lines,
        "mirrored": ["id", *"baab", *lines[5:]],
        "gap": [*lines[:5], "0", "", *lines[7:]],
    }
    variants["swapped"] = ["id", lines[-1], *lines[2:-1], "a"]
    CsvLoader(table).load(land(dict.fromkeys(variants, "\n".join(lines))))
    request.getfixturevalue("as_if_huge")
    land({name: "\n".join(variant_lines) for name, variant_lines in variants.items()})
    for file in (tmp_path / "landing").iterdir():
        os.utime(file, (0, 0))
    assert CsvLoader(table).load(land({})).files_changed == 3


@pytest.mark.parametrize(
    "broken", ['id,size\r\n1,5"\n2,3\r\n3,6"\n', 'id\n"never closed\n2\n']
)
def test_malformed_file_is_skipped_until_fixed(table, land, any_size, broken):
    loader = CsvLoader(table)
    assert loader.load(
        land({"broken.csv": broken, "sound.csv": "id\n9\n"})
    ) == LoadReport(2, 0, 1, 1, 1)
    assert loader.load(land({})) == LoadReport(0, 0, 0, 1)
    assert loader.load(land({"broken.csv": "id\n1\n"})) == LoadReport(1, 0, 1, 2)


def test_table_has_inferred_schema_even_if_first_load_fails(table, land, monkeypatch):
    monkeypatch.setattr(CsvLoader, "record_files", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        CsvLoader(table, infer_types=True).load(land({"a.csv": "id,share\n1,0.5\n"}))
    assert table.read().drop(SOURCE_FILE).dtypes == [("id", "int"), ("share", "double")]
    assert table.read().isEmpty()


def test_type_inference_preserves_numeric_precision(table, land):
    rows = [
        (
            "9999999999999999991",
            "9007199254740993",
            "0.1234567890123456789",
            "9007199254740993",
            "0.30000000000000004",
        ),
        ("9999999999999999992", "1.5", "1.5", "1", "9007199254740992"),
    ]
    CsvLoader(table, infer_types=True).load(
        land({"a.csv": "\n".join(["a,b,c,d,e", *map(",".join, rows)])})
    )
    assert to_multiset(table.read().drop(SOURCE_FILE)) == to_multiset(
        (*row[:3], int(row[3]), float(row[4])) for row in rows
    )


def test_forced_load_collects_bounded_bytes_per_additional_file(
    spark, table, land, tmp_path
):
    def measure_collected_bytes(num_files):
        folder = land({f"{i}.csv": f"id\n{i}\n" for i in range(num_files)})
        with effort(spark) as metrics:
            assert CsvLoader(table).load(folder, force=True).rows_added == num_files
        return metrics.collected_bytes

    small_load_bytes = measure_collected_bytes(200)
    large_load_bytes = measure_collected_bytes(1200)
    assert (large_load_bytes - small_load_bytes) / 1000 < len(str(tmp_path)) + 150
