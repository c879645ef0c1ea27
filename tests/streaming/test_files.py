import os

import pytest

from scoremill.sources.csv_folder import CsvFolder
from scoremill.sources.csv_loader import CsvLoader, LoadReport
from scoremill.streaming.files import ingest_files
from scoremill.streaming.sinks import LAST_BATCH_PROPERTY
from tests.awkward import write_files
from tests.rows import to_multiset


def test_ingests_each_file_exactly_once_using_its_own_header(
    namespace, tmp_path, run_with_crashes
):
    table = namespace.table("bronze")
    landing_dir = tmp_path / "landing"
    ingest_files(
        table,
        write_files(landing_dir, {"first.csv": "id,mode\n1,drill\n", "empty.csv": ""}),
    )

    write_files(
        landing_dir,
        {"it's new.csv": 'NOTE,ID\r\n"a\nb",2\r\n', "old/copied.csv": "id\n3\n"},
    )
    os.utime(landing_dir / "old/copied.csv", (1, 1))
    run_with_crashes(lambda: ingest_files(table, str(landing_dir), files_per_batch=1))
    ingest_files(table, str(landing_dir))

    expected = [("1", "drill", None), ("2", None, "a\nb"), ("3", None, None)]
    assert to_multiset(table.read().select("id", "mode", "note")) == to_multiset(
        expected
    )


def test_streaming_and_batch_loads_share_file_ledger(spark, namespace, tmp_path):
    table = namespace.table("bronze")
    landing_dir = tmp_path / "landing"
    CsvLoader(table).load(
        CsvFolder(spark, write_files(landing_dir, {"a b.csv": "id\n1\n"}))
    )
    ingest_files(table, str(landing_dir))
    ingest_files(table, write_files(landing_dir, {"c d.csv": "id\n2\n"}))
    assert CsvLoader(table).load(CsvFolder(spark, str(landing_dir))) == LoadReport(
        0, 0, 0, rows_total=2
    )


def test_rejects_table_with_missing_checkpoint(frame, namespace, tmp_path):
    table = namespace.table("restored")
    table.replace(frame("id string", ("1",)), **{LAST_BATCH_PROPERTY: 3})
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        ingest_files(table, write_files(tmp_path / "landing", {"a.csv": "id\n2\n"}))
