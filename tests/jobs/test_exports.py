"""Tests for the export jobs, using synthetic exports that include malformed values."""

import pytest

from scoremill.jobs import exports
from scoremill.jobs.bronze import load_bronze
from scoremill.jobs.silver import build_silver, read_bronze
from tests.awkward import write_files
from tests.rows import to_multiset

EXPORT = """ATTEMPT_ID,user_id,question_id,is_correct,answered_at
2,1,20,Y,2025-03-01T09:00:00Z
5000000000, 3 ,10,,
x,3,10,skipped,2025-03-01 10:00:00
"""


@pytest.fixture(autouse=True)
def loaded_exports(namespace, tmp_path):
    files = {
        "export.csv": EXPORT,
        "again.csv": EXPORT,
        "ids.csv": "attempt_id\n9\n",
        "header.csv": "note\n",
    }
    exports.load_exports(namespace, write_files(tmp_path / "landing", files))


def test_malformed_records_are_quarantined_with_raw_values(namespace):
    exports.build_typed_exports(namespace)
    typed_df = namespace.read(exports.TYPED_EXPORTS).select(
        "attempt_id", "user_id", "is_correct"
    )
    assert to_multiset(typed_df) == to_multiset(
        [(2, 1, True), (5_000_000_000, 3, None)] * 2 + [(9, None, None)]
    )
    quarantined_df = namespace.read(exports.QUARANTINED_EXPORTS).select(
        "original.is_correct", "bad_columns"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("skipped", "attempt_id,is_correct")] * 2
    )


def test_inferred_table_is_empty_with_schema_compatible_with_all_files(namespace):
    report_df = exports.infer_export_schema(namespace).filter(
        "column_name IN ('attempt_id', 'note')"
    )
    attempt_id_rows = [("attempt_id", 3, "string", "string")] * 2 + [
        ("attempt_id", 1, "int", "string")
    ]
    assert to_multiset(report_df.drop("_source_file")) == to_multiset(
        [*attempt_id_rows, ("note", 0, "string", "string")]
    )
    inferred_df = namespace.read(exports.INFERRED_EXPORTS)
    assert inferred_df.isEmpty()
    assert [name for name, dtype in inferred_df.dtypes if dtype != "string"] == [
        "question_id"
    ]


def test_exports_are_deduplicated_with_history_on_every_rebuild(namespace, csv_folder):
    load_bronze(namespace, csv_folder)
    exports.rebuild_with_exports(namespace)
    changed_df = namespace.read("agg_domain_accuracy").filter(
        "user_id = 3 OR (user_id = 1 AND domain = 'law')"
    )
    assert to_multiset(changed_df) == to_multiset(
        [(1, "law", 1, 1, 100.0), (3, "optics", 1, None, None)]
    )

    merged_rows = to_multiset(namespace.read("silver_attempts"))
    build_silver(namespace, read_bronze(namespace))
    assert to_multiset(namespace.read("silver_attempts")) == merged_rows
