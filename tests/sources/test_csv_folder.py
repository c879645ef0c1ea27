"""All CSV data in this module, valid or malformed, is synthetic."""

import csv
import io
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from scoremill.sources.csv_folder import CsvFolder, inspect_files, read_files
from scoremill.sources.csv_inspection import SOURCE_FILE
from scoremill.sources.csv_loader import read_all
from tests.awkward import EXPORT_CELLS, generate_export_csv, write_files
from tests.rows import to_multiset


def _parse_with_stdlib_csv(files, columns):
    for file_name, text in files.items():
        header, *data = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ] or [[]]
        for record in data:
            cells = dict(zip(map(str.lower, header), record, strict=False))
            yield file_name, *[cells.get(column) or None for column in columns]


def _read_cells(folder, columns):
    return read_all(folder).select(substring_index(SOURCE_FILE, "/", -1), *columns)


def test_detects_header_and_line_endings_per_file(spark, tmp_path, any_size):
    rng = random.Random(0)
    files = {f"{i}.csv": generate_export_csv(rng) for i in range(400)}
    folder = CsvFolder(spark, write_files(tmp_path, files))
    assert to_multiset(_read_cells(folder, EXPORT_CELLS)) == to_multiset(
        _parse_with_stdlib_csv(files, EXPORT_CELLS)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_files_round_trip(spark, tmp_path, line_end):
    rng, buffer = random.Random(0), io.StringIO()
    records = [rng.choices(EXPORT_CELLS["note"], k=2) for _ in range(100_000)] + [
        ["long\n" * 50_000, "end"]
    ]
    csv.writer(buffer, lineterminator=line_end).writerows([["a", "b"], *records])
    df = read_all(
        CsvFolder(spark, write_files(tmp_path, {"long.csv": buffer.getvalue()}))
    )
    assert to_multiset(df.select("a", "b")) == to_multiset(
        (a or None, b or None) for a, b in records
    )


def test_parsing_is_independent_of_file_size(spark, tmp_path, any_size):
    files = {
        "plain.csv": '\na,b\n1,"x, ""y"""\n\n2\n3,4,5',
        "crlf.csv": "B,A\r\n1,2\r\n\r\n3,\r\n",
        "mixed.csv": "a,b\r\n1,2\n3,4\r\n",
        "quoted_break.csv": 'a,b\n1,"x\r\ny"\n2,"\n"\n',
        "quoted_break_crlf.csv": 'a,b\r\n1,"x\ny"\r\n2,3\r\n',
        "quoted_break_mixed.csv": 'a,b\r\n1,"x\ny"\n2,3\r\n4,5\n',
        "only_lf.csv": 'a,b\n1,"x\ny"\n',
        "only_crlf.csv": 'a,b\r\n1,"x\r\ny"\r\n',
        "blank_cell.csv": "a,b\n \n1,2\n",
    }
    folder = CsvFolder(spark, write_files(tmp_path, files))
    assert to_multiset(_read_cells(folder, "ab")) == to_multiset(
        _parse_with_stdlib_csv(files, "ab")
    )


@pytest.mark.parametrize("note", ["a, b", 'many\n\n"lines"\r\n' * 5])
def test_large_file_is_split_across_partitions_even_with_multiline_records(
    spark, tmp_path, as_if_huge, note
):
    records = [(str(i), note) for i in range(2000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "note"), *records])
    df = read_all(
        CsvFolder(spark, write_files(tmp_path, {"huge.csv": buffer.getvalue()}))
    )
    rows = df.select("id", "note", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(records)
    assert len({partition_id for *_, partition_id in rows}) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_handles_long_headers_leading_blank_lines_and_extra_fields(
    spark, tmp_path, any_size
):
    long_name = "n" * 140_000
    files = {
        "wide.csv": f"{long_name},a\nx,1\n",
        "late.csv": "\n" * 140_000 + "a\n2\n",
        "surplus.csv": "a\n3" + ",x" * 21_000,
        "surplus_with_break.csv": 'a\n4,"x\ny"' + ",x" * 21_000,
        "header_with_break.csv": '"two\nlines",A\nx,5\n',
    }
    df = read_all(CsvFolder(spark, write_files(tmp_path, files)))
    assert set(df.columns) == {"a", long_name, "two\nlines", SOURCE_FILE}
    assert to_multiset(df.select("a")) == to_multiset(zip("12345"))


@pytest.mark.parametrize(
    "broken",
    ['a,b\n"never closed,1\n2,3\n', '"a,b\n1,2\n', "a,a, b,\n1,2,3,4\n", "\x00\x01"],
)
def test_malformed_file_does_not_affect_other_files(spark, tmp_path, broken):
    folder = CsvFolder(
        spark, write_files(tmp_path, {"broken.csv": broken, "sound.csv": "b,a\n1,2\n"})
    )
    assert [
        row
        for row in to_multiset(_read_cells(folder, "ab")).elements()
        if row[0] == "sound.csv"
    ] == [("sound.csv", "2", "1")]


def test_multiline_quote_validation_matches_whole_file_regex(spark, tmp_path, any_size):
    rng = random.Random(0)
    tokens = ['"', '""', ',"', '",', '"\n', '\n"', "x", ",", "\n", "\r\n"]
    files = {
        f"{i}.csv": 'a,b\n1,"x\ny"\n' + "".join(rng.choices(tokens, k=6))
        for i in range(150)
    }
    cell_regex = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    malformed = {
        name
        for name, text in files.items()
        if not re.fullmatch(rf"{cell_regex}(?:(?:,|\r?\n){cell_regex})*", text)
    }
    assert len(malformed) < len(files) and any(
        files[name].count('"') % 2 == 0 for name in malformed
    )
    folder = write_files(tmp_path, files)
    inspected = inspect_files(spark, [f"file:{folder}/{name}" for name in files])
    assert {
        file.path.rpartition("/")[2] for file in inspected if file.broken
    } == malformed


def test_handles_special_characters_in_file_and_column_names(spark, tmp_path):
    files = {
        "it's 50% [new]/é+.csv": "\ufeffid,a.b,`c`\n1,2,3\n",
        "_hidden.csv": "id\n9\n",
    }
    df = read_all(CsvFolder(spark, write_files(tmp_path, files)))
    assert df.columns == ["id", "a.b", "`c`", SOURCE_FILE]
    assert to_multiset(df.drop(SOURCE_FILE)) == to_multiset([("1", "2", "3")])


@pytest.mark.parametrize("cell", ["x", "x\ny"])
def test_files_outside_the_batch_are_excluded_from_the_scan(
    spark, tmp_path, any_size, cell
):
    folder = write_files(
        tmp_path,
        {"wanted.csv": f'a\n"{cell}"\n', "unreadable.csv.gz": "not compressed at all"},
    )
    df = read_files(spark, inspect_files(spark, [f"file:{folder}/wanted.csv"]))
    assert to_multiset(df.select("a")) == to_multiset([(cell,)])
    assert not [path for path in df.inputFiles() if "unreadable" in path]


def test_file_listing_is_fetched_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("scoremill.sources.csv_folder.MAX_FILES_PER_BATCH", 3)
    folder = CsvFolder(
        spark, write_files(tmp_path, {f"{i}.csv": "a" * (i % 2) for i in range(8)})
    )
    batches = [
        [file["path"][-5] for file in batch]
        for batch in folder.batches(folder.statuses, 3)
    ]
    assert batches == [list("012"), list("345"), list("67")]
