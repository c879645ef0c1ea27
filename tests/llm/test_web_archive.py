"""Check ZIP packages of WARC records with round trips and against the standard library's ``zipfile``."""

from __future__ import annotations

import gzip
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from scoremill.llm import warc, web_archive, zip_directory
from tests.llm.corpus import PAGES_SCHEMA, random_text
from tests.rows import to_multiset

# A synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    (3, "https://a.example/3", WARC_LIKE_PAYLOAD),
    (1, "https://a.example/x y\r\nWARC-Type: é", WARC_LIKE_PAYLOAD),
    (1, "https://a.example/x y\r\nWARC-Type: é", WARC_LIKE_PAYLOAD),
    (None, "https://a.example/none", WARC_LIKE_PAYLOAD),
    (4, None, None),
    (5, "", ""),
    (6, "https://b.example/", random_text(6, 200_000)),
]


def read_archive_records(spark, folder):
    return web_archive.read_records(web_archive.read_index(spark, str(folder)))


def build_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_STORED if "archive" in name else zipfile.ZIP_DEFLATED,
            )
    return buffer.getvalue()


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trip_with_revisits(spark, table, tmp_path, min_revisit_bytes):
    folder = tmp_path / "with blank"
    web_archive.write_packages(
        table(ROWS, PAGES_SCHEMA), str(folder), min_revisit_bytes, member_bytes=500
    )
    refers_to = {3: 1, None: 1} | ({} if min_revisit_bytes else {5: 4})
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    resolved_df = web_archive.resolve_revisits(read_archive_records(spark, folder))
    assert to_multiset(
        resolved_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    ) == to_multiset(
        (
            page_id,
            len(payload),
            warc.payload_digest(payload),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, payload in payloads
    )
    responses_df = (
        read_archive_records(spark, folder)
        .filter("record_type = 'response'")
        .select("page_id", "payload")
    )
    assert to_multiset(responses_df) == to_multiset(
        row for row in payloads if row[0] not in refers_to
    )
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(
                package.read("archive/data-00000.warc.gz")
            ).startswith(b"WARC/1.1\r\n")


def test_reads_only_requested_byte_ranges_of_third_party_package(spark, tmp_path):
    # The bytes before the valid record are deliberately corrupt.
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:sound\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    line_template = '{0} 2025 {{"url": "{0}", "filename": "a.warc", "offset": "{1}", "length": "{2}"}}\n'
    index = [
        b"!meta 0\n",
        line_template.format("urn:bad", 0, 7).encode(),
        line_template.format("urn:sound", 7, len(valid_record)).encode(),
    ]
    members = {
        "indexes/a.cdx.gz": b"".join(map(gzip.compress, index)),
        "archive/a.warc": b"rubbish" + valid_record,
    }
    (tmp_path / "foreign.wacz").write_bytes(build_zip(members))
    filtered_index_df = web_archive.read_index(spark, str(tmp_path)).filter(
        "url = 'urn:sound'"
    )
    assert to_multiset(
        web_archive.read_records(filtered_index_df).select("url", "payload")
    ) == to_multiset([("urn:sound", b"hi")])
    with pytest.raises(PythonException, match="not a complete WARC record"):
        read_archive_records(spark, tmp_path).count()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    members = {
        "empty": b"",
        "archive/ü": b"stored" * 30,
        "deflated": random_text(1, 900).encode(),
        "archive/late": b"x",
    }
    content = build_zip(members, comment=b"PK\x05\x06 in the comment is no end record")
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    parsed_members = zip_directory.read_members(file)
    assert {
        name: b"".join(zip_directory.read_chunks(file, member))
        for name, member in parsed_members.items()
    } == members


def test_rejects_corrupt_packages():
    content = build_zip({"archive/a": b"original"})
    for truncated in (content[:-1], content[:3], b""):
        with pytest.raises(ValueError, match="no end record"):
            zip_directory.read_members(pa.BufferReader(truncated))
    file = pa.BufferReader(content.replace(b"original", b"tampered"))
    with pytest.raises(ValueError, match="wrong checksum"):
        list(
            zip_directory.read_chunks(
                file, zip_directory.read_members(file)["archive/a"]
            )
        )


def test_empty_table(spark, table, tmp_path):
    web_archive.write_packages(table([], PAGES_SCHEMA), str(tmp_path))
    assert not to_multiset(
        web_archive.resolve_revisits(read_archive_records(spark, tmp_path))
    )
