"""Read and write web archives as ZIP packages in the WACZ layout: ``archive/*.warc.gz`` and ``indexes/*.cdxj``.

Packages are read without extraction. The reader locates members in the central directory, loads the indexes into a
DataFrame of byte ranges, and fetches the records in parallel. Filter that DataFrame first to read only matching records.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import cache, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, sha1, struct, unhex

from scoremill.llm import files, warc, zip_directory
from scoremill.llm.columns import null_to_empty
from scoremill.llm.workers import map_records
from scoremill.operators.joins import join_lookup
from scoremill.scratch import materialize, temporary_steps

# A task rolls over to a new WARC member after this many bytes, which bounds the index it sorts in memory.
MEMBER_BYTES = 128 * 2**20
GZIP_LEVEL = 1
INDEX_NAME = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
INDEX_SCHEMA = (
    "path string, offset bigint, length bigint, url string, mime string, digest string"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string,"
    " payload_digest string, refers_to_record string, payload binary"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    member_bytes: int = MEMBER_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` to an empty folder, one package per task, and return one row per package.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` is written as a
    response and the rest as revisits. Null IDs sort last, and rows tied for the lowest ID are all responses. Null
    ``html`` becomes an empty payload, and payloads are never truncated. Pages without a ``url`` get a URN. Extra columns
    are ignored, and empty input writes no files.
    """
    spark = pages.sparkSession
    output_dir = files.create_output_folder(spark, folder)
    payload = col("payload")
    captures = pages.select(
        col("page_id").cast("bigint"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    captures = captures.withColumn("sha1", unhex(sha1(payload)))
    by_digest = captures.filter(F.length(payload) >= min_revisit_bytes).groupBy("sha1")
    first_page = F.min(struct(isnull("page_id"), "page_id", "url"))
    originals = by_digest.agg(first_page.alias("original"), count("*").alias("n"))
    with temporary_steps(spark) as steps:
        duplicate_digests = steps.store(originals.filter(col("n") > 1).drop("n"))
        # Join payloads by page rather than by digest alone, so a heavily duplicated payload does not skew one task.
        keyed = captures.withColumn("key", struct("page_id", "sha1"))
        duplicates = keyed.select("key", "sha1").join(duplicate_digests, "sha1")
        duplicates = duplicates.filter(
            ~col("key.page_id").eqNullSafe(col("original.page_id"))
        )
        revisits = steps.store(duplicates.select("key", "original").distinct())
        staged_packages = map_records(
            keyed.join(revisits, "key", "left").drop("key"),
            _write_package,
            "draft string, name string, n_members bigint, n_bytes bigint",
            folder=output_dir,
            date=(captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ"),
            member_bytes=member_bytes,
        )
        return files.publish(steps, staged_packages, output_dir)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``url``, ``mime``, ``digest``, package ``path`` and byte range of each record in a folder's packages."""
    return map_records(
        files.list_files(spark, folder, "*.wacz"), _read_index_rows, INDEX_SCHEMA
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for any subset of :func:`read_index` rows. A corrupt record fails the job.

    Revisits have an empty ``payload`` and the digest of the original payload; all other digests are recomputed.
    """
    return map_records(
        files.partition_read_ranges(index.select("path", "offset", "length")),
        _fetch_records,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace payloads with their full size in ``payload_bytes`` and add each revisit's original page as ``refers_to``.

    Both columns are null for a revisit whose response is missing from ``records``.
    """
    headers = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = headers.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits = join_lookup(
        headers.filter(is_revisit).drop("payload_bytes"),
        originals,
        ["refers_to_record"],
        "left",
    )
    return responses.unionByName(revisits)


def _record_id_and_uri(page: dict, digest: str, date: str) -> tuple[str, str]:
    """Return the record ID and target URI. Both are deterministic, so a revisit can derive those of its response."""
    uri = warc.target_uri(page["url"] or f"urn:sha1:{digest}")
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {uri} {digest} {date}"
    )
    return f"<{record_id.urn}>", uri


def _build_record(page: dict, date: str) -> warc.Record:
    digest = warc.base32(page["sha1"])
    original = page["original"]
    record_id, uri = _record_id_and_uri(page, digest, date)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Source-Page-ID"] = str(page["page_id"])
    if original:
        fields["WARC-Refers-To"], fields["WARC-Refers-To-Target-URI"] = (
            _record_id_and_uri(original, digest, date)
        )
        fields |= {"WARC-Refers-To-Date": date, "WARC-Profile": warc.REVISIT_PROFILE}
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    return warc.Record(fields, http_head.encode(), b"" if original else page["payload"])


def _write_package(
    pages: Iterable[dict], folder: str, date: str, member_bytes: int
) -> Iterator[dict]:
    records = (_build_record(page, date) for page in pages)
    if not (first_record := next(records, None)):
        return
    name = f"pages-{TaskContext.get().partitionId():06}.wacz"
    resources = []
    with files.drafted(folder) as (file, draft):
        with zipfile.ZipFile(file, "w") as package:
            for part, first_in_part in enumerate(chain([first_record], records)):
                filename, lines = f"data-{part:05}.warc.gz", []
                chunks = _serialize_and_index(
                    chain([first_in_part], records), filename, lines, member_bytes
                )
                resources.append(_add_member(package, f"archive/{filename}", chunks))
                resources.append(
                    _add_member(
                        package,
                        f"indexes/data-{part:05}.cdxj",
                        map(str.encode, sorted(lines)),
                    )
                )
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "created": date,
                "resources": resources,
            }
            _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
        n_bytes = file.tell()
    yield {
        "draft": draft,
        "name": name,
        "n_members": len(resources) + 1,
        "n_bytes": n_bytes,
    }


def _serialize_and_index(
    records: Iterable[warc.Record], filename: str, lines: list[str], limit: int
) -> Iterator[bytes]:
    """Yield serialized records until ``limit`` bytes are reached, appending their index lines to ``lines``."""
    offset = 0
    for record in records:
        content = record.to_bytes(GZIP_LEVEL)
        lines.append(warc.index_line(record, filename, offset, len(content)))
        yield content
        if (offset := offset + len(content)) >= limit:
            return


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member, uncompressed to allow range reads, and return its manifest entry."""
    entry = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": entry.file_size,
    }


def _read_index_rows(listed: Iterable[dict]) -> Iterator[dict]:
    for path in map(itemgetter("path"), listed):
        with files.open_input_file(path) as file:
            members, get_data_offset = zip_directory.read_members(file), cache(
                partial(zip_directory.data_offset, file)
            )
            for entry in _read_index_entries(file, members.values()):
                archive = members[f"archive/{entry['filename']}"]
                offset, length = int(entry["offset"]), int(entry["length"])
                if (
                    archive.method != zip_directory.STORED
                    or not 0 <= offset <= offset + length <= archive.size
                ):
                    raise ValueError(
                        f"{archive.name} of {path} has no stored bytes where its index points"
                    )
                byte_range = {
                    "path": path,
                    "offset": get_data_offset(archive) + offset,
                    "length": length,
                }
                yield byte_range | {
                    name: entry.get(name) for name in ("url", "mime", "digest")
                }


def _read_index_entries(
    file: pa.NativeFile, members: Iterable[zip_directory.Member]
) -> Iterator[dict]:
    indexes = [member for member in members if INDEX_NAME.fullmatch(member.name)]
    if not indexes:
        raise ValueError("a package has no index")
    for index in indexes:
        chunks = zip_directory.read_chunks(file, index)
        partial_line = b""
        for chunk in chain(
            _gunzip_chunks(chunks) if index.name.endswith(".gz") else chunks, [b"\n"]
        ):
            *lines, partial_line = (partial_line + chunk).split(b"\n")
            yield from filter(None, map(warc.index_entry, lines))


def _gunzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(warc.GZIP)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(warc.GZIP)


def _fetch_records(ranges: Iterable[dict]) -> Iterator[dict]:
    for path, file_ranges in groupby(ranges, key=itemgetter("path")):
        with files.open_input_file(path) as file:
            for row in file_ranges:
                yield _record_to_row(
                    warc.Record.from_bytes(
                        files.read_range(file, row["offset"], row["length"])
                    )
                )


def _record_to_row(record: warc.Record) -> dict:
    get_field = record.fields.get
    algorithm, _, expected = get_field("warc-payload-digest", "").rpartition(":")
    digest = (
        expected
        if get_field("warc-type") == "revisit"
        else warc.payload_digest(record.payload)
    )
    # Verify only base32 SHA-1 digests. Skip chunked bodies, whose digest may have been computed after dechunking.
    can_verify = (
        algorithm.lower() == "sha1"
        and len(expected) == len(digest)
        and b"chunked" not in record.http_head
    )
    if can_verify and expected.upper() != digest.upper():
        raise ValueError(f"wrong payload digest in {get_field('warc-record-id')}")
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": int(page_id) if (page_id := get_field("source-page-id")) else None,
        "url": get_field("warc-target-uri"),
        "captured_at": get_field("warc-date"),
        "payload_digest": digest,
        "refers_to_record": get_field("warc-refers-to"),
        "payload": record.payload,
    }
