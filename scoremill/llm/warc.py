"""Serialize and parse WARC 1.1 (ISO 28500) HTTP response records and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_URL = re.compile(r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)([^#]*)")


@dataclass(frozen=True)
class Record:
    """A WARC record: header ``fields`` and a content block split into ``http_head`` and ``payload``."""

    fields: Mapping[str, str]
    http_head: bytes
    payload: bytes

    def to_bytes(self, level: int) -> bytes:
        """Serialize the record as a standalone gzip member to allow random access."""
        block = self.http_head + _BLANK_LINE + self.payload
        lines = [
            "WARC/1.1",
            *map(": ".join, self.fields.items()),
            f"Content-Length: {len(block)}",
        ]
        return zlib.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, level, GZIP
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Record:
        """Parse a single, optionally gzipped record. Field names are lowercased."""
        if content.startswith(GZIP_MAGIC):
            content = zlib.decompress(content, GZIP)
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or not 0 <= length <= len(body):
            raise ValueError("not a complete WARC record")
        if not fields.get("content-type", "").startswith("application/http"):
            return cls(fields, b"", body[:length])
        http_head, _, payload = body[:length].partition(_BLANK_LINE)
        return cls(fields, http_head, payload)


def base32(digest: bytes) -> str:
    """Encode a SHA-1 digest as base32, the convention in web archives."""
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest, encoded with :func:`base32`."""
    return base32(hashlib.sha1(payload).digest())


def target_uri(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe in a header line."""
    return quote(url, safe=string.punctuation)


def index_line(record: Record, filename: str, offset: int, length: int) -> str:
    """Format a record's CDXJ line. The key starts with the reversed host, so sorting groups lines by site."""
    url = record.fields["WARC-Target-URI"]
    parts = _URL.match(url.lower())
    key = (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}" if parts else url
    )
    entry = {
        "url": url,
        "mime": (
            "warc/revisit" if record.fields["WARC-Type"] == "revisit" else "text/html"
        ),
        "status": 200,
        "digest": record.fields["WARC-Payload-Digest"],
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{key} {re.sub('[^0-9]', '', record.fields['WARC-Date'])} {json.dumps(entry)}\n"


def index_entry(line: bytes) -> dict | None:
    """Parse the JSON block of a CDXJ line. Return None for blank lines and index metadata lines."""
    return (
        json.loads(line.split(b" ", 2)[2])
        if line.strip() and not line.startswith(b"!")
        else None
    )
