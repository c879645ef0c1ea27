"""Locate ZIP members from the central directory using only range reads (APPNOTE 6.3, section 4.3)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from scoremill.llm.files import read_range

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 2**20
# Record signatures and struct layouts. Unused fields are skipped as padding.
_END = b"PK\x05\x06"
_END_LAYOUT = struct.Struct("<4sH4xHIIH")
_LOCATOR_64 = b"PK\x06\x07"
_LOCATOR_64_LAYOUT = struct.Struct("<4s4xQ4x")
_END_64 = b"PK\x06\x06"
_END_64_LAYOUT = struct.Struct("<4s12xI12xQQQ")
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL = b"PK\x03\x04"
_LOCAL_LAYOUT = struct.Struct("<4s22xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_IN_EXTRA_FIELD, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11


@dataclass(frozen=True)
class Member:
    """A central directory entry."""

    name: str
    method: int
    crc32: int
    size: int
    packed_size: int
    header_offset: int


def read_members(file: pa.NativeFile) -> dict[str, Member]:
    """Return the members keyed by name. Truncated, encrypted and multi-disk archives are rejected."""
    n_entries, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = {}
    for _ in range(n_entries):
        (
            flags,
            method,
            crc32,
            packed_size,
            file_size,
            name_bytes,
            extra_bytes,
            comment_bytes,
            header_offset,
        ) = _unpack_record(
            _ENTRY, _ENTRY_LAYOUT, directory[pos : pos + _ENTRY_LAYOUT.size]
        )
        extra_offset = pos + _ENTRY_LAYOUT.size + name_bytes
        name = directory[extra_offset - name_bytes : extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        zip64 = _zip64_values(directory[extra_offset : extra_offset + extra_bytes])
        sizes = [
            next(zip64, value) if value == _IN_EXTRA_FIELD else value
            for value in (file_size, packed_size, header_offset)
        ]
        members[name] = Member(name, method, crc32, *sizes)
        pos = extra_offset + extra_bytes + comment_bytes
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Reads the local header, whose extra field may differ from the central directory's."""
    header = read_range(file, member.header_offset, _LOCAL_LAYOUT.size)
    return (
        member.header_offset
        + _LOCAL_LAYOUT.size
        + sum(_unpack_record(_LOCAL, _LOCAL_LAYOUT, header))
    )


def read_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for offset in range(0, member.packed_size, CHUNK_BYTES):
        raw_chunk = read_range(
            file, start + offset, min(CHUNK_BYTES, member.packed_size - offset)
        )
        chunk = (
            decompressor.decompress(raw_chunk)
            if member.method == DEFLATED
            else raw_chunk
        )
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"wrong checksum of {member.name}")


def _unpack_record(
    signature: bytes, layout: struct.Struct, content: bytes
) -> tuple[int, ...]:
    if len(content) != layout.size or not content.startswith(signature):
        raise ValueError(f"damaged ZIP file: no record {signature!r} where one belongs")
    return layout.unpack(content)[1:]


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset, using the ZIP64 end record if present."""
    tail_bytes = min(
        file.size(), _LOCATOR_64_LAYOUT.size + _END_LAYOUT.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_bytes, tail_bytes)
    pos = _find_end_record(tail)
    disk, *directory, _ = _END_LAYOUT.unpack_from(tail, pos)[1:]
    locator = tail[:pos][-_LOCATOR_64_LAYOUT.size :]
    if locator.startswith(_LOCATOR_64):
        (offset,) = _unpack_record(_LOCATOR_64, _LOCATOR_64_LAYOUT, locator)
        disk, *directory = _unpack_record(
            _END_64, _END_64_LAYOUT, read_range(file, offset, _END_64_LAYOUT.size)
        )
    if disk:
        raise ValueError("ZIP files that span several disks are not supported")
    return directory


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory record in ``tail``.

    The signature can also occur in the archive comment, so accept only a record whose comment ends exactly at EOF.
    """
    pos = len(tail)
    while (pos := tail.rfind(_END, 0, pos)) >= 0:
        comment_bytes = len(tail) - pos - _END_LAYOUT.size
        if (
            comment_bytes >= 0
            and _END_LAYOUT.unpack_from(tail, pos)[-1] == comment_bytes
        ):
            return pos
    raise ValueError("not a complete ZIP file: it has no end record")


def _zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 values that replace an entry's overflowed 32-bit fields, in field order."""
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]
