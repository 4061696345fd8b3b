"""List the members of a ZIP or ZIP64 archive and read them in place with byte-range reads."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"the ZIP record {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.fields, data, offset)


# ZIP record signatures, with struct formats that unpack only the fields used here.
_END = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """An archive is corrupt, or uses a feature that prevents reading it in place."""


class Member(NamedTuple):
    """A ZIP member's name, compression method, compressed size and local header offset."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the entries of the central directory."""
    size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    while pos < size:
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.parse(directory, pos)
        )
        name_start = pos + _DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"the member {name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        yield Member(name, method, compressed_size, header_offset)
        pos = name_start + sum(lengths)


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    header = file.read_at(_LOCAL_HEADER.size, member.header_offset)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.parse(header))


def iter_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"the member {member.name} uses compression method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_bytes
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for offset in range(start, end, _CHUNK_BYTES):
        chunk = file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        yield decompressor.decompress(chunk) if member.method == DEFLATED else chunk


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    starts = [match.start() for match in re.finditer(_END.signature, tail)]
    # The signature can also appear in a comment. The real record's comment ends exactly at EOF.
    for pos in reversed([start for start in starts if start + _END.size <= len(tail)]):
        size, offset, comment_length = _END.parse(tail, pos)
        if pos + _END.size + comment_length == len(tail):
            break
    else:
        raise ArchiveError("there is no end of a ZIP directory")
    if pos < locator_size or not tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        return size, offset
    (record_offset,) = _ZIP64_LOCATOR.parse(tail, pos - locator_size)
    return _ZIP64_END.parse(file.read_at(_ZIP64_END.size, record_offset))


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace the ``values`` that overflowed 32 bits, in order, from the ZIP64 extra field."""
    num_overflows = values.count(_IN_ZIP64_EXTRA)
    pos = 0
    while num_overflows and pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflows}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        pos += 4 + length
    return values
