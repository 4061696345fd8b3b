"""Build and parse WARC 1.1 records, compressed individually to allow byte-range reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from playmart.llm.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for a revisit whose payload matches that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4


class Record(NamedTuple):
    """A record's ``headers``, keyed by lowercase name, and its ``payload`` without HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in uppercase Base32, as used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_html_record(
    headers: Mapping[str, object], html: bytes, content_length: int
) -> bytes:
    """Build a gzip-compressed WARC record for an HTTP response.

    A revisit has a ``content_length`` but empty ``html``. Headers set to None are omitted.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (content_length, html)
    )
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    fields = {**headers, **content_headers}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        raw_header + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def parse_record(data: bytes) -> Record:
    """Parse a single WARC record from ``data``, which may be gzip-compressed."""
    try:
        data = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    except (OSError, EOFError, zlib.error) as error:
        raise ArchiveError(f"a WARC record cannot be decompressed: {error}") from error
    raw_header, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise ArchiveError("a WARC record is malformed or cut off")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_BLANK_LINE)[2] if is_http else block)
