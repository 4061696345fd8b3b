"""Write pages as ZIP-packaged web archives (WACZ): WARC records with a CDXJ index.

Each task attempt streams its pages into its own uniquely named packages. The manifest lists only
packages from successful attempts, so task retries do not duplicate records.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct

from playmart.llm import warc_records
from playmart.llm.archive_reading import (
    MANIFEST_FILE,
    PACKAGE_SUFFIX,
    resolve_filesystem,
)
from playmart.llm.columns import null_to_empty
from playmart.operators.joins import lookup_join
from playmart.runtime import folders
from playmart.runtime.scratch import materialize

# A package is closed when it reaches either limit. Its index is buffered in memory until then.
MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 200_000

_WARC_NAME = "data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7F]|\s")
_URL_PARTS_PATTERN = re.compile(r"[^:/]*://(?:www\.)?([^/?#]*)([^#]*)")
_PAGES_PER_BATCH = 256


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_records: int = MAX_PACKAGE_RECORDS,
) -> None:
    """Archive each row's ``html`` as UTF-8, with its ``page_id`` and ``url``, in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. Null ids sort lowest, and rows tied
    for the largest id are all stored as responses. Null HTML becomes an empty payload, and HTML is
    never truncated. Null URLs are omitted, and whitespace in URLs is percent-encoded. Extra columns
    are ignored. Empty input produces a folder with no packages.
    """
    spark = pages.sparkSession
    folder = folders.qualify_path(spark, folder)
    folders.make_folder(spark, folder)
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture
            for batch in batches
            for start in range(0, len(batch), _PAGES_PER_BATCH)
            for capture in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
        )
        for first in captures:
            name = f"{uuid.uuid4().hex}{PACKAGE_SUFFIX}"
            package_captures = chain([first], islice(captures, package_records - 1))
            _write_package(
                *resolve_filesystem(f"{folder}/{name}"), package_captures, capture_time
            )
            yield pa.record_batch({"name": [name]})

    manifest = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST_FILE}")


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for duplicates, the ``original`` it revisits."""
    payload = null_to_empty("html").cast("binary")
    # Deduplicate on SHA-256, because the SHA-1 used for WARC digests has known collisions.
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("content"),
    )
    originals = materialize(
        hashed_pages.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    joined = lookup_join(hashed_pages, originals, ["content"], "left")
    return joined.withColumn("original", F.when(is_revisit, col("original")))


def _write_package(
    system: FileSystem, path: str, captures: Iterator[dict], when: datetime
) -> None:
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with system.open_output_stream(path, buffer_size=1 << 20) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            # Store without ZIP compression so records can be read directly by byte range.
            with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
                for capture in captures:
                    headers = _build_warc_headers(capture, when)
                    html = b"" if capture["original"] else capture["payload"]
                    record = warc_records.build_html_record(
                        headers, html, capture["payload_bytes"]
                    )
                    index_lines.append(_format_index_line(headers, offset, len(record)))
                    checksum.update(record)
                    offset += warc.write(record)
                    if offset >= MAX_PACKAGE_BYTES:
                        break
            index = "".join(sorted(index_lines)).encode()
            package.writestr(_INDEX_PATH, index, zipfile.ZIP_DEFLATED)
            resources = [
                _build_resource_entry(
                    f"archive/{_WARC_NAME}", offset, checksum.hexdigest()
                ),
                _build_resource_entry(
                    _INDEX_PATH, len(index), hashlib.sha256(index).hexdigest()
                ),
            ]
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(metadata))


def _build_warc_headers(capture: dict, when: datetime) -> dict[str, object]:
    original = capture["original"]
    headers = {
        "WARC-Type": warc_records.REVISIT if original else warc_records.RESPONSE,
        "WARC-Record-ID": _build_record_id(capture, capture["content"]),
        "WARC-Date": f"{when:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_header_url(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(capture['payload'])}",
    }
    if original:
        headers["WARC-Profile"] = warc_records.IDENTICAL_PAYLOAD
        headers["WARC-Refers-To"] = _build_record_id(original, capture["content"])
        headers["WARC-Refers-To-Target-URI"] = _escape_header_url(original["url"])
        headers["WARC-Refers-To-Date"] = headers["WARC-Date"]
    return headers


def _build_record_id(page: dict, content: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response without reading it."""
    name = f"{page['page_id']} {content} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _format_index_line(headers: dict[str, object], offset: int, length: int) -> str:
    url = headers["WARC-Target-URI"]
    key = (url or "-").lower()
    if parts := _URL_PARTS_PATTERN.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if "WARC-Refers-To" in headers else "text/html",
        "status": 200,
        "digest": headers["WARC-Payload-Digest"],
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    return f"{key} {re.sub('[^0-9]', '', headers['WARC-Date'])} {json.dumps(entry)}\n"


def _build_resource_entry(path: str, size: int, sha256: str) -> dict[str, object]:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
