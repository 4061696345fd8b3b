"""Tests for round-tripping pages through web archives and reading third-party packages."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from playmart.llm import archive_writing, warc_records, zip_directory
from playmart.llm.archive_reading import (
    list_packages,
    read_indexes,
    read_records,
    resolve_revisits,
)
from playmart.llm.archive_writing import write_packages
from playmart.llm.queries import archived_pages
from playmart.plain_sql import load_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql

# A synthetic payload that mimics the end of one record and the start of another.
FAKE_ARCHIVE_MARKERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
)


def read_archived_records(spark, folder):
    return resolve_revisits(
        read_records(read_indexes(list_packages(spark, str(folder))))
    )


def test_records_match_reference_sql(spark, data_dir, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        FAKE_ARCHIVE_MARKERS,
        generate_text(1, 300_000),
    ]
    pages = [(n, f"http://a.example/{n}", html) for n, html in enumerate(payloads)]
    for folder in (data_dir, write_corpus_folder(tmp_path, pages=pages)):
        assert_matches_sql(
            archived_pages(spark, folder), load_sql("archive_records"), folder
        )


def test_payloads_round_trip_across_packages(shuffling_spark, tmp_path):
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: revisit", FAKE_ARCHIVE_MARKERS),
        (None, "", FAKE_ARCHIVE_MARKERS),
    ]
    rows += [
        (5, None, FAKE_ARCHIVE_MARKERS),
        (5, None, FAKE_ARCHIVE_MARKERS),
        (6, "small", "é"),
        (7, "small", "é"),
    ]
    pages = with_clashing_columns(make_df(shuffling_spark, "pages", rows))
    folder = tmp_path / "50% of it"
    write_packages(pages, str(folder), min_revisit_bytes=3, package_records=2)
    records = read_archived_records(shuffling_spark, folder).collect()
    assert Counter(
        (r.page_id, r.url, r.refers_to, r.payload.decode()) for r in records
    ) == {
        (
            1,
            "http://a.example/x%20y%0D%0AWARC-Type:%20revisit",
            5,
            FAKE_ARCHIVE_MARKERS,
        ): 1,
        (None, "", 5, FAKE_ARCHIVE_MARKERS): 1,
        (5, None, None, FAKE_ARCHIVE_MARKERS): 2,
        (6, "small", None, "é"): 1,
        (7, "small", None, "é"): 1,
    }

    warc_bytes = b""
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert warc_bytes.count(FAKE_ARCHIVE_MARKERS.encode()) == 2


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    write_package = archive_writing._write_package

    def write_then_fail_once(*args):
        write_package(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    monkeypatch.setattr(archive_writing, "_write_package", write_then_fail_once)
    write_packages(make_df(spark, "pages", [(1, "a", "page")]), str(tmp_path))
    assert len(list(tmp_path.glob("*.wacz"))) == 2
    assert read_archived_records(spark, tmp_path).count() == 1


def write_third_party_package(path, warc_compression=zipfile.ZIP_STORED):
    """Write a package with two plain WARC files and a multi-member gzip index of quoted offsets."""
    index = [gzip.compress(b'!meta 0 {"format": "cdxj-gzip-1.0"}\n')]
    with zipfile.ZipFile(path, "w") as package:
        for name in ("a", "b"):
            header = "WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 1"
            record = f"{header}\r\n\r\n{name}\r\n\r\n"
            package.writestr(
                f"archive/{name}.warc", "skipped" + record, warc_compression
            )
            entry = {
                "url": name,
                "filename": f"{name}.warc",
                "offset": "7",
                "length": len(record),
            }
            index.append(gzip.compress(f"{name} 2025 {json.dumps(entry)}\n".encode()))
        package.writestr("indexes/index.cdx.gz", b"".join(index))


def test_reads_single_url_from_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "their crawl.wacz")
    index_entries = read_indexes(list_packages(spark, str(tmp_path)))
    (record,) = read_records(index_entries.filter(col("url") == "b")).collect()
    assert (record.record_type, record.payload, record.page_id) == (
        "resource",
        b"b",
        None,
    )


def test_rejects_deflated_warc_member(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="uncompressed"):
        read_indexes(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "empty": b"",
        "ä/b": generate_text(1, 500).encode(),
        "deflated": b"abc" * 999,
        "z": b"z",
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "deflated" else None
            )
        package.comment = (
            b"PK\x05\x06 stands in this comment too, and again here: PK\x05\x06"
        )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64

    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.iter_members(file)
    assert {
        m.name: b"".join(zip_directory.iter_chunks(file, m)) for m in members
    } == contents


def test_corrupt_input_raises_archive_error():
    record = warc_records.build_html_record({}, b"page", 4)
    # Each of these is corrupted on purpose.
    for corrupt_bytes in (record[:-5], gzip.decompress(record)[:-8], b"no record"):
        with pytest.raises(zip_directory.ArchiveError):
            warc_records.parse_record(corrupt_bytes)
    for corrupt_bytes in (b"", b"PK\x05\x06", b"x" * 100):
        with pytest.raises(zip_directory.ArchiveError):
            list(zip_directory.iter_members(pa.BufferReader(corrupt_bytes)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert archived_pages(spark, write_corpus_folder(tmp_path)).isEmpty()
