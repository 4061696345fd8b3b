"""Tests for reading nested directories of small files on executors. All contents are synthetic."""

from __future__ import annotations

import gzip

from playmart.sources.feeds import read_documents

VISIBLE_FILES = (
    "a.json",
    "A/B/100% [live] #1?.json",
    "A/Één+{x}.json",
    "_day=1/b.json",
)
HIDDEN_FILES = (
    "_SUCCESS",
    "A/.partial.json",
    "_temporary/c.json",
    "A/d.json._COPYING_",
)


def test_read_documents_matches_spark_reader_without_driver_side_listing(
    spark, tmp_path
):
    root = tmp_path / "song data"
    for name in (*VISIBLE_FILES, *HIDDEN_FILES):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(f'{{"title":\r\n"{name}"}}\n'.encode())

    documents_df = read_documents(spark, str(root))
    reference_df = spark.read.text(str(root), wholetext=True, recursiveFileLookup=True)
    expected = reference_df.select("_metadata.file_path", "value").collect()
    assert len(expected) == len(VISIBLE_FILES)
    assert sorted(documents_df.collect()) == sorted(expected)
    assert not [name for name in documents_df.inputFiles() if name.endswith(".json")]


def test_read_documents_supports_gzip_and_glob_patterns(spark, tmp_path):
    (tmp_path / "a.json").write_text("plain")
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b"packed"))
    documents_df = read_documents(spark, str(tmp_path))
    assert sorted(row.body for row in documents_df.collect()) == ["packed", "plain"]
    assert [
        row.body for row in read_documents(spark, f"{tmp_path}/*.json").collect()
    ] == ["plain"]
