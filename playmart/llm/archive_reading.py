"""Read ZIP-packaged web archives (WACZ) without extracting them.

One task per package reads its ZIP directory and CDXJ indexes, which give the byte range of every
record in the package. The ranges are ordinary DataFrame rows, so they can be filtered to fetch a
few URLs from a large collection. They are then repartitioned into splits of bounded size, so a
large package is read by many tasks. Executors access the files through Arrow filesystems.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm import warc_records, zip_directory
from playmart.llm.zip_directory import ArchiveError
from playmart.operators.joins import lookup_join
from playmart.runtime import folders
from playmart.runtime.scratch import materialize
from playmart.runtime.session import shuffle_partitions

MANIFEST_FILE = "manifest.parquet"
PACKAGE_SUFFIX = ".wacz"
# Split size: records that start in the same split of a package are read by the same task.
MAX_READ_BYTES = 8 << 20

_RANGE_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "revisited_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ROWS_PER_BATCH = 256


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` URIs from the manifest in ``folder``, falling back to a recursive scan."""
    folder = folders.qualify_path(spark, folder)
    if folders.list_child_names(spark, folder, MANIFEST_FILE):
        manifest = spark.read.schema("name string").parquet(f"{folder}/{MANIFEST_FILE}")
        return manifest.select(concat(lit(f"{folder}/"), "name").alias("package"))
    options = {"pathGlobFilter": f"*{PACKAGE_SUFFIX}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select(
        col("path").alias("package")
    )


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return the ``package``, ``offset``, ``length`` and ``url`` of every indexed record.

    The job fails if a package is corrupt, has no index or ZIP-compresses its WARC members.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["package"].to_pylist())
        return _to_record_batches(
            (entry for uri in uris for entry in _read_package_ranges(uri)),
            _RANGE_SCHEMA,
        )

    num_partitions = shuffle_partitions(packages.sparkSession)
    repartitioned = packages.select("package").repartition(num_partitions, "package")
    return repartitioned.mapInArrow(index_partition, from_arrow_schema(_RANGE_SCHEMA))


def read_records(ranges: DataFrame) -> DataFrame:
    """Read the record at each of the byte ``ranges`` returned by :func:`read_indexes`.

    Each row has ``page_id``, ``url``, ``record_type`` and ``record_id``, plus the ``payload`` and
    the ``payload_bytes`` and ``payload_digest`` computed from it. Revisit records have
    ``revisited_id`` instead of the three payload columns. A corrupt record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _fetch_records(row for batch in batches for row in batch.to_pylist()),
            _RECORD_SCHEMA,
        )

    split_id = floor(col("offset") / MAX_READ_BYTES)
    return (
        ranges.select("package", "offset", "length")
        .repartition(shuffle_partitions(ranges.sparkSession), "package", split_id)
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("page_id", col("page_id").try_cast("long"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response's payload columns and ``page_id`` (as ``refers_to``).

    These columns stay null if the response is not in ``records``. Drop ``payload`` first if only
    sizes and digests are needed.
    """
    records = materialize(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = col("record_type").eqNullSafe(warc_records.REVISIT)
    originals = records.where(~is_revisit)
    responses = originals.select(
        col("record_id").alias("revisited_id"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["revisited_id"])
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved = lookup_join(revisits, responses, ["revisited_id"], "left")
    return originals.unionByName(resolved, allowMissingColumns=True)


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark-style URI, which is not URL-encoded."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _read_package_ranges(package: str) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as file:
        members = list(zip_directory.iter_members(file))
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ArchiveError(f"{package} has no CDXJ index")
        archives = {
            member.name.removeprefix("archive/"): (
                zip_directory.data_offset(file, member),
                member,
            )
            for member in members
            if member.name.startswith("archive/")
            and member.method == zip_directory.STORED
        }
        for index in indexes:
            for entry in _parse_index_entries(file, index):
                if entry["filename"] not in archives:
                    raise ArchiveError(
                        f"{package} does not store {entry['filename']} uncompressed"
                    )
                start, member = archives[entry["filename"]]
                offset, length = int(entry["offset"]), int(entry["length"])
                if offset + length > member.stored_bytes:
                    raise ArchiveError(
                        f"the index of {package} points beyond {member.name}"
                    )
                yield entry | {
                    "package": package,
                    "offset": start + offset,
                    "length": length,
                }


def _parse_index_entries(
    file: pa.NativeFile, index: zip_directory.Member
) -> Iterator[dict]:
    """Yield the JSON object that ends each index line, skipping blank and ``!meta`` lines."""
    chunks = zip_directory.iter_chunks(file, index)
    for line in _iter_lines(
        _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
    ):
        if line.strip() and not line.startswith(b"!meta "):
            yield json.loads(line.split(b" ", 2)[2])


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _fetch_records(ranges: Iterable[dict]) -> Iterator[dict]:
    for package, entries in groupby(ranges, itemgetter("package")):
        filesystem, path = resolve_filesystem(package)
        with filesystem.open_input_file(path) as file:
            for group in _group_contiguous_ranges(entries):
                start = group[0]["offset"]
                data = file.read_at(sum(entry["length"] for entry in group), start)
                for entry in group:
                    pos = entry["offset"] - start
                    yield _record_to_row(
                        warc_records.parse_record(data[pos : pos + entry["length"]])
                    )


def _group_contiguous_ranges(ranges: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted, contiguous byte ranges so each group can be fetched in one request."""
    group: list[dict] = []
    for entry in ranges:
        if group:
            is_contiguous = entry["offset"] == group[-1]["offset"] + group[-1]["length"]
            if (
                not is_contiguous
                or entry["offset"] - group[0]["offset"] >= MAX_READ_BYTES
            ):
                yield group
                group = []
        group.append(entry)
    yield group


def _record_to_row(record: warc_records.Record) -> dict:
    headers, payload = record
    row = {
        "page_id": headers.get("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
    }
    if row["record_type"] == warc_records.REVISIT:
        return row | {"revisited_id": headers.get("warc-refers-to")}
    digest = warc_records.payload_digest(payload)
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
