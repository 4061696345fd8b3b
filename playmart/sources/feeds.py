"""Readers for the raw feeds: JSON Lines logs, single-document song files and a JSONPaths file.

Feeds are read as text, one record per row, so bad records can be traced to their source.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, udf

from playmart.sources.file_trees import list_files, mounted_folder, read_files

_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)$"
_URI_ESCAPE_PATTERN = r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]'


@dataclass(frozen=True)
class Feeds:
    """The input of one warehouse load.

    Attributes:
        log_lines: ``file_path``, ``line_no`` and ``body``, or the output of :func:`read_lines`.
        json_paths: One JSON path per event column; ``None`` matches keys to column names.
        song_files: ``file_path`` and ``body``.
    """

    log_lines: DataFrame
    json_paths: Sequence[str] | None
    song_files: DataFrame


def read_feeds(
    spark: SparkSession, logs_path: str, json_paths_file: str | None, songs_path: str
) -> Feeds:
    """Read the feeds from the given locations."""
    json_paths = read_json_paths(spark, json_paths_file) if json_paths_file else None
    return Feeds(
        read_lines(spark, logs_path), json_paths, read_documents(spark, songs_path)
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of all files under ``location``. Large files are split across tasks."""
    return with_scan_position(
        to_line_records(spark.read.text(location, recursiveFileLookup=True))
    )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the files under ``location``, one row per file.

    A mounted folder is listed and read entirely on executors. Globs, remote stores and
    compressed files need Spark's built-in reader, which keeps the file listing on the driver.
    """
    if root := mounted_folder(spark, location):
        paths = list_files(spark, root)
        if paths.filter(col("file_path").rlike(_COMPRESSED_FILE_PATTERN)).isEmpty():

            @udf("string", useArrow=True)
            def to_uri(path: str) -> str:
                return re.sub(
                    _URI_ESCAPE_PATTERN,
                    lambda match: quote(match[0]),
                    f"file:{root}/{path}",
                )

            return read_files(paths, root).select(
                to_uri("file_path").alias("file_path"), "body"
            )
    files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", col("value").alias("body"))


def read_json_paths(spark: SparkSession, location: str) -> list[str]:
    """Read the paths from a document of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    document = spark.read.json(
        location, "jsonpaths array<string>", multiLine=True
    ).first()
    if document is None or document.jsonpaths is None:
        raise ValueError(f"{location} is not a JSON object with a 'jsonpaths' list")
    return document.jsonpaths


def to_line_records(lines: DataFrame) -> DataFrame:
    """Select ``file_path``, ``split_start`` and ``body`` from a batch or streaming text source."""
    return lines.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("body"),
    )


def with_scan_position(lines: DataFrame) -> DataFrame:
    """Add a ``scan_position`` column recording read order. Apply it directly after the scan.

    A task does not know how many lines precede its split. :func:`with_line_numbers` computes
    line numbers later, when they are needed.
    """
    return lines.withColumn("scan_position", monotonically_increasing_id())


def with_line_numbers(records: DataFrame) -> DataFrame:
    """Add ``line_no`` to a complete, materialized feed; it is 1 for whole-file records."""
    if "line_no" in records.columns:
        return records
    if "scan_position" not in records.columns:
        return records.withColumn("line_no", lit(1).cast("bigint"))
    split_keys = ["file_path", "split_start"]
    splits = records.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("scan_position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.select(
        *split_keys, (last_line_no - col("last_position")).alias("shift")
    )
    numbered = records.join(offsets, split_keys).withColumn(
        "line_no", col("scan_position") + col("shift")
    )
    return numbered.drop("split_start", "scan_position", "shift")
