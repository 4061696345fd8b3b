"""Distributed listing and reading of many small files on a mounted file system.

Spark's file sources keep every file's status on the driver and assign each file an open cost of
megabytes. This module stores the paths in a DataFrame instead. Functions that run on executors
are nested, so they are pickled by value.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from playmart.operators.relational import literal_rows, union_by_name
from playmart.runtime import folders
from playmart.runtime.scratch import materialize

FILES_PER_TASK = 50_000

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


def mounted_folder(spark: SparkSession, location: str) -> str | None:
    """Return the local path of ``location``, or ``None`` for a glob, file or remote store."""
    scheme, _, path = folders.qualify_path(spark, location).partition(":")
    return path if scheme == "file" and os.path.isdir(path) else None


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``file_path`` of each file under ``root``, traversing breadth-first.

    Hidden and in-progress files are skipped, as they are by Spark's readers.
    """

    def is_hidden(name: bytes) -> bool:
        is_metadata = name.startswith(b"_") and b"=" not in name
        return is_metadata or name.startswith(b".") or name.endswith(b"._COPYING_")

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            with os.scandir(os.path.join(root.encode(), folder)) as entries:
                for entry in entries:
                    if not is_hidden(entry.name) and (
                        entry.is_dir() or entry.is_file()
                    ):
                        path = os.path.join(folder, entry.name)
                        buffer.append({"path": path, "is_folder": entry.is_dir()})
                    if len(buffer) == _NAMES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    levels = []
    parents = literal_rows(spark, [(b"",)], ["path"])
    while True:
        levels.append(
            materialize(
                parents.mapInArrow(list_children, "path binary, is_folder boolean")
            )
        )
        parents = levels[-1].filter("is_folder")
        if parents.isEmpty():
            return (
                union_by_name(levels)
                .filter("NOT is_folder")
                .selectExpr("string(path) AS file_path")
            )
        parents = parents.repartition(spark.sparkContext.defaultParallelism, "path")


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """Read ``size_bytes`` and ``body`` for each materialized ``file_path`` relative to ``root``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open(os.path.join(root.encode(), path), "rb") as file:
                buffer.append({"path": path, "content": file.read()})
                buffered_bytes += file.tell()
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    num_partitions = max(
        paths.sparkSession.sparkContext.defaultParallelism,
        paths.count() // FILES_PER_TASK,
    )
    repartitioned = paths.selectExpr("binary(file_path) AS path").repartition(
        num_partitions, "path"
    )
    return repartitioned.mapInArrow(
        read_partition, "path binary, content binary"
    ).select(
        col("path").cast("string").alias("file_path"),
        length("content").cast("bigint").alias("size_bytes"),
        col("content").cast("string").alias("body"),
    )
