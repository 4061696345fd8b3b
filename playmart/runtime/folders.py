"""Folder operations on Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Folders created by this process. No other folders are ever deleted.
_owned_folders: set[str] = set()
_DRAFT_PREFIX = "_draft-"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the names directly under ``folder`` matching a glob, or ``[]`` if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(
        path, _get_hadoop_fs_class(spark, "GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder in ``parent`` that is deleted when the Spark application exits."""
    folder = f"{parent}/playmart-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def hidden_draft(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique draft folder path and clean it up on exit.

    Its name starts with an underscore, so Spark's readers skip it.
    """
    draft = register_owned_folder(f"{parent}/{_DRAFT_PREFIX}{uuid.uuid4().hex}")
    try:
        yield draft
    finally:
        delete_if_owned(spark, draft)


def find_orphaned_drafts(spark: SparkSession, parent: str) -> list[str]:
    """List draft folders in ``parent`` not owned by this process, e.g. left by a killed job."""
    drafts = (
        f"{parent}/{name}"
        for name in list_child_names(spark, parent, f"{_DRAFT_PREFIX}*")
    )
    return [draft for draft in drafts if draft not in _owned_folders]


def publish(spark: SparkSession, draft: str, folder: str) -> None:
    """Rename a completed ``draft`` to ``folder``, so readers never see partial output."""
    file_system, draft_path = _get_filesystem_and_path(spark, draft)
    _, final_path = _get_filesystem_and_path(spark, folder)
    if file_system.exists(final_path) or not file_system.rename(draft_path, final_path):
        raise OSError(f"could not publish {folder}; is another job writing there?")
    register_owned_folder(folder)


def register_owned_folder(new_folder: str) -> str:
    """Register ``new_folder`` as owned by this process and return it."""
    _owned_folders.add(new_folder)
    return new_folder


def delete_if_owned(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder`` only if this process owns it."""
    if folder in _owned_folders:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)
        _owned_folders.remove(folder)


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_hadoop_fs_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
