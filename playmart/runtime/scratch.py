"""Intermediate results, persisted to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.runtime import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return context.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up no later than application exit."""
    parent = shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _scratch_roots:
        _scratch_roots[key] = folders.create_temporary_folder(spark, parent)
    return _register_in_scope(f"{_scratch_roots[key]}/{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and checkpoints this thread created within the scope."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folders.delete_if_owned(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage and freezing partitions and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    checkpointed = df.checkpoint()
    _register_in_scope(
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This costs slightly more than :func:`checkpoint`, but enables column and partition pruning
    downstream and gives the join planner accurate size statistics.
    """
    spark = df.sparkSession
    location = scratch_location(spark, "rows")
    df.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def parquet_location(df: DataFrame) -> str:
    """Return a Parquet path containing exactly ``df``: its source, or else a new scratch copy."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        roots = plan.relation().location().rootPaths()
        if roots.size() == 1 and set(df.inputFiles()) == _list_data_files(
            df, str(roots.head())
        ):
            return str(roots.head())
    location = scratch_location(df.sparkSession, "rows")
    df.write.parquet(location)
    return location


def _register_in_scope(new_folder: str) -> str:
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folders.register_owned_folder(new_folder))
    return new_folder


def _list_data_files(df: DataFrame, root: str) -> set[str]:
    """Return the files a reader with default options finds at ``root``, excluding subfolders."""
    files = df.sparkSession.read.schema(df.schema).parquet(root).inputFiles()
    root_name = root.rpartition("/")[2]
    return {file for file in files if root_name in file.split("/")[-2:]}
