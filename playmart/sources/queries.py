"""Staging load jobs that run against a data directory.

Jobs write to ``location``, or to scratch space if it is omitted. Loads are idempotent per table
and ``load`` name: a rerun only reads the table back, so use a new name for new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import loading
from playmart.sources.dataset import Dataset
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse


def load_staging_events(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load the activity logs using their JSON path mapping and return the staged events."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    return loading.load_events(
        warehouse, dataset.log_lines(), dataset.json_paths(), load
    ).read()


def load_staging_songs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load the song files, mapping JSON keys to columns by name, and return the staged songs."""
    song_files = Dataset(spark, data_dir).song_files()
    return loading.load_songs(Warehouse(spark, location), song_files, load).read()


def load_log_files_strict(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load each log file atomically and report which files were loaded."""
    dataset = Dataset(spark, data_dir)
    return loading.load_whole_log_files(
        Warehouse(spark, location), dataset.log_lines(), dataset.json_paths(), load
    )


def load_error_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return all rejected log lines and song files with their rejection reasons."""
    errors = loading.load_errors(Dataset(spark, data_dir).feeds())
    return Warehouse(spark, location).publish("load_errors", errors.hint("rebalance"))
