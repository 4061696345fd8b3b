"""Entry points that run the streaming jobs over all available files in a data folder.

Each job writes to ``location``, or to scratch space by default. When rerun with the same location,
it resumes from its checkpoint and processes only the files that have arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.incremental.dimensions import CURRENT_USERS
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, TableSpec
from playmart.sources.dataset import LOG_LINES, Dataset
from playmart.storage.warehouse import Warehouse
from playmart.streaming import activity, faults, loads, trending, visits
from playmart.streaming.jobs import read_parquet_stream


def stream_load_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each incoming log line into staging exactly once, with its file and line number."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    loads.build_event_load_job(
        _read_stream(data, LOG_LINES), data.json_paths()
    ).catch_up(warehouse)
    return warehouse.table(loads.TRACED_STAGING_EVENTS).read()


def stream_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the fact table by matching incoming events against the song catalogue."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    loads.build_songplay_matching_job(_read_stream(data), data.songs()).catch_up(
        warehouse
    )
    return warehouse.table(SONGPLAYS).read()


def stream_upsert_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert one current row per user from incoming events."""
    warehouse = Warehouse(spark, location)
    loads.build_user_upsert_job(_read_stream(Dataset(spark, data_dir))).catch_up(
        warehouse
    )
    return warehouse.keyed(CURRENT_USERS).read()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain hourly counts of events, plays, errors and listeners."""
    warehouse = Warehouse(spark, location)
    activity.hourly_activity(_read_stream(Dataset(spark, data_dir))).catch_up(warehouse)
    return warehouse.snapshot(activity.HOURLY_ACTIVITY).read()


def stream_trending_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the eight most played artists per 24-hour window, sliding by six hours."""
    warehouse = Warehouse(spark, location)
    trending.trending_artists(_read_stream(Dataset(spark, data_dir))).catch_up(
        warehouse
    )
    return warehouse.snapshot(trending.TRENDING_ARTISTS).read()


def stream_listening_visits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each user's events into visits, splitting at gaps of more than 30 minutes."""
    warehouse = Warehouse(spark, location)
    visits.listening_visits(_read_stream(Dataset(spark, data_dir))).catch_up(warehouse)
    return visits.read_current_visits(warehouse)


def stream_errors_after_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join failed requests to the plays that started in the preceding minute."""
    warehouse = Warehouse(spark, location)
    faults.errors_after_plays(_read_stream(Dataset(spark, data_dir))).catch_up(
        warehouse
    )
    return warehouse.table(faults.ERRORS_AFTER_PLAYS).read()


def _read_stream(data: Dataset, spec: TableSpec = STAGING_EVENTS) -> DataFrame:
    return read_parquet_stream(data.spark, data.stream_source(spec), spec)
