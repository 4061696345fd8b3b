"""Audience estimation and sampling queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.audience import sketches, users
from playmart.sources.dataset import Dataset
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    return sketches.estimate_artist_listeners(Dataset(spark, data_dir).events())


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store daily audience sketches per location and roll them up into longer periods."""
    warehouse = Warehouse(spark, location)
    sketches.store_daily_audiences(
        warehouse, Dataset(spark, data_dir).events(), INITIAL_LOAD
    )
    return sketches.rollup_audience(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session length for each day."""
    return sketches.estimate_session_length_quantiles(Dataset(spark, data_dir).events())


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tracks in the raw log without counting every track."""
    return sketches.find_heavy_hitter_tracks(Dataset(spark, data_dir).events())


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose sets of played tracks have a Jaccard similarity of at least 0.5."""
    return users.find_similar_listeners(Dataset(spark, data_dir).events())


def sample_users_by_level(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store a deterministic 10% user sample, stratified by free/paid level, and all its events."""
    events = Dataset(spark, data_dir).events()
    warehouse = Warehouse(spark, location)
    sampled_users = warehouse.publish(
        "sampled_users", users.sample_users_stratified(events)
    )
    warehouse.publish(
        "sampled_events", users.filter_events_by_users(events, sampled_users)
    )
    return sampled_users
