"""Listening behaviour queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.behaviour import artists, capacity, funnel, listeners, sessions
from playmart.sources.dataset import Dataset


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged session: time range, plays, errors and missing events."""
    return sessions.summarize_sessions(Dataset(spark, data_dir).events())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the app's pages, including session entries and exits."""
    return sessions.page_transitions(Dataset(spark, data_dir).events())


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's skip rate from the time until the next play starts."""
    return sessions.track_skip_rates(Dataset(spark, data_dir).events())


def track_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute likes and dislikes to the track that was playing."""
    return sessions.track_feedback(Dataset(spark, data_dir).events())


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's listening: volume, variety, active days and top artist."""
    return listeners.summarize_listening(Dataset(spark, data_dir).events())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active listeners for each day."""
    return listeners.count_rolling_active_users(Dataset(spark, data_dir).events())


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many listeners are retained in each week after their first play."""
    return listeners.compute_weekly_cohort_retention(Dataset(spark, data_dir).events())


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest and current streak of consecutive listening days."""
    return listeners.compute_listening_streaks(Dataset(spark, data_dir).events())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-stage conversion funnel from free to paid listening."""
    return funnel.build_upgrade_funnel(Dataset(spark, data_dir).events())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent plays per hour, for capacity planning."""
    return capacity.compute_peak_concurrent_plays(Dataset(spark, data_dir).events())


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that frequently co-occur in a session, to seed playlists."""
    return artists.frequent_artist_sets(Dataset(spark, data_dir).events())


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions within sessions."""
    return artists.artist_pagerank(Dataset(spark, data_dir).events())
