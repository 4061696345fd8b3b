"""Entry points for running the fact table reports on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import affinity, attributes, calendar, charts
from playmart.star.reading import StarReader
from playmart.storage.warehouse import Warehouse


def songplay_details(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return one denormalized row per play with song, artist, user and time attributes."""
    star = StarReader(spark, data_dir)
    facts = star.facts(without=())
    details = attributes.songplay_details(
        facts, star.users(), star.songs(), star.artists()
    )
    return Warehouse(spark, location).publish("songplay_details", details)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue songs, plays and listeners by release decade, including unplayed songs."""
    star = StarReader(spark, data_dir)
    return attributes.plays_by_release_decade(star.facts(), star.data.songs())


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist coordinates on a five-degree grid."""
    star = StarReader(spark, data_dir)
    return attributes.plays_by_artist_origin(star.facts(), star.artists())


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners for every hour of the week."""
    return calendar.plays_by_weekday_hour(StarReader(spark, data_dir).facts())


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs per day, week, month, year and in total, by level."""
    return calendar.calendar_rollup(StarReader(spark, data_dir).facts())


def monthly_artist_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artist ids by monthly plays, with listener counts and share of plays."""
    return charts.monthly_artist_share(StarReader(spark, data_dir).facts())


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's eight most played songs, with their rank in the previous week."""
    return charts.weekly_song_chart(StarReader(spark, data_dir).facts())


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location's eight most played artists, with the lift over their overall share."""
    return charts.top_artists_by_location(
        StarReader(spark, data_dir).facts(without=["user_agent"])
    )


def user_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's eight most played songs."""
    return charts.user_top_songs(StarReader(spark, data_dir).facts())


def artist_colistening(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, for each artist, the eight artists most often played in the same sessions."""
    return affinity.related_artists(StarReader(spark, data_dir).facts())


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song-to-song transitions within sessions, as a basis for autoplay."""
    return affinity.song_transitions(StarReader(spark, data_dir).facts())
