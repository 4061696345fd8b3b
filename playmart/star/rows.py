"""Transform staging data into rows for the fact table and its four dimensions.

Rows are deduplicated on all columns, never by key. A user who changed level, or an artist with two
names, therefore has several dimension rows; :mod:`playmart.quality` reports them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, unix_date

from playmart.events import TRACK_KEY, filter_plays
from playmart.functions.nulls import all_not_null
from playmart.functions.times import SECOND_MS, calendar_parts, utc_time
from playmart.operators.joins import lookup_join
from playmart.operators.relational import (
    select_with_fingerprint,
    select_and_rename,
    drop_null_keys,
)
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

# Mappings from staging column names to star schema or event log column names.
USER_COLUMNS = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "gender": "gender",
    "level": "level",
}
ARTIST_COLUMNS = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}
TRACK_COLUMNS = {"artist_name": "artist", "title": "song", "duration": "length"}

# The two widest fact columns. They affect deduplication, but few reports read them.
CLIENT_COLUMNS = ("location", "user_agent")


def extract_plays(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the track key, fact attributes and ``extra_columns`` from play events."""
    return filter_plays(events).select(
        *TRACK_KEY,
        utc_time("ts", SECOND_MS).alias("start_time"),
        col("userid").alias("user_id"),
        "level",
        col("sessionid").alias("session_id"),
        "location",
        col("useragent").alias("user_agent"),
        *extra_columns,
    )


def track_versions(songs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each song record's track key, using event log column names, and ``extra_columns``.

    Records with a null in the track key are dropped.
    """
    tracks = select_and_rename(
        songs, TRACK_COLUMNS | {name: name for name in extra_columns}
    )
    return tracks.filter(all_not_null(TRACK_KEY))


def catalog_tracks(songs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct catalog tracks, using event log column names, with ``extra_columns``."""
    return track_versions(songs, *extra_columns).distinct()


def track_ids(songs: DataFrame) -> DataFrame:
    """Build a lookup from each catalog track to its song and artist ids."""
    return catalog_tracks(songs, "song_id", "artist_id")


def match_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join plays to tracks on an exact match of artist, title and length.

    Unmatched plays are dropped. Popular songs are hot keys; the lookup join handles the skew.
    """
    return lookup_join(plays.filter(all_not_null(TRACK_KEY)), tracks, TRACK_KEY)


def offered_songplays(
    events: DataFrame, tracks: DataFrame, without: Sequence[str] = ()
) -> DataFrame:
    """Return distinct plays matched to :func:`track_ids`, before required columns are validated.

    Excluding :data:`CLIENT_COLUMNS` via ``without`` yields the same rows, but avoids carrying
    those columns through the join and deduplication.
    """
    plays = extract_plays(events)
    matches = match_plays(
        select_with_fingerprint(plays, plays.drop(*without).columns), tracks
    )
    output_columns = [
        name for name in SONGPLAYS.supplied_columns if name not in without
    ]
    matches = matches.drop(*TRACK_KEY)
    return (matches.distinct() if without else _deduplicate_by_session(matches)).select(
        *output_columns
    )


def songplay_facts(
    events: DataFrame, songs: DataFrame, without: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`offered_songplays` rows that pass null checks, without surrogate keys."""
    candidates = offered_songplays(events, track_ids(songs), without)
    return candidates.filter(all_not_null(SONGPLAYS.checked_columns))


def user_rows(events: DataFrame) -> DataFrame:
    """Return distinct user records from plays with a user id, including unmatched plays."""
    return select_and_rename(filter_plays(events, "userid"), USER_COLUMNS).distinct()


def build_song_candidates(songs: DataFrame) -> DataFrame:
    """Return distinct song records with a non-null id, before required columns are validated."""
    return drop_null_keys(songs, "song_id").select(*SONGS.columns).distinct()


def song_rows(songs: DataFrame) -> DataFrame:
    """Return the song dimension rows that have all required values."""
    return build_song_candidates(songs).filter(all_not_null(SONGS.required))


def artist_rows(songs: DataFrame) -> DataFrame:
    """Return distinct artist records with a non-null id."""
    return select_and_rename(
        drop_null_keys(songs, "artist_id"), ARTIST_COLUMNS
    ).distinct()


def time_rows(songplays: DataFrame) -> DataFrame:
    """Return the facts' distinct start times with their calendar parts."""
    return (
        songplays.select("start_time")
        .distinct()
        .withColumns(calendar_parts("start_time"))
    )


def build_star_candidates(
    events: DataFrame, songs: DataFrame, without: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build candidate rows for all five tables, before required columns are validated."""
    songplays = offered_songplays(events, track_ids(songs), without)
    return build_star_from_facts(songplays, events, songs) | {
        SONGS.name: build_song_candidates(songs)
    }


def build_star_from_facts(
    songplays: DataFrame, events: DataFrame, songs: DataFrame
) -> dict[str, DataFrame]:
    """Return the given facts and their four dimensions, keyed by table name."""
    return {
        SONGPLAYS.name: songplays,
        USERS.name: user_rows(events),
        SONGS.name: song_rows(songs),
        ARTISTS.name: artist_rows(songs),
        TIME.name: time_rows(songplays),
    }


def _deduplicate_by_session(facts: DataFrame) -> DataFrame:
    """Drop exact duplicates from ``facts`` and cluster the rows by user, session and hour.

    Clustered rows share their widest values, so downstream shuffles and files compress far better.
    """
    epoch_hour = unix_date(col("start_time").cast("date")).cast("bigint") * 24 + hour(
        "start_time"
    )
    partitioned_df = facts.withColumn("_hour", epoch_hour).repartition(
        "user_id", "session_id", "_hour"
    )
    deduplicated_df = partitioned_df.distinct().drop("_hour")
    return deduplicated_df.sortWithinPartitions("user_id", "session_id", "start_time")
