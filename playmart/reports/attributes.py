"""Play reports by song, artist and user attributes.

Dimensions are deduplicated on the join key first, so joins never double-count a play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, hour, when

from playmart.functions.nulls import nulls_last_sort_key, sum_or_zero
from playmart.functions.times import weekday
from playmart.operators.joins import enrich
from playmart.operators.relational import union_by_name, drop_null_keys

GRID_DEGREES = 5


def songplay_details(
    facts: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize facts using the minimum row per dimension key, and add hour and weekday."""
    songs = songs.withColumnRenamed("year", "release_year")
    artists = artists.withColumnRenamed("name", "artist_name")
    denormalized = enrich(
        facts,
        (
            _min_row_per_key(songs, "song_id", ["title", "release_year", "duration"]),
            ["song_id"],
        ),
        (_min_row_per_key(artists, "artist_id", ["artist_name"]), ["artist_id"]),
        (
            _min_row_per_key(users, "user_id", ["first_name", "last_name", "gender"]),
            ["user_id"],
        ),
        how="left",
    )
    return denormalized.withColumns(
        {"hour": hour("start_time"), "weekday": weekday("start_time")}
    )


def plays_by_release_decade(facts: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Count songs, unplayed songs, plays and listeners by first release decade (null if unknown)."""
    release_year = F.min(when(col("year") > 0, col("year")))
    grouped_songs = drop_null_keys(staged_songs, "song_id").groupBy("song_id")
    song_decades = grouped_songs.agg(_floor_to(release_year, 10).alias("decade"))

    plays = enrich(facts.select("song_id", "user_id"), (song_decades, ["song_id"]))
    play_counts = _count_plays_and_listeners(
        plays, ["decade"], "song_id", "played_songs"
    )
    return (
        union_by_name([song_decades, play_counts])
        .groupBy("decade")
        .agg(
            count("song_id").alias("songs"),
            (count("song_id") - sum_or_zero("played_songs")).alias("unplayed_songs"),
            sum_or_zero("plays").alias("plays"),
            sum_or_zero("listeners").alias("listeners"),
        )
    )


def plays_by_artist_origin(
    facts: DataFrame, artists: DataFrame, degrees: int = GRID_DEGREES
) -> DataFrame:
    """Count plays, artists and listeners by the artist's lat/long grid cell (null if unknown)."""
    has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    coords = _min_row_per_key(
        artists.filter(has_valid_coords), "artist_id", ["latitude", "longitude"]
    )
    cell_cols = {
        f"cell_{axis}": _floor_to(col(axis), degrees)
        for axis in ("latitude", "longitude")
    }
    artist_cells = coords.withColumns(cell_cols).select("artist_id", *cell_cols)
    plays = enrich(
        facts.select("artist_id", "user_id"), (artist_cells, ["artist_id"]), how="left"
    )
    return _count_plays_and_listeners(plays, list(cell_cols), "artist_id", "artists")


def _count_plays_and_listeners(
    facts: DataFrame, keys: list[str], distinct_col: str, count_alias: str
) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count("*").alias("plays"),
        count_distinct(distinct_col).alias(count_alias),
        count_distinct("user_id").alias("listeners"),
    )


def _min_row_per_key(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    min_rows = dimension.groupBy(key).agg(
        F.min(nulls_last_sort_key(attributes)).alias("row")
    )
    return min_rows.select(key, *(f"row.{name}" for name in attributes))


def _floor_to(value: Column, step: int) -> Column:
    return (floor(value / step) * step).cast("int")
