"""Diagnostics for plays dropped or duplicated by the exact join to songs, and fuzzy matching.

Play counts exclude duplicate deliveries. Reports that cover few tracks filter to those tracks'
plays first, so that only those rows are shuffled for deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from playmart.events import TRACK_KEY, deduplicate_plays, filter_plays
from playmart.functions.nulls import all_not_null
from playmart.functions.text import normalize_text
from playmart.operators.joins import enrich, lookup_join
from playmart.operators.near_matches import join_nearest_value, join_within_two_edits
from playmart.operators.relational import (
    select_with_fingerprint,
    select_and_rename,
    union_by_name,
    drop_null_keys,
)
from playmart.star.rows import TRACK_COLUMNS, catalog_tracks

LENGTH_TOLERANCE_SECONDS = 2.0


def find_unmatched_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find played tracks that match no song record, with the reason and play and listener counts.

    The ``reason`` is the first of 'incomplete', 'unknown_artist', 'unknown_title' and
    'length_differs' that applies.
    """
    plays = select_with_fingerprint(filter_plays(events), [*TRACK_KEY, "userid"])
    unmatched_plays = lookup_join(
        plays, catalog_tracks(songs), TRACK_KEY, "left_anti"
    ).distinct()
    tracks = unmatched_plays.groupBy(*TRACK_KEY).agg(
        count("*").alias("plays"), count_distinct("userid").alias("listeners")
    )
    flag_lookups = (
        (
            _get_distinct_catalog_values(songs, join_keys).withColumn(flag, lit(True)),
            join_keys,
        )
        for join_keys, flag in (
            (["artist"], "artist_known"),
            (["artist", "song"], "title_known"),
        )
    )
    reason = (
        when(~all_not_null(TRACK_KEY), "incomplete")
        .when(col("artist_known").isNull(), "unknown_artist")
        .when(col("title_known").isNull(), "unknown_title")
        .otherwise("length_differs")
    )
    flagged = enrich(tracks, *flag_lookups, how="left")
    return flagged.select(*TRACK_KEY, reason.alias("reason"), "plays", "listeners")


def find_ambiguous_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find tracks with multiple song ids and count their plays, which fan out in the fact table."""
    track_song_ids = catalog_tracks(drop_null_keys(songs, "song_id"), "song_id")
    ambiguous = (
        track_song_ids.groupBy(*TRACK_KEY)
        .count()
        .filter(col("count") > 1)
        .select(*TRACK_KEY)
    )
    plays = select_with_fingerprint(filter_plays(events), [*TRACK_KEY, "page"])
    plays = lookup_join(plays, ambiguous, TRACK_KEY, "left_semi").distinct()
    return (
        union_by_name([track_song_ids, plays.select(*TRACK_KEY, "page")])
        .groupBy(*TRACK_KEY)
        .agg(sort_array(collect_list("song_id")).alias("song_ids"), count("page"))
        .filter(size("song_ids") > 1)
        .toDF(*TRACK_COLUMNS, "song_ids", "plays")
    )


def find_relaxed_matches(
    events: DataFrame, songs: DataFrame, tolerance: float = LENGTH_TOLERANCE_SECONDS
) -> DataFrame:
    """Match played tracks to songs after normalizing case, whitespace and Unicode form.

    The best match is the song with the closest duration, within ``tolerance`` seconds.
    """
    tracks = (
        deduplicate_plays(events, *TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("plays"))
    )
    candidates = select_and_rename(songs, TRACK_COLUMNS | {"song_id": "song_id"})
    candidates = candidates.filter(all_not_null(candidates.columns))
    join_keys = [normalize_text("artist"), normalize_text("song")]
    matches = join_nearest_value(
        tracks, candidates, join_keys, "length", "song_id", tolerance
    )
    return matches.select(
        *TRACK_KEY, "song_id", col("gap").alias("length_gap"), "plays"
    )


def suggest_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """For each unmatched played title, suggest the artist's closest title within edit distance 2."""
    key_cols = ["artist", "song"]
    valid_plays = filter_plays(events).filter(
        (col("artist") != "") & (col("song") != "")
    )
    unmatched_plays = lookup_join(
        select_with_fingerprint(valid_plays, key_cols),
        _get_distinct_catalog_values(songs, key_cols),
        key_cols,
        "left_anti",
    ).distinct()
    unmatched_titles = unmatched_plays.groupBy(*key_cols).agg(count("*").alias("plays"))
    catalog_titles = (
        songs.filter(all_not_null(["artist_name", "title", "song_id"]))
        .groupBy(col("artist_name").alias("artist"), "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    return (
        join_within_two_edits(
            unmatched_titles, catalog_titles, "artist", "song", "title"
        )
        .groupBy(*key_cols, "plays")
        .agg(F.min(struct("distance", "song_id", "title")).alias("best"))
        .select(*key_cols, "best.song_id", "best.title", "best.distance", "plays")
    )


def _get_distinct_catalog_values(songs: DataFrame, columns: list[str]) -> DataFrame:
    """Return distinct catalogue values of the given track columns, using event log column names."""
    return select_and_rename(songs, TRACK_COLUMNS).select(*columns).distinct()
