"""Impute release years, which are missing for many songs in the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, least, lit, nullif, when

from playmart.operators.joins import lookup_join
from playmart.operators.relational import drop_null_keys
from playmart.runtime.scratch import materialize

# Grouping keys for related songs, from least to most specific.
_PEER_GROUP_KEYS = ("artist_name", "artist_id")
_GLOBAL_GROUP_KEY = "catalogue"


def estimate_release_years(staged_songs: DataFrame) -> DataFrame:
    """Return each song's ``known_year``, if any, and a leave-one-out ``estimated_year``.

    The estimate starts at the catalogue's median year. It is refined to the median for the same
    artist name, then for the same artist id, where available, so it is robust to outliers. The song
    itself is excluded from every median, so songs with a known year can be used for evaluation
    without leakage.
    """
    known_year = F.min(when(col("year") > 0, col("year"))).alias("known_year")
    peer_keys = (F.min(nullif(key, lit(""))).alias(key) for key in _PEER_GROUP_KEYS)
    by_song = drop_null_keys(staged_songs, "song_id").groupBy("song_id")
    songs = materialize(
        by_song.agg(known_year, *peer_keys, lit(True).alias(_GLOBAL_GROUP_KEY))
    )

    enriched = songs
    estimate = lit(None).cast("double")
    for key in (_GLOBAL_GROUP_KEY, *_PEER_GROUP_KEYS):
        enriched = lookup_join(
            enriched, _get_median_candidates(songs, key), [key], "left"
        )
        low = _leave_one_out_median(0)
        high = _leave_one_out_median(1)
        # With an even count, any value between the two middle years is a valid median.
        clamped = least(greatest(estimate, low), high)
        enriched = materialize(enriched.withColumn("estimate", clamped).drop("middle"))
        estimate = col("estimate")
    return enriched.select("song_id", "known_year", estimate.alias("estimated_year"))


def _get_median_candidates(songs: DataFrame, group_key: str) -> DataFrame:
    """Return the years around each group's median as ``middle``, sorting only its histogram."""
    histogram = (
        drop_null_keys(songs, "known_year").groupBy(group_key, "known_year").count()
    )
    window = Window.partitionBy(group_key)
    cumulative = histogram.withColumns(
        {
            "songs": F.sum("count").over(window),
            "up_to": F.sum("count").over(window.orderBy("known_year")),
        }
    )

    def get_year(half_steps: int) -> Column:
        rank = floor((col("songs") + half_steps) / 2)
        return F.min(when((col("up_to") >= rank) & (rank > 0), col("known_year")))

    return materialize(
        cumulative.groupBy(group_key).agg(
            array(*map(get_year, range(4))).alias("middle")
        )
    )


def _leave_one_out_median(side: int) -> Column:
    """Return a group's lower (0) or upper (1) median without this song, or null if no years remain.

    ``middle[h]`` is the year at rank ``(n + h) // 2`` among the group's n known years. Removing a
    year shifts all later ones down by one rank.
    """
    known_year = col("known_year")
    middle = col("middle")
    peer_median = when(middle[side] < known_year, middle[side]).otherwise(
        middle[side + 2]
    )
    return when(known_year.isNull(), middle[side + 1]).when(
        middle[0].isNotNull(), peer_median
    )
