"""Standard star schema queries: row counts, users by level, top artists and top songs.

Dimension keys are not unique, so these joins can fan out: an id with two dimension rows has its
plays counted twice. :mod:`playmart.reports` provides rankings by id that avoid double counting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from playmart.operators.joins import enrich
from playmart.operators.ranking import CHART_SIZE, top_k
from playmart.operators.relational import count_by, union_by_name
from playmart.runtime.scratch import materialize

# Aliases for artist columns in joins with the fact table, which has its own location column.
ARTIST_COLUMN_ALIASES = {"name": "artist_name", "location": "artist_location"}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def users_by_level(users: DataFrame) -> DataFrame:
    """Count rows, not distinct users, per subscription level. A null level has a count of 0."""
    return count_by(users, "level", counted="level")


def top_artists(
    songplays: DataFrame, artists: DataFrame, k: int = CHART_SIZE
) -> DataFrame:
    """Return the ``k`` most played artist names, combining artists with the same name."""
    names = artists.select("artist_id", col("name").alias("artist_name"))
    return _most_played(songplays, names, "artist_id", "artist_name", k)


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Return the ``k`` most played song titles, combining songs with the same title."""
    titles = songs.select("song_id", col("title").alias("song_title"))
    return _most_played(songplays, titles, "song_id", "song_title", k)


def plays_with_artists(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Join each fact to all matching artist dimension rows."""
    return enrich(
        songplays, (artists.withColumnsRenamed(ARTIST_COLUMN_ALIASES), ["artist_id"])
    )


def plays_with_songs(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Join each fact to all matching song dimension rows, dropping unmatched facts."""
    return enrich(songplays, (songs.drop("artist_id"), ["song_id"]))


def with_dimension_row_counts(
    songplays: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Add a column per ``(dimension, key)`` counting the rows that match each fact, 0 if none.

    Most keys match exactly one row, so only the exceptions are joined, which rarely shuffles the
    facts. Their key columns are scanned first, so ``songplays`` should be cheap to read again.
    """
    lookups = []
    for name, (dimension_df, key) in dimensions.items():
        tagged_keys = [
            songplays.selectExpr(key, "true AS _used"),
            dimension_df.selectExpr(key, "true AS _row"),
        ]
        counts = (
            union_by_name(tagged_keys).groupBy(key).agg(F.count("_row"), F.max("_used"))
        )
        count_overrides = counts.toDF(key, name, "_used").filter(
            col("_used") & (col(name) != 1)
        )
        lookups.append((materialize(count_overrides.drop("_used")), [key]))
    default_counts = {
        name: col(key).isNotNull().cast("bigint")
        for name, (_, key) in dimensions.items()
    }
    joined_df = enrich(songplays, *lookups, how="left")
    return joined_df.withColumns(
        {name: coalesce(name, count) for name, count in default_counts.items()}
    )


def _most_played(
    songplays: DataFrame, labels: DataFrame, join_key: str, label_column: str, k: int
) -> DataFrame:
    # Pre-aggregate to one row per id so that popular ids do not skew the join.
    play_counts = count_by(songplays, join_key).join(labels, join_key)
    totals = play_counts.groupBy(label_column).agg(F.sum("count").alias("no_of_plays"))
    return top_k(totals, "no_of_plays", label_column, k)
