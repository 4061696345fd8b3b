"""Deduplication and entity resolution for artists, whose ids and names do not map one-to-one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from playmart.functions.nulls import all_not_null
from playmart.operators.components import find_connected_components
from playmart.operators.joins import enrich, lookup_join
from playmart.operators.relational import drop_null_keys


def build_canonical_artists(songs: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates.

    Each distinct song record counts once. The three modes are computed independently, nulls and
    empty strings are ignored, and ties resolve to the smallest value.
    """
    coordinate_cols = ["artist_latitude", "artist_longitude"]
    attributes = {
        "name": nullif("artist_name", lit("")),
        "location": nullif("artist_location", lit("")),
        "position": when(all_not_null(coordinate_cols), struct(*coordinate_cols)),
        "song_id": col("song_id"),
    }
    records = drop_null_keys(songs, "artist_id").distinct().withColumns(attributes)
    value_counts = records.groupingSets(
        [("artist_id", attribute) for attribute in attributes], "artist_id", *attributes
    ).count()

    def get_mode(attribute: str) -> Column:
        sort_key = when(col(attribute).isNotNull(), struct(-col("count"), attribute))
        return F.min(sort_key)[attribute]

    return value_counts.groupBy("artist_id").agg(
        get_mode("name").alias("name"),
        get_mode("location").alias("location"),
        get_mode("position")["artist_latitude"].alias("latitude"),
        get_mode("position")["artist_longitude"].alias("longitude"),
        count("name").alias("name_count"),
        count("song_id").alias("song_count"),
    )


def resolve_artist_identities(songs: DataFrame) -> DataFrame:
    """Group artist ids that are connected by shared names, directly or transitively.

    The group id is the smallest artist id in the group. An unconnected id forms a singleton group.
    """
    valid_songs = drop_null_keys(songs, "artist_id")
    artist_names = valid_songs.filter(col("artist_name") != "").select(
        "artist_name", "artist_id"
    )
    # Link each id to the smallest id with the same name to avoid generating all pairs.
    min_ids = artist_names.groupBy("artist_name").agg(
        F.min("artist_id").alias("first_id")
    )
    edges = lookup_join(artist_names, min_ids, ["artist_name"]).select(
        "artist_id", "first_id"
    )

    non_roots = find_connected_components(edges).toDF("artist_id", "group_id")
    group_sizes = non_roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    artist_ids = (
        valid_songs.select("artist_id").distinct().join(non_roots, "artist_id", "left")
    )
    members = artist_ids.withColumn("group_id", coalesce("group_id", "artist_id"))
    return enrich(members, (group_sizes, ["group_id"]), how="left").select(
        "artist_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
