"""Artist communities based on shared listeners, as a proxy for the genres the catalogue lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from playmart.operators.communities import detect_item_communities
from playmart.operators.joins import lookup_join


def detect_artist_communities(facts: DataFrame) -> DataFrame:
    """Return one row per played artist, with its community.

    ``community_id`` is the id of the community's artist with the most listeners. ``inside_share``
    is the fraction of an artist's ``listeners`` in its community; it is low for mainstream artists.
    """
    artists = detect_item_communities(facts, "user_id", "artist_id")
    communities = artists.groupBy("community").agg(
        F.min(struct(-col("degree"), "item"))["item"].alias("community_id"),
        count("*").alias("community_size"),
    )
    return lookup_join(artists, communities, ["community"]).select(
        col("item").alias("artist_id"),
        "community_id",
        "community_size",
        col("degree").alias("listeners"),
        (col("inside") / col("degree")).alias("inside_share"),
    )
