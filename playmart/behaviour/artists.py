"""Artist co-occurrence and PageRank, derived from listening sessions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.events import SESSION_KEY, filter_plays
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.pagerank import pagerank
from playmart.operators.sequences import OrderedGroups
from playmart.runtime.scratch import materialize


def frequent_artist_sets(
    events: DataFrame,
    max_size: int = 4,
    min_sessions: int = 10,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find frequent itemsets of two or more artists, treating each session as a basket."""
    plays = filter_plays(events, *SESSION_KEY, "artist")
    itemsets = find_frequent_itemsets(
        plays,
        SESSION_KEY,
        "artist",
        max_size=max_size,
        min_baskets=min_sessions,
        min_share=min_support,
    )
    return itemsets.toDF("artists", "sessions", "support")


def artist_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score artists by PageRank, where each change of artist within a session is an edge."""
    plays = filter_plays(events, *SESSION_KEY, "ts", "artist").select(
        *SESSION_KEY, "ts", "artist"
    )
    play_pairs = OrderedGroups(
        plays.distinct(), SESSION_KEY, ["ts", "artist"]
    ).with_next()
    transitions = (
        play_pairs.groupBy("this.artist", "next.artist")
        .count()
        .toDF("source", "target", "weight")
    )
    transitions = materialize(transitions)
    artists = transitions.select(col("source").alias("node")).distinct()
    edges = transitions.filter(col("source") != col("target"))
    return pagerank(artists, edges, iterations, damping).toDF("artist", "score")
