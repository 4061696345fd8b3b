"""Session affinity reports: artist co-occurrence and song-to-song transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playmart.operators.cooccurrence import top_cooccurring_items
from playmart.operators.ranking import CHART_SIZE, with_share
from playmart.operators.sequences import OrderedGroups

SESSION_KEYS = ("user_id", "session_id")


def related_artists(facts: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Return each artist's top ``k`` co-occurring artists by shared sessions (minimum two).

    ``cosine`` is the cosine similarity of the two artists' session sets.
    """
    top_pairs = top_cooccurring_items(facts, SESSION_KEYS, "artist_id", k)
    return top_pairs.toDF(
        "artist_id", "place", "other_artist_id", "shared_sessions", "cosine"
    )


def song_transitions(facts: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between consecutive songs in a session.

    Songs starting in the same second, such as matches for an ambiguous track, form no transition.
    """
    plays = facts.select(*SESSION_KEYS, "start_time", "song_id").distinct()
    counts = (
        OrderedGroups(plays, SESSION_KEYS, ["start_time", "song_id"])
        .with_next()
        .filter(col("this.start_time") < col("next.start_time"))
        .groupBy("this.song_id", col("next.song_id").alias("next_song_id"))
        .agg(count("*").alias("transitions"))
    )
    return with_share(counts, "song_id", "transitions", "probability")
