"""Listener similarity and stratified user sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    lit,
    when,
    xxhash64,
)

from playmart.events import FREE, PAID, filter_plays
from playmart.operators.joins import lookup_join
from playmart.operators.relational import count_by, drop_null_keys
from playmart.operators.sequences import OrderedGroups
from playmart.operators.similar_sets import find_similar_sets
from playmart.runtime.scratch import materialize


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_tracks: int = 10
) -> DataFrame:
    """Find user pairs whose played tracks have a Jaccard similarity of at least ``threshold``."""
    track_cols = ["artist", "song"]
    plays = filter_plays(events, "userid", *track_cols)
    pairs = find_similar_sets(
        plays, "userid", track_cols, threshold=threshold, min_size=min_tracks
    )
    return pairs.toDF("user_id", "other_user_id", "shared_tracks", "jaccard")


def sample_users_stratified(
    events: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly 1 / ``one_in`` of each user stratum (ever paid, never paid), rounded up.

    Users are ranked by a hash of their id, so the sample is deterministic and unrelated to id order.
    """
    stratum = when(bool_or(col("level") == PAID), PAID).otherwise(FREE)
    users = materialize(
        drop_null_keys(events, "userid")
        .groupBy(col("userid").alias("user_id"))
        .agg(stratum.alias("stratum"), count("*").alias("events"))
    )
    hashed = users.withColumn("lot", xxhash64(lit(seed), "user_id"))
    ranked = OrderedGroups(hashed, ["stratum"], ["lot", "user_id"]).with_place("place")
    stratum_counts = broadcast(count_by(users, "stratum"))
    is_sampled = col("place") <= ceil(col("count") / one_in)
    return (
        ranked.join(stratum_counts, "stratum").filter(is_sampled).select(*users.columns)
    )


def filter_events_by_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return all event rows for the given users, unchanged."""
    user_ids = users.select(col("user_id").alias("userid"))
    return lookup_join(events, user_ids, ["userid"], "left_semi").select(
        *events.columns
    )
