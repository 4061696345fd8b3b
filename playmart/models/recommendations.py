"""Item-to-item song recommendations based on the co-occurrence of first plays.

The model has two tables: weighted links between songs that users first played close together, and
a popularity ranking of all songs. A song's score for a user is the total weight of its links from
songs in their history, plus a small popularity term that ranks the unlinked songs.

A link's weight is based on the share of the source song's listeners for whom the pair co-occurs,
and no links are dropped. Popular songs link to almost everything, so following all links would
amount to a cross join of users and songs. Songs are therefore scored in rank bands, most popular
first. The lowest score in a user's current top k is a threshold that prunes most links into the
next band. The results are identical to exhaustive scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from playmart.operators.joins import enrich, lookup_join
from playmart.operators.link_scores import top_linked_items
from playmart.operators.numbering import with_sequential_ids
from playmart.operators.ranking import top_per_group
from playmart.operators.relational import count_by, union_by_name
from playmart.operators.sequences import OrderedGroups
from playmart.runtime.scratch import materialize
from playmart.storage.warehouse import Warehouse

RECOMMENDATIONS_PER_USER = 10
DISCOVERY_SPAN = 5
# Smoothing term added to each song's listener count, to down-weight songs with few listeners.
PRIOR_LISTENERS = 10
# Popular songs co-occur with everything, so divide by the target's listener count to this power.
POPULARITY_DISCOUNT = 0.2
POPULARITY_WEIGHT = 1e-4

_RANKS_PER_ROW = 1000
# Exclusive lower bounds of the rank bands. They affect performance only, never the result.
_BAND_EDGES = (0, 64, 2048)


@dataclass(frozen=True)
class SongModel:
    """The recommendation model returned by :func:`train`.

    Attributes:
        ranked_links: The :attr:`links`, with the ``rank`` and ``linked_rank`` of their songs.
        ranking: The popularity ranking, with ``rank``, ``song_id`` and ``listeners``.
    """

    ranked_links: DataFrame
    ranking: DataFrame

    @property
    def links(self) -> DataFrame:
        """The ``weight`` of the link from each ``song_id`` to each ``linked_song_id``."""
        return self.ranked_links.select("song_id", "linked_song_id", "weight")


def listening_history(facts: DataFrame) -> DataFrame:
    """Return the first play time for each user and song."""
    first_plays = facts.groupBy("user_id", "song_id").agg(
        F.min("start_time").alias("first_heard")
    )
    return materialize(first_plays)


def train(warehouse: Warehouse, history: DataFrame) -> SongModel:
    """Train the model on the output of :func:`listening_history` and publish it."""
    listener_counts = count_by(history, "song_id", name="listeners")
    ranking = with_sequential_ids(
        listener_counts.orderBy(desc("listeners"), "song_id"), "rank", first=1
    )
    ranking = warehouse.publish("song_model_ranking", ranking)

    # Pairs far outnumber songs, so key them by rank, which is much more compact than a song id.
    first_plays = OrderedGroups(
        _with_song_rank(history, ranking), ["user_id"], ["first_heard", "song_id"]
    )
    pairs = first_plays.context_counts("rank", DISCOVERY_SPAN)
    lookup_columns = (("item", "song_id", "own"), ("other", "linked_song_id", "theirs"))
    pairs = enrich(
        pairs, *((ranking.toDF(*columns), columns[:1]) for columns in lookup_columns)
    )
    listener_share = col("count") / (col("own") + PRIOR_LISTENERS)
    weight = listener_share / F.pow("theirs", POPULARITY_DISCOUNT)
    links = pairs.select(
        "song_id", "linked_song_id", weight.alias("weight"), "item", "other"
    )
    links = links.withColumnsRenamed({"item": "rank", "other": "linked_rank"})
    return SongModel(warehouse.publish("song_model_links", links), ranking)


def recommend(
    model: SongModel, history: DataFrame, k: int = RECOMMENDATIONS_PER_USER
) -> DataFrame:
    """Return each user's top ``k`` unplayed songs by score, out of all songs in the model."""
    played = materialize(
        _with_song_rank(history, model.ranking).select("user_id", "rank")
    )
    by_user = played.filter(col("rank").isNotNull()).groupBy("user_id")
    users = materialize(
        by_user.agg(collect_list(col("rank").cast("int")).alias("items"))
    )
    links = model.ranked_links.selectExpr(
        "rank AS source", "linked_rank AS target", "weight"
    )

    popular = _get_popular_candidates(model, played, k).join(
        played, ["user_id", "rank"], "left_anti"
    )
    baseline_scores = popular.select("user_id", "rank", POPULARITY_WEIGHT / col("rank"))
    top_k = _top_k_per_user(baseline_scores.toDF("user_id", "item", "score"), k)
    num_songs = model.ranking.count()
    for lower, upper in pairwise(
        [*(edge for edge in _BAND_EDGES if edge < num_songs), num_songs]
    ):
        thresholds = top_k.groupBy("user_id").agg(F.min("score").alias("floor"))
        band = links.filter(col("target").between(lower + 1, upper))
        linked = top_linked_items(
            users.join(thresholds, "user_id"), band, k, POPULARITY_WEIGHT
        )
        candidates = union_by_name([top_k, linked]).groupBy("user_id", "item")
        top_k = _top_k_per_user(candidates.agg(F.max("score").alias("score")), k)
    with_song_ids = lookup_join(
        top_k.withColumnRenamed("item", "rank"), model.ranking, ["rank"]
    )
    return with_song_ids.select("user_id", "place", "song_id", "score")


def _with_song_rank(history: DataFrame, ranking: DataFrame) -> DataFrame:
    return lookup_join(history, ranking.select("song_id", "rank"), ["song_id"], "left")


def _top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    return materialize(top_per_group(scores, ["user_id"], [desc("score"), "item"], k))


def _get_popular_candidates(model: SongModel, played: DataFrame, k: int) -> DataFrame:
    """Return the top n + k songs for a user with n played songs, covering their top k unplayed."""
    max_ranks = played.groupBy("user_id").agg((count("*") + k).alias("last"))
    starts = sequence(lit(1), col("last"), lit(_RANKS_PER_ROW))
    chunk = sequence("start", least(col("start") + _RANKS_PER_ROW - 1, "last"))
    ranks = max_ranks.withColumn("start", explode(starts)).withColumn(
        "rank", explode(chunk)
    )
    return enrich(ranks, (model.ranking, ["rank"])).select("user_id", "rank")
