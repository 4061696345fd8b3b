"""Session analytics: summaries, page transitions, track skips and track ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from playmart.events import (
    SESSION_KEY,
    TRACK_KEY,
    deduplicate_events,
    is_error,
    is_play,
    filter_plays,
    played_seconds,
)
from playmart.functions.nulls import all_not_null
from playmart.functions.times import SECOND_MS, utc_time
from playmart.operators.ranking import with_share
from playmart.operators.sequences import OrderedGroups

LIKE_PAGE = "Like"
DISLIKE_PAGE = "Dislike"
# A play counts as skipped if the next one starts before this fraction of its length has elapsed.
SKIP_FRACTION = 0.5


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range and counts of events, plays, errors and missing requests."""
    item_index = when(col("iteminsession") >= 0, col("iteminsession").cast("bigint"))
    return (
        deduplicate_events(
            events,
            *SESSION_KEY,
            "ts",
            also=["page", "status", "length", "iteminsession"],
        )
        .groupBy(col("userid").alias("user_id"), col("sessionid").alias("session_id"))
        .agg(
            utc_time(F.min("ts")).alias("started"),
            utc_time(F.max("ts")).alias("ended"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(is_error()).alias("errors"),
            F.sum(played_seconds()).alias("played_seconds"),
            coalesce(F.max(item_index) + 1 - count_distinct(item_index), lit(0)).alias(
                "missing_items"
            ),
        )
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page transitions within sessions. A null page marks a session's start or end."""
    visits = deduplicate_events(
        events, *SESSION_KEY, "ts", "page", also=["iteminsession"]
    )
    visit_pairs = OrderedGroups(
        visits, SESSION_KEY, ["ts", "iteminsession", "page"]
    ).with_next()
    outgoing = visit_pairs.groupBy(
        col("this.page").alias("from_page"), col("next.page").alias("to_page")
    ).count()
    # Each visit has one outgoing transition, so a page's session starts = outgoing - incoming.
    signed_counts = outgoing.selectExpr("""stack(3,
            from_page, to_page, count,
            NULL, from_page, count,
            NULL, to_page, -count
        ) AS (from_page, to_page, moves)""")
    transitions = signed_counts.groupBy("from_page", "to_page").agg(
        F.sum("moves").alias("moves")
    )
    return with_share(
        transitions.filter(col("moves") > 0), "from_page", "moves", "share"
    )


def track_skip_rates(events: DataFrame) -> DataFrame:
    """Compute each track's skip rate over plays followed by another play in the same session.

    Retries of a request are deduplicated to one play with the earliest timestamp.
    """
    valid_plays = filter_plays(events, *SESSION_KEY, "ts", "artist", "song").filter(
        col("length") > 0
    )
    plays = valid_plays.groupBy(*SESSION_KEY, "iteminsession", *TRACK_KEY).agg(
        F.min("ts").alias("ts")
    )
    play_pairs = (
        OrderedGroups(plays, SESSION_KEY, ["ts", *TRACK_KEY])
        .with_next()
        .filter("next IS NOT NULL")
    )
    elapsed_ms = col("next.ts") - col("this.ts")
    skips = count_if(elapsed_ms < col("this.length") * (SKIP_FRACTION * SECOND_MS))
    return play_pairs.groupBy("this.artist", "this.song").agg(
        count("*").alias("judged_plays"),
        skips.alias("skips"),
        (skips / count("*")).alias("skip_rate"),
    )


def track_feedback(events: DataFrame) -> DataFrame:
    """Count likes and dislikes per track. Ratings have no song, so the preceding play is used."""
    is_track_play = is_play() & all_not_null(["artist", "song"])
    plays_and_ratings = events.filter(
        is_track_play | col("page").isin(LIKE_PAGE, DISLIKE_PAGE)
    )
    play = when(is_play(), struct("ts", "artist", "song")).alias("play")
    session_events = deduplicate_events(
        plays_and_ratings, *SESSION_KEY, "ts", "page", also=["artist", "song"]
    ).select(*SESSION_KEY, "ts", "page", play, (~is_play()).alias("is_rating"))
    # Sort plays first on ties, so a rating can be attributed to a play with the same timestamp.
    return (
        OrderedGroups(session_events, SESSION_KEY, ["ts", "is_rating"])
        .with_earlier_max(col("play"), "playing")
        .select(coalesce("play", "playing").alias("track"), "page")
        .filter(col("track").isNotNull())
        .groupBy("track.artist", "track.song")
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(col("page") == LIKE_PAGE).alias("likes"),
            count_if(col("page") == DISLIKE_PAGE).alias("dislikes"),
        )
        .filter(col("likes") + col("dislikes") > 0)
    )
