"""Rankings of artist and song ids by period, location and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    desc,
    month,
    row_number,
    year,
)

from playmart.functions.times import period_start
from playmart.operators.joins import enrich
from playmart.operators.ranking import CHART_SIZE, rank_by_count, top_per_group
from playmart.reports.measures import play_measures
from playmart.runtime.scratch import materialize


def monthly_artist_share(facts: DataFrame) -> DataFrame:
    """Return each artist's monthly plays, listeners, share and rank; ties get the same rank."""
    month_cols = {"year": year("start_time"), "month": month("start_time")}
    totals = (
        facts.withColumns(month_cols)
        .groupBy(*month_cols, "artist_id")
        .agg(*play_measures())
    )
    return rank_by_count(totals, list(month_cols), "plays")


def weekly_song_chart(facts: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Return the top ``k`` songs per week, with the previous week's rank and weeks on the chart."""
    week_start = period_start(col("start_time"), "week").alias("week_start")
    counts = materialize(
        facts.groupBy(week_start, "song_id").agg(count("*").alias("plays"))
    )
    chart = top_per_group(counts, ["week_start"], [desc("plays"), "song_id"], k)
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    return chart.join(
        _get_previous_ranks(chart, counts), ["week_start", "song_id"], "left"
    ).select(
        "week_start",
        "place",
        "song_id",
        "plays",
        "previous_place",
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_artists_by_location(facts: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Return the top ``k`` artists per location, with ``lift`` (local share / overall share)."""
    plays = facts.filter(col("location") != "")
    counts = materialize(
        plays.groupBy("location", "artist_id").agg(count("*").alias("plays"))
    )
    by_location = counts.groupBy("location").agg(F.sum("plays").alias("location_plays"))
    by_artist = counts.groupBy("artist_id").agg(F.sum("plays").alias("artist_plays"))
    overall_share = col("artist_plays") / counts.agg(F.sum("plays")).scalar()
    lift = col("plays") / col("location_plays") / overall_share

    top_artists = top_per_group(counts, ["location"], [desc("plays"), "artist_id"], k)
    with_totals = enrich(
        top_artists.join(by_location, "location"), (by_artist, ["artist_id"])
    )
    return with_totals.select(
        "location", "place", "artist_id", "plays", lift.alias("lift")
    )


def user_top_songs(facts: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Return each user's ``k`` most played songs, breaking ties by most recent play."""
    counts = facts.groupBy("user_id", "song_id").agg(
        count("*").alias("plays"), F.max("start_time").alias("last_played")
    )
    order_by = [desc("plays"), desc("last_played"), "song_id"]
    return top_per_group(counts, ["user_id"], order_by, k).select(
        "user_id", "place", "song_id", "plays", "last_played"
    )


def _get_previous_ranks(chart: DataFrame, weekly_counts: DataFrame) -> DataFrame:
    """Return each charted song's rank in the previous week, even if outside the top ``k``.

    A ranking window would sort each week in a single task. Instead, the rank is the count of songs
    that sort at or above the song. Broadcasts are bounded by the chart size: ``k`` rows per week.
    """
    previous_week = weekly_counts.withColumn("week_start", date_add("week_start", 7))
    keys = ["week_start", "song_id"]
    charted_songs = previous_week.join(broadcast(chart.select(*keys)), keys)
    all_songs = previous_week.toDF("week_start", "rival_id", "rival_plays")
    ranks_at_or_above = (col("rival_plays") > col("plays")) | (
        (col("rival_plays") == col("plays")) & (col("rival_id") <= col("song_id"))
    )
    return (
        all_songs.join(broadcast(charted_songs), "week_start")
        .groupBy(*keys)
        .agg(count_if(ranks_at_or_above).cast("int").alias("previous_place"))
    )
