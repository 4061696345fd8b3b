"""Streaming ranking of the most played artists over a 24-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, sequence

from playmart.events import filter_plays
from playmart.functions.times import DAY_MS, HOUR_MS, utc_time, integer_divide
from playmart.operators.ranking import top_per_group
from playmart.schemas import TableSpec
from playmart.storage.inserts import collect_distinct_dates
from playmart.storage.warehouse import Warehouse
from playmart.streaming.jobs import StreamJob
from playmart.streaming.novelty import record_new_events

WINDOW_MS = DAY_MS
SLIDE_MS = 6 * HOUR_MS

TRENDING_ARTISTS = TableSpec(
    "trending_artists",
    {
        "window_start": "timestamp_ntz",
        "place": "int",
        "artist": "string",
        "plays": "bigint",
    },
)
# Every artist is counted, since late plays can move one into the top eight. Each batch appends
# deltas, so an artist's play count in a window is the sum of its rows.
WINDOW_PLAYS = TableSpec(
    "artist_window_plays",
    {"window_start": "timestamp_ntz", "artist": "string", "plays": "bigint"},
    dated_by="window_start",
)


def trending_artists(events: DataFrame) -> StreamJob:
    """Build a job that counts distinct plays per sliding window and keeps the top eight artists."""
    plays = filter_plays(events, "ts", "artist")
    return StreamJob("trending_artists", plays, _update_rankings, TRENDING_ARTISTS)


def _update_rankings(warehouse: Warehouse, plays: DataFrame, load: str) -> None:
    counts = warehouse.table(WINDOW_PLAYS)
    rankings = warehouse.snapshot(TRENDING_ARTISTS)
    if not counts.has_load(load):
        new_plays = record_new_events(
            warehouse, "trending_artist_plays", plays, load, ["artist"]
        )
        counts.commit(load, _count_plays_per_window(new_plays))
    if not rankings.has_load(load):
        affected_dates = collect_distinct_dates(counts.read_load(load), "window_start")
        grouped = counts.read_days(affected_dates).groupBy("window_start", "artist")
        totals = grouped.agg(F.sum("plays").alias("plays"))
        recomputed = top_per_group(totals, ["window_start"], [desc("plays"), "artist"])
        unchanged = rankings.read().filter(
            ~col("window_start").cast("date").isin(affected_dates)
        )
        rankings.commit(load, unchanged.unionByName(recomputed))


def _count_plays_per_window(plays: DataFrame) -> DataFrame:
    last_window_no = integer_divide("ts", SLIDE_MS)
    windows = explode(
        sequence(last_window_no - WINDOW_MS // SLIDE_MS + 1, last_window_no)
    )
    counts = (
        plays.withColumn("window_no", windows).groupBy("window_no", "artist").count()
    )
    window_start = utc_time(col("window_no") * SLIDE_MS)
    return counts.select(window_start, "artist", "count").toDF(*WINDOW_PLAYS.columns)
