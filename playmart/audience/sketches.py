"""Approximate aggregations using bounded-size sketches, built per task and then merged.

Listeners are counted with theta sketches. These keep the smallest hashes of the user ids, so they
are exact for small audiences, and neither row order nor duplicates affect an estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    xxhash64,
)

from playmart.events import SESSION_KEY, filter_plays
from playmart.functions.nulls import all_not_null
from playmart.functions.times import explode_periods, utc_date
from playmart.runtime.scratch import materialize
from playmart.runtime.session import shuffle_partitions
from playmart.schemas import TableSpec
from playmart.storage.inserts import insert
from playmart.storage.warehouse import Warehouse

# 4096 hashes per sketch give a standard error of 1.6%.
SKETCH_LG_NOM_ENTRIES = 12
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
AUDIENCE_GRAINS = ("day", "week", "month", "all")
SESSION_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

DAILY_AUDIENCES = TableSpec(
    "daily_audiences",
    {"day": "date", "location": "string", "sketch": "binary"},
    dated_by="day",
)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who have played each artist."""
    plays_by_artist = filter_plays(events, "artist", "userid").groupBy("artist")
    return plays_by_artist.agg(
        theta_sketch_estimate(_listener_sketch()).alias("listeners")
    )


def store_daily_audiences(
    warehouse: Warehouse, events: DataFrame, load_id: str
) -> None:
    """Append one sketch per day and location. Loads may overlap, as unions ignore duplicates."""
    plays = filter_plays(events, "userid", "ts").groupBy(
        utc_date("ts").alias("day"), "location"
    )
    insert(
        warehouse.table(DAILY_AUDIENCES),
        plays.agg(_listener_sketch().alias("sketch")),
        load_id,
    )


def rollup_audience(warehouse: Warehouse) -> DataFrame:
    """Estimate listeners per location by day, week, month and all time from the stored sketches."""
    daily_sketches = warehouse.table(DAILY_AUDIENCES).read()
    merged_sketch = theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)
    return (
        daily_sketches.select(
            explode_periods(col("day"), AUDIENCE_GRAINS), "location", "sketch"
        )
        .groupBy("grain", "period_start", "location")
        .agg(theta_sketch_estimate(merged_sketch).alias("listeners"))
    )


def estimate_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Return the session count and approximate p50, p90 and p99 session length per start date."""
    sessions = (
        events.filter(all_not_null([*SESSION_KEY, "ts"]))
        .groupBy(*SESSION_KEY)
        .agg(
            utc_date(F.min("ts")).alias("start_date"),
            (F.max("ts") - F.min("ts")).alias("length"),
        )
    )
    quantiles = percentile_approx(
        "length", list(SESSION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sessions.groupBy("start_date").agg(
        count("*").alias("sessions"),
        *(quantiles[index].alias(name) for index, name in enumerate(SESSION_QUANTILES)),
    )


def find_heavy_hitter_tracks(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every track with at least ``share`` of logged plays, and none with under half that.

    Tracks are hash-partitioned into one frequent-items sketch per task, each filtered locally.
    With m counters, the error is below 3.5 / m of a sketch's rows, here below ``share`` / 4.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    num_shards = shuffle_partitions(events.sparkSession)
    track = to_json(struct("artist", "song"))
    top_tracks = call_function("approx_top_k", track, lit(top_k), lit(num_counters))
    summaries = materialize(
        filter_plays(events, "artist", "song")
        .groupBy(pmod(xxhash64("artist", "song"), lit(num_shards)))
        .agg(top_tracks.alias("top"), count("*").alias("rows"))
    )
    return (
        summaries.select(inline("top"))
        .filter(col("count") >= 0.75 * share * summaries.agg(F.sum("rows")).scalar())
        .select(from_json("item", "artist string, song string").alias("track"), "count")
        .select("track.*", col("count").alias("plays"))
    )


def _listener_sketch() -> Column:
    return theta_sketch_agg("userid", SKETCH_LG_NOM_ENTRIES)
