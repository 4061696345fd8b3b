"""Playback concurrency metrics for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    sequence,
    stack,
    struct,
)

from playmart.events import deduplicate_plays
from playmart.functions.times import HOUR_MS, SECOND_MS, utc_time, integer_divide

# Longer durations are treated as logging errors.
MAX_PLAY_SECONDS = 86_400

_HOUR_SECONDS = HOUR_MS // SECOND_MS


def compute_peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return the peak per-second concurrency and when it occurs, for each hour with playback.

    Plays are split at hour boundaries and aggregated to a net change per second. Each hour is then
    independent, and its running total covers at most 3600 rows regardless of play volume.
    """
    valid_events = events.filter(
        (col("length") > 0) & (col("length") <= MAX_PLAY_SECONDS)
    )
    start = integer_divide("ts", SECOND_MS)
    intervals = deduplicate_plays(valid_events, "ts", "length").select(
        start.alias("start"), (start + ceil("length")).alias("end")
    )
    hours = sequence(
        integer_divide("start", _HOUR_SECONDS),
        integer_divide(col("end") - 1, _HOUR_SECONDS),
    )
    hour_start = col("hour") * _HOUR_SECONDS
    boundary_deltas = stack(
        lit(2), greatest("start", hour_start), lit(1), "end", lit(-1)
    )
    net_changes = (
        intervals.withColumn("hour", explode(hours))
        .select("hour", boundary_deltas.alias("second", "change"))
        .filter(col("second") < hour_start + _HOUR_SECONDS)
        .groupBy("hour", "second")
        .agg(F.sum("change").alias("change"))
    )
    running_total = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    peak = F.min(struct(-col("running"), "second", "running")).alias("peak")
    return (
        net_changes.withColumn("running", running_total)
        .groupBy("hour")
        .agg(peak)
        .select(
            utc_time(col("hour") * HOUR_MS).alias("hour_start"),
            col("peak.running").alias("peak_plays"),
            utc_time(col("peak.second") * SECOND_MS).alias("peak_at"),
        )
    )
