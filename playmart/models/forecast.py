"""Week-ahead forecast of hourly plays per subscription level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    try_divide,
    when,
)

from playmart.events import FREE, PAID, deduplicate_plays
from playmart.functions.nulls import sum_or_zero
from playmart.functions.times import (
    HOUR_MS,
    WEEK_MS,
    start_of_day_ms,
    utc_time,
    integer_divide,
)
from playmart.operators.relational import union_by_name

# Exponential decay for the volume estimate: each week's weight relative to the following week.
WEEKLY_DECAY = 0.5

_WEEK_HOURS = WEEK_MS // HOUR_MS


def forecast_week(events: DataFrame, start_date: dt.date) -> DataFrame:
    """Return forecast and actual hourly plays per level for the 168 hours from ``start_date``.

    Weekly seasonality is stable, so it is averaged over all previous weeks. Volume drifts, so the
    seasonal baseline is scaled by how far recent weeks were above or below it.
    """
    start_ms = start_of_day_ms(start_date)
    filtered = events.filter(
        col("level").isin(FREE, PAID) & (col("ts") < start_ms + WEEK_MS)
    )
    plays = deduplicate_plays(filtered, "level", "ts")
    # Hours are relative to the start of the forecast week, so historical hours are negative.
    hour_offset = (integer_divide("ts", HOUR_MS) - start_ms // HOUR_MS).alias("hour")
    forecast_grid = events.sparkSession.range(_WEEK_HOURS, numPartitions=1).select(
        explode(lit([FREE, PAID])).alias("level"), col("id").alias("hour")
    )
    hourly_counts = union_by_name(
        [plays.groupBy("level", hour_offset).count(), forecast_grid]
    )

    past_plays = when(col("hour") < 0, col("count"))
    weeks_ago = ceil(-col("hour") / _WEEK_HOURS)
    slots = hourly_counts.groupBy(
        "level", pmod("hour", lit(_WEEK_HOURS)).alias("slot")
    ).agg(
        sum_or_zero(when(col("hour") >= 0, col("count"))).alias("actual_plays"),
        sum_or_zero(past_plays).alias("past_plays"),
        sum_or_zero(past_plays * F.pow(lit(WEEKLY_DECAY), weeks_ago - 1)).alias(
            "recent_plays"
        ),
        F.min("hour").alias("first_hour"),
    )

    # Each hour-of-week slot has occurred once per week since the level's first play.
    by_level = Window.partitionBy("level")
    num_weeks = floor((col("slot") - F.min("first_hour").over(by_level)) / _WEEK_HOURS)
    seasonal_baseline = slots.withColumns(
        {
            "mean": try_divide("past_plays", num_weeks),
            "recent_weeks": (1 - F.pow(lit(WEEKLY_DECAY), num_weeks))
            / (1 - WEEKLY_DECAY),
        }
    )
    volume_factor = try_divide(
        F.sum("recent_plays").over(by_level),
        F.sum(col("mean") * col("recent_weeks")).over(by_level),
    )
    return seasonal_baseline.select(
        "level",
        utc_time(start_ms + col("slot") * HOUR_MS).alias("hour_start"),
        "actual_plays",
        coalesce(col("mean") * volume_factor, lit(0.0)).alias("forecast_plays"),
    )
