"""Play aggregations by time of day and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, hour, lit, when

from playmart.functions.times import explode_periods, weekday
from playmart.operators.relational import union_by_name
from playmart.reports.measures import play_measures

ROLLUP_GRAINS = ("day", "week", "month", "year", "all")


def plays_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count plays, paid plays and listeners for all 168 hours of the week, zero-filling gaps."""
    hour_spine = facts.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS hour"
    )
    plays = facts.withColumns(
        {"weekday": weekday("start_time"), "hour": hour("start_time")}
    )
    return (
        union_by_name([plays, hour_spine])
        .groupBy("weekday", "hour")
        .agg(*play_measures())
    )


def calendar_rollup(facts: DataFrame) -> DataFrame:
    """Compute exact play, listener and song counts by grain, period and level (null for all levels).

    Each fact belongs to ten groups. Facts are pre-aggregated by day, level and listener, and by
    day, level and song. Repartitioning by listener and song lets partial aggregation collapse
    the tenfold fan-out before the next shuffle.
    """
    plays = facts.withColumn("day", col("start_time").cast("date"))
    daily_counts = plays.groupingSets(
        [("day", "level", "user_id"), ("day", "level", "song_id")],
        *("day", "level", "user_id", "song_id"),
    ).count()
    group_keys = ("grain", "period_start", "level")
    period_counts = (
        daily_counts.repartition("user_id", "song_id")
        .select("*", explode_periods(col("day"), ROLLUP_GRAINS))
        .withColumn("level", explode(array("level", lit(None))))
        .groupBy(*group_keys, "user_id", "song_id")
        .agg(F.sum("count").alias("count"))
    )
    return period_counts.groupBy(*group_keys).agg(
        F.sum(when(col("user_id").isNotNull(), col("count"))).alias("plays"),
        count("user_id").alias("listeners"),
        count("song_id").alias("songs"),
    )
