"""Listener metrics over time: profiles, active users, retention and streaks.

Windows run over a user's days or weeks rather than plays, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from playmart.events import deduplicate_plays, filter_plays, played_seconds
from playmart.functions.times import period_start, utc_date

ACTIVE_WINDOWS_DAYS = (1, 7, 28)


def summarize_listening(events: DataFrame) -> DataFrame:
    """Summarize each user's listening volume, variety and top artist."""
    plays = deduplicate_plays(
        events, "userid", "ts", also=["page", "sessionid", "artist", "length"]
    )
    plays = plays.withColumn("day", utc_date("ts"))
    dimensions = ("sessionid", "day", "artist")
    counts = plays.groupingSets(
        [("userid", dim) for dim in dimensions], "userid", *dimensions
    ).agg(count("*").alias("count"), F.sum(played_seconds()).alias("seconds"))
    # Every play has a non-null day, so the per-day rows sum to the user's totals.
    is_day_row = col("day").isNotNull()
    total_plays = F.sum(when(is_day_row, col("count")))
    sort_key = struct((-col("count")).alias("rank"), "artist", "count")
    top_artist = F.min(when(col("artist").isNotNull(), sort_key))
    return counts.groupBy(col("userid").alias("user_id")).agg(
        total_plays.alias("plays"),
        count("sessionid").alias("sessions"),
        count("day").alias("active_days"),
        count("artist").alias("artists"),
        F.sum(when(is_day_row, col("seconds"))).alias("played_seconds"),
        top_artist["artist"].alias("top_artist"),
        (top_artist["count"] / total_plays).alias("top_artist_share"),
    )


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact 1-, 7- and 28-day active user counts and new users for each day with a play.

    Each listening day starts an interval that ends at the user's next one or when the window
    expires. A user's intervals never overlap, so no distinct count is needed per window.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    max_days = max(ACTIVE_WINDOWS_DAYS)
    intervals = (
        _get_listening_days(events)
        .select(
            "day",
            least(datediff(lead("day").over(user_window), "day"), lit(max_days)).alias(
                "days"
            ),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days", "is_first")
        .count()
    )
    interval_days = intervals.withColumn(
        "age", explode(sequence(lit(0), col("days") - 1))
    )

    def count_users(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        interval_days.groupBy(date_add("day", "age").alias("play_date"))
        .agg(
            *(
                count_users(col("age") < days).alias(f"users_{days}d")
                for days in ACTIVE_WINDOWS_DAYS
            ),
            count_users(col("is_first") & (col("age") == 0)).alias("new_users"),
        )
        .filter(col("users_1d") > 0)
    )


def compute_weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first play."""
    week = period_start(utc_date("ts"), "week").alias("week")
    user_weeks = filter_plays(events, "userid", "ts").select("userid", week).distinct()
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userid"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    counts = cohorts.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_users")
    )
    # All users are active in their first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def compute_listening_streaks(events: DataFrame) -> DataFrame:
    """Return each user's number of daily listening streaks, longest streak and current streak."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        _get_listening_days(events)
        .withColumn("run", date_sub("day", row_number))
        .groupBy("user_id", "run")
        .agg(
            count("*").cast("int").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    latest_day = filter_plays(events, "userid").agg(utc_date(F.max("ts"))).scalar()
    current_streak_days = when(col("last_day") == latest_day, col("days")).otherwise(0)
    return (
        streaks.withColumn("open_days", current_streak_days)
        .groupBy("user_id")
        .agg(
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            F.min(struct(-col("days"), "first_day"))["first_day"].alias(
                "longest_start"
            ),
            F.max("open_days").alias("current_days"),
        )
    )


def _get_listening_days(events: DataFrame) -> DataFrame:
    plays = filter_plays(events, "userid", "ts")
    return plays.select(
        col("userid").alias("user_id"), utc_date("ts").alias("day")
    ).distinct()
