"""Row count reconciliation between the event log, incoming batches and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    row_number,
    when,
)

from playmart.events import TRACK_KEY
from playmart.functions.hashes import FINGERPRINT_COLUMNS, row_fingerprint
from playmart.functions.nulls import all_not_null, sum_or_zero
from playmart.functions.times import utc_date
from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name
from playmart.schemas import SONGPLAYS
from playmart.star.rows import (
    CLIENT_COLUMNS,
    catalog_tracks,
    offered_songplays,
    extract_plays,
    track_ids,
)


def reconcile_daily_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count logged, matched and unmatched plays, and rejected and stored facts, per day.

    Matched play and fact counts differ because duplicates are removed and ambiguous tracks fan out.
    """
    play_date = col("start_time").cast("date").alias("play_date")
    # Pre-aggregate to avoid join skew: even a popular song has only one row per day.
    counts = (
        extract_plays(events)
        .groupBy(play_date, *TRACK_KEY)
        .agg(count("*").alias("logged"))
    )
    catalog = catalog_tracks(songs).withColumn("known", lit(True))
    candidates = offered_songplays(
        events, track_ids(songs), without=CLIENT_COLUMNS
    ).select(play_date, all_not_null(SONGPLAYS.checked_columns).alias("complete"))

    logged = F.sum("logged")
    matched = sum_or_zero(when(col("known"), col("logged")))
    return (
        union_by_name([counts.join(catalog, list(TRACK_KEY), "left"), candidates])
        .groupBy("play_date")
        .agg(
            logged.alias("logged_rows"),
            matched.alias("matched_rows"),
            (logged - matched).alias("unmatched_rows"),
            (matched / logged).alias("match_rate"),
            count_if(~col("complete")).alias("refused_facts"),
            count_if("complete").alias("stored_facts"),
        )
    )


def audit_deliveries(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count total rows and distinct, resent, new and late-arriving events per ``batch_date``."""
    incoming = deliveries.select("batch_date", "ts", *row_fingerprint(history.columns))
    # A resent event keeps its original timestamp, so older history can be skipped.
    min_ts = deliveries.agg(F.min("ts")).first()[0]
    recent_history = history.filter((col("ts") >= min_ts) | col("ts").isNull())
    existing = recent_history.select("ts", *row_fingerprint(history.columns))
    incoming_fingerprints = incoming.select(*FINGERPRINT_COLUMNS).distinct()
    matched_history = lookup_join(
        existing, incoming_fingerprints, FINGERPRINT_COLUMNS, "left_semi"
    )

    event_key = matched_history.columns
    counts = (
        union_by_name([incoming, matched_history])
        .groupBy("batch_date", *event_key)
        .count()
    )
    # Each event now has one row per batch. History rows have a null batch_date and sort first.
    is_new = (
        row_number().over(Window.partitionBy(*event_key).orderBy("batch_date")) == 1
    )
    batch_events = counts.withColumn("is_new", is_new).filter(
        col("batch_date").isNotNull()
    )

    days_late = when(col("is_new"), datediff("batch_date", utc_date("ts")))
    return batch_events.groupBy("batch_date").agg(
        F.sum("count").alias("delivered_rows"),
        count("*").alias("distinct_rows"),
        count_if(~col("is_new")).alias("resent_rows"),
        count_if("is_new").alias("new_rows"),
        count_if(days_late > 0).alias("late_rows"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
    )
