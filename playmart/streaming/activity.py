"""Hourly activity metrics: counts of events, plays, errors and exact distinct listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from playmart.events import is_error, is_play, filter_plays
from playmart.functions.nulls import sum_or_zero
from playmart.functions.times import HOUR_MS, utc_time
from playmart.operators.relational import count_by, union_by_name, drop_null_keys
from playmart.schemas import TableSpec
from playmart.storage.warehouse import Warehouse
from playmart.streaming.jobs import StreamJob
from playmart.streaming.novelty import record_new_rows, record_new_events

_MEASURES = ("events", "plays", "errors", "listeners")

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {"hour_start": "timestamp_ntz", **dict.fromkeys(_MEASURES, "bigint")},
)
_LISTENERS = TableSpec(
    "hourly_listeners",
    {"hour_start": "timestamp_ntz", "userid": "bigint"},
    dated_by="hour_start",
)


def hourly_activity(events: DataFrame) -> StreamJob:
    """Build a job that counts distinct events per event-time hour, including late arrivals."""
    return StreamJob(
        "hourly_activity",
        drop_null_keys(events, "ts"),
        _update_hourly_activity,
        HOURLY_ACTIVITY,
    )


def _update_hourly_activity(warehouse: Warehouse, events: DataFrame, load: str) -> None:
    """Deduplicate events and listeners against earlier batches, then increment the hourly totals."""
    activity_table = warehouse.snapshot(HOURLY_ACTIVITY)
    if activity_table.has_load(load):
        return
    event_columns = ["page", "status", "userid"]
    new_events = record_new_events(
        warehouse, "hourly_activity_events", events, load, event_columns
    )
    new_events = new_events.withColumn("hour_start", utc_time("ts", HOUR_MS))
    event_counts = new_events.groupBy("hour_start").agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_if(is_error()).alias("errors"),
    )
    new_listeners = record_new_rows(
        warehouse.table(_LISTENERS), filter_plays(new_events, "userid"), load
    )
    partial_counts = union_by_name(
        [
            activity_table.read(),
            event_counts,
            count_by(new_listeners, "hour_start", name="listeners"),
        ]
    )
    sum_exprs = (sum_or_zero(measure).alias(measure) for measure in _MEASURES)
    activity_table.commit(load, partial_counts.groupBy("hour_start").agg(*sum_exprs))
