"""Sessionization of user events into visits by inactivity gap, regardless of session ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from playmart.events import is_play
from playmart.functions.nulls import all_not_null
from playmart.functions.times import MINUTE_MS, utc_time, integer_divide
from playmart.operators.joins import lookup_join
from playmart.runtime.scratch import checkpoint, materialize
from playmart.schemas import TableSpec
from playmart.storage.tables import Table
from playmart.storage.warehouse import Warehouse
from playmart.streaming.jobs import StreamJob
from playmart.streaming.novelty import record_new_events

# An inactivity gap longer than this ends a visit.
MAX_GAP_MS = 30 * MINUTE_MS

_MAX_GAP = dt.timedelta(milliseconds=MAX_GAP_MS)
_VISIT_COLUMNS = {
    "user_id": "bigint",
    "started": "timestamp_ntz",
    "ended": "timestamp_ntz",
    "events": "bigint",
    "plays": "bigint",
}

# A changelog: a visit is inserted with change +1 and retracted with -1 when a late event extends
# it or merges it with another, so a batch writes only the visits that it changes.
VISIT_CHANGES = TableSpec(
    "listening_visits", {**_VISIT_COLUMNS, "change": "int"}, dated_by="ended"
)


def listening_visits(events: DataFrame) -> StreamJob:
    """Build a job that sessionizes distinct user events; late ones may extend or merge visits."""
    valid_events = events.filter(all_not_null(["userid", "ts"]))
    return StreamJob("listening_visits", valid_events, _update_visits)


def read_current_visits(warehouse: Warehouse) -> DataFrame:
    """Return the current visits, including those that are still open."""
    return _get_current_visits(warehouse.table(VISIT_CHANGES).read())


def _update_visits(warehouse: Warehouse, events: DataFrame, load: str) -> None:
    table = warehouse.table(VISIT_CHANGES)
    if table.has_load(load):
        return
    new_events = record_new_events(
        warehouse, "listening_visit_events", events, load, ["userid", "page"]
    )
    intervals = _pieces(new_events)
    if not table.loads():
        table.commit(load, _merge_intervals(intervals).withColumn("change", lit(1)))
        return
    intervals = materialize(intervals)
    candidates = checkpoint(_read_merge_candidates(table, intervals))
    inserts = _merge_intervals(intervals.unionByName(candidates)).withColumn(
        "change", lit(1)
    )
    table.commit(
        load,
        _compute_net_changes(
            inserts.unionByName(candidates.withColumn("change", lit(-1)))
        ),
    )


def _pieces(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into half-hour buckets.

    A bucket is too short to contain a gap that ends a visit, and a user has at most 48 per day.
    """
    time = utc_time("ts")
    intervals = events.select(
        "userid", time, time, lit(1), when(is_play(), 1).otherwise(0), "ts"
    )
    return _aggregate_visits(
        intervals.toDF(*_VISIT_COLUMNS, "ts"), integer_divide("ts", MAX_GAP_MS)
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``MAX_GAP_MS`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started")
    active_until = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_pause", col("started") > active_until + _MAX_GAP
    )
    numbered = flagged.withColumn("visit_no", count_if("after_pause").over(user_window))
    return _aggregate_visits(numbered, col("visit_no"))


def _aggregate_visits(intervals: DataFrame, group_key: Column) -> DataFrame:
    totals = intervals.groupBy("user_id", group_key).agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
    )
    return totals.select(*_VISIT_COLUMNS)


def _read_merge_candidates(table: Table, intervals: DataFrame) -> DataFrame:
    """Read the stored visits that end late enough to merge with the same user's new intervals."""
    cutoffs = intervals.groupBy("user_id").agg(
        (F.min("started") - _MAX_GAP).alias("earliest")
    )
    min_cutoff = intervals.agg(F.min("started") - _MAX_GAP).first()[0]
    recent = table.read_since(min_cutoff.date()) if min_cutoff else table.read_days([])
    return _get_current_visits(
        lookup_join(recent, cutoffs, ["user_id"]).filter("ended >= earliest")
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_VISIT_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _get_current_visits(changes: DataFrame) -> DataFrame:
    return _compute_net_changes(changes).drop("change")
