"""Load plays exactly once despite duplicates and late arrivals, and update dependent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playmart.functions.nulls import all_not_null
from playmart.incremental.deliveries import build_backlog_load_name
from playmart.operators.relational import literal_rows
from playmart.runtime.concurrency import map_concurrently
from playmart.runtime.scratch import materialize
from playmart.schemas import SONGPLAYS, TIME, USERS, TableSpec
from playmart.star.filling import add_plays
from playmart.star.rows import (
    match_plays,
    extract_plays,
    time_rows,
    track_ids,
    user_rows,
)
from playmart.storage.inserts import (
    collect_distinct_dates,
    insert,
    insert_new,
    filter_new_rows,
)
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse

DAILY_SONG_PLAYS = TableSpec(
    "daily_song_plays",
    {
        "play_date": "date",
        "song_id": "string",
        "plays": "bigint",
        "listeners": "bigint",
    },
    partition_by=("play_date",),
)
# Refresh log with one load per fact table load already reflected in the daily aggregate.
DAILY_REFRESHES = TableSpec(
    "daily_song_plays_refreshes", {"days_rewritten": "int"}, bookkeeping=True
)

_FACT_COLUMNS = SONGPLAYS.supplied_columns


def store_initial_facts(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> None:
    """Load the initial facts from the staged log. Their ``first_batch`` is null."""
    add_plays(warehouse, events, track_ids(songs), INITIAL_LOAD)


def read_facts_with_first_batch(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, adding a ``first_batch`` date for facts from merged deliveries."""
    facts = warehouse.table(SONGPLAYS).read_with_load_name()
    return facts.withColumn("first_batch", col("load_name").try_cast("date")).drop(
        "load_name"
    )


def merge_deliveries(
    warehouse: Warehouse, incoming: DataFrame, songs: DataFrame
) -> None:
    """Insert the new facts from each ``batch_date``, oldest batch first.

    Each batch is committed separately, and committed batches are skipped. All pending batches are
    joined to the catalogue and deduplicated against existing facts in one pass. New user and time
    dimension rows are inserted first to preserve referential integrity.
    """
    table = warehouse.table(SONGPLAYS)
    pending_dates = [
        day
        for day in collect_distinct_dates(incoming, "batch_date")
        if not table.has_load(day.isoformat())
    ]
    if not pending_dates:
        return
    events = incoming.filter(col("batch_date").isin(pending_dates))
    matches = match_plays(extract_plays(events, "batch_date"), track_ids(songs))
    candidates = matches.groupBy(*_FACT_COLUMNS).agg(
        F.min("batch_date").alias("first_batch")
    )
    new_facts = filter_new_rows(table, candidates, _FACT_COLUMNS).hint(
        "rebalance", "first_batch"
    )
    new_facts = materialize(new_facts, "first_batch")

    times = time_rows(new_facts.filter(all_not_null(SONGPLAYS.checked_columns)))
    dimension_inserts = [
        (warehouse.table(USERS), user_rows(events)),
        (warehouse.table(TIME), times),
    ]
    map_concurrently(
        warehouse.spark,
        lambda args: insert_new(*args, build_backlog_load_name(pending_dates)),
        dimension_inserts,
    )
    for day in pending_dates:
        insert(table, new_facts.filter(col("first_batch") == day), day.isoformat())


def refresh_daily_song_plays(warehouse: Warehouse) -> None:
    """Recompute the daily partitions affected by batches merged since the last refresh.

    Distinct listener counts are not additive, so affected days are recomputed from the fact table.
    This also makes an interrupted refresh safe to retry.
    """
    fact_table = warehouse.table(SONGPLAYS)
    refresh_log = warehouse.table(DAILY_REFRESHES)
    refreshed_dates = set()
    for load in fact_table.loads():
        if refresh_log.has_load(load.name):
            continue
        stale_dates = (
            set(collect_distinct_dates(fact_table.read_load(load.name), "start_time"))
            - refreshed_dates
        )
        warehouse.partitioned(DAILY_SONG_PLAYS).replace_partitions(
            _aggregate_daily_plays(fact_table.read_days(stale_dates))
        )
        refreshed_dates |= stale_dates
        log_entry = literal_rows(
            warehouse.spark, [(len(stale_dates),)], list(DAILY_REFRESHES.columns)
        )
        refresh_log.commit(load.name, log_entry)


def _aggregate_daily_plays(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        col("start_time").cast("date").alias("play_date"), "song_id"
    ).agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
