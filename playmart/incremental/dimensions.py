"""Upserts for dimensions with one current row per key (SCD Type 1).

The current row is the maximum version under a total ordering. Existing and incoming rows are
ranked together, so the result is independent of batching, arrival order and duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playmart.events import filter_plays
from playmart.functions.nulls import all_not_null, null_column_names
from playmart.incremental.deliveries import Delivery
from playmart.operators.relational import select_and_rename
from playmart.runtime.scratch import materialize
from playmart.schemas import SONGS, USERS, TableSpec
from playmart.star.rows import USER_COLUMNS
from playmart.storage.tables import KeyedTable
from playmart.storage.warehouse import Warehouse

CURRENT_USERS = TableSpec(
    "current_users",
    {**USERS.columns, "first_ts": "bigint", "last_ts": "bigint"},
    updated_by="user_id",
)
CURRENT_SONGS = TableSpec(
    "current_songs", {**SONGS.columns, "last_batch": "date"}, updated_by="song_id"
)

# The latest version takes precedence, with the remaining columns as tiebreakers. Nulls sort lowest.
_USER_PRECEDENCE = ("last_ts", "level", "last_name", "first_name", "gender")
_SONG_PRECEDENCE = ("last_batch", "year", "duration", "title", "artist_id")


def upsert_users(warehouse: Warehouse, events: DataFrame, load: str) -> None:
    """Upsert each user from their latest play. Late-arriving plays never overwrite newer ones."""
    table = warehouse.keyed(CURRENT_USERS)
    if table.has_load(load):
        return
    user_records = select_and_rename(
        filter_plays(events, "userid", "ts"), USER_COLUMNS | {"ts": "last_ts"}
    )
    versions = user_records.withColumn("first_ts", col("last_ts"))
    table.commit(load, _resolve_upsert_rows(table, versions, _get_latest_users))


def upsert_songs(warehouse: Warehouse, delivery: Delivery) -> None:
    """Upsert songs, replacing corrected rows in full. Incomplete records are quarantined."""
    table = warehouse.keyed(CURRENT_SONGS)
    if table.has_load(delivery.name):
        return
    incoming = delivery.rows.select(
        *SONGS.columns, delivery.batch_date.alias("last_batch")
    )
    is_complete = all_not_null(SONGS.required)
    current = _resolve_upsert_rows(
        table, incoming.filter(is_complete), _get_latest_songs
    )
    rejected = incoming.filter(~is_complete).withColumn(
        "missing_columns", null_column_names(SONGS.required)
    )
    table.commit(delivery.name, current, rejected)


def _get_latest_users(versions: DataFrame) -> DataFrame:
    users = versions.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max(struct(*_USER_PRECEDENCE)).alias("current"),
    )
    return users.select("user_id", "first_ts", "current.*")


def _get_latest_songs(versions: DataFrame) -> DataFrame:
    songs = versions.groupBy("song_id").agg(
        F.max(struct(*_SONG_PRECEDENCE)).alias("current")
    )
    return songs.select("song_id", "current.*")


def _resolve_upsert_rows(
    table: KeyedTable, versions: DataFrame, get_latest: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the new current row for each key in ``versions`` without shuffling other stored rows."""
    if not table.loads():
        return get_latest(versions)
    updates = materialize(get_latest(versions))
    return get_latest(table.read_keys(updates).unionByName(updates))
