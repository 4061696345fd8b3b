"""Join failed requests to the plays that started just before them to detect broken tracks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from playmart.events import SESSION_KEY, is_error, is_play
from playmart.functions.nulls import all_not_null
from playmart.functions.times import MINUTE_MS, utc_date, integer_divide
from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name, drop_null_keys
from playmart.schemas import TableSpec
from playmart.storage.inserts import collect_distinct_dates
from playmart.storage.warehouse import Warehouse
from playmart.streaming.jobs import StreamJob
from playmart.streaming.novelty import record_new_rows

# Maximum delay after the start of a play for an error to be attributed to it.
MAX_DELAY_MS = MINUTE_MS

_SESSION_COLUMNS = {"user_id": "bigint", "session_id": "bigint"}
_PLAY_COLUMNS = {"play_ts": "bigint", "artist": "string", "song": "string"}
_ERROR_COLUMNS = {"error_ts": "bigint", "status": "int"}

ERRORS_AFTER_PLAYS = TableSpec(
    "errors_after_plays", {**_SESSION_COLUMNS, **_PLAY_COLUMNS, **_ERROR_COLUMNS}
)
_PLAYS = TableSpec(
    "session_plays",
    {**_SESSION_COLUMNS, **_PLAY_COLUMNS, "day": "date"},
    dated_by="day",
)
_ERRORS = TableSpec(
    "session_errors",
    {**_SESSION_COLUMNS, **_ERROR_COLUMNS, "day": "date"},
    dated_by="day",
)


def errors_after_plays(events: DataFrame) -> StreamJob:
    """Build a job that joins each play to errors in the same session within the next minute.

    Plays and errors may arrive in either order.
    """
    valid_events = events.filter(all_not_null([*SESSION_KEY, "ts"])).withColumn(
        "day", utc_date("ts")
    )
    valid_events = valid_events.withColumnsRenamed(
        dict(zip(SESSION_KEY, _SESSION_COLUMNS))
    )
    plays = (
        valid_events.filter(is_play())
        .withColumnRenamed("ts", "play_ts")
        .select(*_PLAYS.columns)
    )
    errors = (
        valid_events.filter(is_error())
        .withColumnRenamed("ts", "error_ts")
        .select(*_ERRORS.columns)
    )
    return StreamJob(
        "errors_after_plays", union_by_name([plays, errors]), _append_play_error_pairs
    )


def _append_play_error_pairs(
    warehouse: Warehouse, arrivals: DataFrame, load: str
) -> None:
    """Append each play-error pair exactly once, in the batch that completes the match."""
    pairs_table, plays_table, errors_table = map(
        warehouse.table, (ERRORS_AFTER_PLAYS, _PLAYS, _ERRORS)
    )
    if pairs_table.has_load(load):
        return
    new_plays = record_new_rows(plays_table, drop_null_keys(arrivals, "play_ts"), load)
    new_errors = record_new_rows(
        errors_table, drop_null_keys(arrivals, "error_ts"), load
    )
    batch_days = collect_distinct_dates(union_by_name([new_plays, new_errors]), "day")
    scan_days = {
        day + dt.timedelta(days=offset) for day in batch_days for offset in (-1, 0, 1)
    }
    new_play_pairs = _join_plays_to_errors(new_plays, errors_table.read_days(scan_days))
    old_play_pairs = _join_plays_to_errors(
        plays_table.read_days(scan_days, except_load=load), new_errors
    )
    pairs_table.commit(load, new_play_pairs.unionByName(old_play_pairs))


def _join_plays_to_errors(plays: DataFrame, errors: DataFrame) -> DataFrame:
    """Range-join on session and one-minute bins to avoid a cross product within long sessions."""
    error_bin = integer_divide("error_ts", MAX_DELAY_MS)
    joined_df = lookup_join(
        plays.drop("day").withColumn("slot", integer_divide("play_ts", MAX_DELAY_MS)),
        errors.drop("day").withColumn("slot", explode(array(error_bin - 1, error_bin))),
        [*_SESSION_COLUMNS, "slot"],
    )
    return joined_df.filter((col("error_ts") - col("play_ts")).between(0, MAX_DELAY_MS))
