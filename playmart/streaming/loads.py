"""Streaming jobs that load staged events, facts and current users into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from playmart.events import filter_plays
from playmart.incremental.dimensions import CURRENT_USERS, upsert_users
from playmart.runtime.scratch import materialize
from playmart.schemas import STAGING_EVENTS
from playmart.sources.feeds import with_line_numbers, with_scan_position
from playmart.sources.loading import rejected_records
from playmart.sources.records import LOADED, has_parse_status, parse_records
from playmart.star.filling import add_plays
from playmart.star.rows import track_ids
from playmart.storage.warehouse import Warehouse
from playmart.streaming.jobs import StreamJob

# The event staging table plus the lineage columns that streaming loads store with each event.
TRACED_STAGING_EVENTS = replace(
    STAGING_EVENTS,
    columns={"file_path": "string", "line_no": "bigint", **STAGING_EVENTS.columns},
)


def build_event_load_job(
    log_lines: DataFrame, json_paths: Sequence[str] | None
) -> StreamJob:
    """Build a job that appends valid log lines to event staging and quarantines rejected ones."""

    def apply_batch(warehouse: Warehouse, lines: DataFrame, load_name: str) -> None:
        table = warehouse.table(TRACED_STAGING_EVENTS)
        if not table.has_load(load_name):
            records = with_scan_position(lines)
            parsed_df = materialize(parse_records(records, STAGING_EVENTS, json_paths))
            valid_df = with_line_numbers(parsed_df).filter(has_parse_status(LOADED))
            table.commit(load_name, valid_df, rejected_records(parsed_df))

    return StreamJob("event_loading", log_lines, apply_batch, fills_main_tables=True)


def build_songplay_matching_job(events: DataFrame, songs: DataFrame) -> StreamJob:
    """Build a job that joins plays to a static catalogue and inserts new fact, user and time rows."""
    tracks = materialize(track_ids(songs))

    def apply_batch(warehouse: Warehouse, plays: DataFrame, load_name: str) -> None:
        add_plays(warehouse, plays, tracks, load_name)

    return StreamJob(
        "songplay_matching", filter_plays(events), apply_batch, fills_main_tables=True
    )


def build_user_upsert_job(events: DataFrame) -> StreamJob:
    """Build a job that upserts each user's current record with their first and latest play times."""
    plays = filter_plays(events, "userid", "ts")
    return StreamJob("user_upserts", plays, upsert_users, CURRENT_USERS)
