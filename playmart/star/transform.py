"""Incrementally load the star schema from the staging tables, whichever job populated them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.joins import anti_join_stored
from playmart.operators.relational import literal_rows
from playmart.runtime.concurrency import map_concurrently
from playmart.runtime.scratch import materialize, scratch_scope
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from playmart.star import rows
from playmart.storage.inserts import insert_new
from playmart.storage.tables import Table
from playmart.storage.warehouse import Warehouse

# One load per completed transform. Its name and its row both record the staging high-water marks.
TRANSFORMS = TableSpec(
    "star_transforms",
    {"last_event_load": "int", "last_song_load": "int"},
    bookkeeping=True,
)
_LOAD_PREFIX = "staged."


class _StagingSnapshot:
    """A snapshot of a staging table, split into ``old`` and ``new`` at the last processed load."""

    def __init__(self, table: Table, high_water_mark: int) -> None:
        loads = table.loads()
        self.covered = high_water_mark
        self.last = max((load.number for load in loads), default=0)
        self.old = table.read_loads(
            [load for load in loads if load.number <= high_water_mark]
        )
        self.new = table.read_loads(
            [load for load in loads if load.number > high_water_mark]
        )


def transform_staged(warehouse: Warehouse) -> None:
    """Insert staged rows that are missing from the star schema, leaving existing rows unchanged.

    All staging loads since the last transform are processed as one batch. New plays are joined to
    all songs, and earlier plays to new tracks, so arrival order does not matter. Each table gets
    one load. Rerunning after an interruption completes the transform, even if more data has been
    staged in the meantime.
    """
    spark = warehouse.spark
    transform_log = warehouse.table(TRANSFORMS)
    completed = [load.name for load in transform_log.loads()]
    high_water_marks = (
        map(int, completed[-1].removeprefix(_LOAD_PREFIX).split("."))
        if completed
        else (0, 0)
    )
    events, songs = map(
        _StagingSnapshot, map(warehouse.table, STAGING_TABLES), high_water_marks
    )
    load_name = f"{_LOAD_PREFIX}{events.last}.{songs.last}"
    if load_name in completed:
        return

    def read_pending_facts() -> DataFrame:
        facts = warehouse.table(SONGPLAYS)
        time_load_names = {load.name for load in warehouse.table(TIME).loads()}
        last_load_no = max(
            (load.number for load in facts.loads() if load.name in completed[-1:]),
            default=0,
        )
        new_loads = [load for load in facts.loads() if load.number > last_load_no]
        return facts.read_loads(
            [load for load in new_loads if load.name not in time_load_names]
        )

    candidate_builders = {
        SONGPLAYS.name: lambda: _build_candidate_facts(events, songs),
        USERS.name: lambda: rows.user_rows(events.new),
        SONGS.name: lambda: rows.build_song_candidates(songs.new),
        ARTISTS.name: lambda: rows.artist_rows(songs.new),
        TIME.name: lambda: rows.time_rows(read_pending_facts()),
    }

    def load_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if not table.has_load(load_name):
            with scratch_scope(spark):
                insert_new(table, candidate_builders[spec.name](), load_name)

    map_concurrently(spark, load_table, (SONGPLAYS, USERS, SONGS, ARTISTS))
    load_table(TIME)
    transform_log.commit(
        load_name,
        literal_rows(spark, [(events.last, songs.last)], list(TRANSFORMS.columns)),
    )


def _build_candidate_facts(
    events: _StagingSnapshot, songs: _StagingSnapshot
) -> DataFrame:
    """Build facts where the play or the track is new. Old events are read only for new tracks."""
    facts = rows.offered_songplays(
        events.new, rows.track_ids(songs.old.unionByName(songs.new))
    )
    if not events.covered or songs.covered == songs.last:
        return facts
    incoming = rows.track_ids(songs.new)
    existing = rows.track_versions(songs.old, "song_id", "artist_id")
    new_tracks = materialize(
        anti_join_stored(incoming, existing, incoming.columns, songs.new.count())
    )
    if new_tracks.isEmpty():
        return facts
    return facts.unionByName(rows.offered_songplays(events.old, new_tracks)).distinct()
