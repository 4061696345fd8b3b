"""Load the star schema tables from staged events and songs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.runtime.scratch import materialize
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playmart.star import rows
from playmart.storage.inserts import insert, insert_new
from playmart.storage.tables import INITIAL_LOAD, STREAM_LOAD_PREFIX, Table
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarLoad:
    """A single load into the star schema.

    Attributes:
        warehouse: The warehouse containing the target tables.
        events: The staged events for this load.
        songs: The staged songs for this load.
        name: The name under which each table records the load.
        strict: Fail the insert if a required value is missing, instead of quarantining the row.
        catalog: The staged songs to match plays against. Defaults to ``songs``.
    """

    warehouse: Warehouse
    events: DataFrame
    songs: DataFrame
    name: str = INITIAL_LOAD
    strict: bool = False
    catalog: DataFrame | None = None

    def offered(self, spec: TableSpec) -> DataFrame:
        """Build a table's candidate rows. Time rows derive from this load's committed facts."""
        catalog = self.songs if self.catalog is None else self.catalog
        builders = {
            SONGPLAYS.name: lambda: rows.offered_songplays(
                self.events, rows.track_ids(catalog)
            ),
            USERS.name: lambda: rows.user_rows(self.events),
            SONGS.name: lambda: rows.build_song_candidates(self.songs),
            ARTISTS.name: lambda: rows.artist_rows(self.songs),
            TIME.name: lambda: rows.time_rows(
                self.warehouse.table(SONGPLAYS).read_load(self.name)
            ),
        }
        return builders[spec.name]()

    def fill(self, spec: TableSpec, candidates: DataFrame | None = None) -> Table:
        """Atomically append this load to one table and return the table.

        Pass the materialized result of :meth:`offered` as ``candidates`` to avoid recomputing it.
        """
        if spec is TIME and not self.warehouse.table(SONGPLAYS).has_load(self.name):
            self.fill(SONGPLAYS)
        table = self.warehouse.table(spec)
        if table.has_load(self.name):
            logger.warning(
                "%s already has the load %s, which is skipped", spec.name, self.name
            )
        else:
            candidates = self.offered(spec) if candidates is None else candidates
            insert(table, candidates, self.name, strict=self.strict)
        return table


def add_facts(warehouse: Warehouse, candidates: DataFrame, load_name: str) -> None:
    """Insert new facts from the already deduplicated ``candidates``, then their new time rows."""
    fact_table = warehouse.table(SONGPLAYS)
    insert_new(fact_table, candidates.select(*SONGPLAYS.supplied_columns), load_name)
    insert_new(
        warehouse.table(TIME),
        rows.time_rows(fact_table.read_load(load_name)),
        load_name,
    )


def add_plays(
    warehouse: Warehouse, events: DataFrame, tracks: DataFrame, load_name: str
) -> None:
    """Insert user, fact and time rows derived from ``events``, skipping existing rows."""
    insert_new(warehouse.table(USERS), rows.user_rows(events), load_name)
    add_facts(warehouse, rows.offered_songplays(events, tracks), load_name)


def add_songs(warehouse: Warehouse, songs: DataFrame, load_name: str) -> None:
    """Insert song and artist rows derived from staged ``songs``, skipping existing rows."""
    insert_new(warehouse.table(SONGS), rows.build_song_candidates(songs), load_name)
    insert_new(warehouse.table(ARTISTS), rows.artist_rows(songs), load_name)


def add_streamed_loads(warehouse: Warehouse) -> None:
    """Apply pending streaming loads from staging to the star schema.

    Plays are matched against all staged songs. Existing rows are not inserted again.
    """

    def get_pending_loads(staging_table: Table, last_target: TableSpec) -> list[str]:
        completed = {load.name for load in warehouse.table(last_target).loads()}
        load_names = (load.name for load in staging_table.loads())
        return [
            name
            for name in load_names
            if name.startswith(STREAM_LOAD_PREFIX) and name not in completed
        ]

    events = warehouse.table(STAGING_EVENTS)
    songs = warehouse.table(STAGING_SONGS)
    for load_name in get_pending_loads(songs, ARTISTS):
        add_songs(warehouse, songs.read_load(load_name), load_name)
    if pending_loads := get_pending_loads(events, TIME):
        tracks = materialize(rows.track_ids(songs.read()))
        for load_name in pending_loads:
            add_plays(warehouse, events.read_load(load_name), tracks, load_name)
