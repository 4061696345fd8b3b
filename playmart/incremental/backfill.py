"""Backfill facts for plays whose song arrived in the catalogue after the log was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import TRACK_KEY
from playmart.operators.joins import lookup_join
from playmart.runtime.scratch import materialize
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, TableSpec
from playmart.star.filling import add_facts, add_songs
from playmart.star.rows import catalog_tracks, match_plays, extract_plays
from playmart.storage.inserts import insert_new
from playmart.storage.warehouse import Warehouse

_FACT_SCHEMA = {name: SONGPLAYS.columns[name] for name in SONGPLAYS.supplied_columns}

# Pending plays use the fact schema, with the track key in place of song_id and artist_id.
PENDING_PLAYS = TableSpec(
    "pending_plays",
    {name: STAGING_EVENTS.columns[name] for name in TRACK_KEY}
    | {
        name: dtype
        for name, dtype in _FACT_SCHEMA.items()
        if name not in ("song_id", "artist_id")
    },
    bookkeeping=True,
)
# Audit table of which facts were backfilled and when. They are also inserted into the fact table.
RECOVERED_SONGPLAYS = TableSpec(
    "recovered_songplays",
    {**_FACT_SCHEMA, "recovered_on": "date"},
    required=tuple(SONGPLAYS.checked_columns),
    dated_by="start_time",
    bookkeeping=True,
)


def store_pending_plays(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, load_name: str
) -> None:
    """Add plays with no match in ``songs`` to the pending table, dropping duplicates."""
    pending_table = warehouse.snapshot(PENDING_PLAYS)
    if not pending_table.has_load(load_name):
        plays = pending_table.read().unionByName(
            _find_unmatched_plays(extract_plays(events), songs)
        )
        pending_table.commit(load_name, plays.distinct())


def backfill_pending_plays(
    warehouse: Warehouse, new_songs: DataFrame, load_name: str
) -> None:
    """Insert facts for pending plays that match ``new_songs``, leaving the rest pending.

    ``new_songs`` may span several deliveries; ``recovered_on`` is the earliest matching
    ``batch_date``. Songs and then facts are committed to the star schema before plays are removed
    from the pending table, so an interrupted run can be retried without data loss or duplicates.
    """
    pending_table = warehouse.snapshot(PENDING_PLAYS)
    if pending_table.has_load(load_name):
        return
    plays = pending_table.read()
    tracks = catalog_tracks(new_songs, "song_id", "artist_id", "batch_date")
    matches = match_plays(plays, tracks)
    facts = materialize(
        matches.groupBy(*_FACT_SCHEMA).agg(F.min("batch_date").alias("recovered_on"))
    )
    insert_new(
        warehouse.table(RECOVERED_SONGPLAYS),
        facts,
        load_name,
        compared=list(_FACT_SCHEMA),
    )
    add_songs(warehouse, new_songs, f"backfill-{load_name}")
    add_facts(warehouse, facts, f"backfill-{load_name}")
    pending_table.commit(load_name, _find_unmatched_plays(plays, new_songs))


def _find_unmatched_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    return lookup_join(plays, catalog_tracks(songs), TRACK_KEY, "left_anti")
