"""Read-only access to the star schema for a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.numbering import with_sequential_ids
from playmart.runtime.scratch import checkpoint
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, USERS
from playmart.sources.dataset import Dataset
from playmart.star import questions, rows
from playmart.star.layout import StarLayout
from playmart.star.maintenance import colocated_plays_with_artists, is_distributed


class StarReader:
    """Reads stored star schema tables if the directory has them, or derives them from staging."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.data = Dataset(spark, data_dir)

    def facts(self, without: Sequence[str] = rows.CLIENT_COLUMNS) -> DataFrame:
        """Return the facts, dropping ids and the ``without`` columns (by default the widest)."""
        if table := self.data.stored(SONGPLAYS):
            return table.read().drop(SONGPLAYS.identity, *without)
        return rows.songplay_facts(*self.data.staging(), without)

    def users(self) -> DataFrame:
        """Return the user dimension."""
        table = self.data.stored(USERS)
        return table.read() if table else rows.user_rows(self.data.events())

    def songs(self) -> DataFrame:
        """Return the song dimension."""
        table = self.data.stored(SONGS)
        return table.read() if table else rows.song_rows(self.data.songs())

    def artists(self) -> DataFrame:
        """Return the artist dimension."""
        table = self.data.stored(ARTISTS)
        return table.read() if table else rows.artist_rows(self.data.songs())

    def plays_with_artists(self) -> DataFrame:
        """Join facts to all matching artist rows, using up-to-date bucketed tables if available."""
        if is_distributed(self.data.as_warehouse):
            return colocated_plays_with_artists(self.data.as_warehouse).drop(
                SONGPLAYS.identity
            )
        if layout := StarLayout.current(self.data.as_warehouse):
            return layout.plays_with_artists().drop(SONGPLAYS.identity)
        return questions.plays_with_artists(self.facts(without=()), self.artists())

    def tables(self, without: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Return all five tables by name. Derived facts are computed once and omit ``without``."""
        if all(self.data.stored(spec) for spec in STAR_TABLES):
            return {spec.name: self.data.stored(spec).read() for spec in STAR_TABLES}
        facts = self.facts(without)
        id_column = SONGPLAYS.identity
        songplays = (
            checkpoint(facts)
            if id_column in without
            else with_sequential_ids(facts, id_column)
        )
        return rows.build_star_from_facts(songplays, *self.data.staging())
