"""Main ETL job: load both JSON feeds into staging, then populate the star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmart.runtime.concurrency import map_concurrently
from playmart.schemas import (
    DIMENSIONS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from playmart.sources.feeds import Feeds, read_feeds
from playmart.sources.loading import load_events, load_songs
from playmart.star.filling import StarLoad, add_streamed_loads
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Tables in a phase depend only on earlier phases, so they can be written concurrently.
_PHASES = (STAGING_TABLES, (SONGPLAYS,), DIMENSIONS)


@dataclass(frozen=True)
class EtlRun:
    """A single ETL run, which appends one load to each of the seven tables.

    Attributes:
        warehouse: The target warehouse.
        feeds: The raw input feeds.
        name: The run identifier. Restarting with the same name resumes the run; a new name
            appends again, without deduplicating against existing rows.
        strict: Fail on a rejected record or a missing required value, instead of quarantining it.
            Tables are then written sequentially: those before the failure stay committed, and
            later ones are left untouched.
    """

    warehouse: Warehouse
    feeds: Feeds
    name: str
    strict: bool = False

    def start(self, stop_after: TableSpec | None = None) -> list[str]:
        """Write the tables that this run has not committed yet, and return their names.

        Unless ``stop_after`` is set, also load events staged by streams into the star schema.
        """
        self.warehouse.create_tables()
        end = WAREHOUSE_TABLES.index(stop_after) + 1 if stop_after else None
        pending = [
            spec
            for spec in WAREHOUSE_TABLES[:end]
            if not self.warehouse.table(spec).has_load(self.name)
        ]
        phases = [(spec,) for spec in WAREHOUSE_TABLES] if self.strict else _PHASES
        for phase in phases:
            pending_in_phase = [spec for spec in phase if spec in pending]
            map_concurrently(self.warehouse.spark, self._write, pending_in_phase)
        if stop_after is None:
            add_streamed_loads(self.warehouse)
        return [spec.name for spec in pending]

    def _write(self, spec: TableSpec) -> None:
        warehouse, feeds = self.warehouse, self.feeds
        if spec is STAGING_EVENTS:
            load_events(
                warehouse,
                feeds.log_lines,
                feeds.json_paths,
                self.name,
                strict=self.strict,
            )
        elif spec is STAGING_SONGS:
            load_songs(warehouse, feeds.song_files, self.name, strict=self.strict)
        else:
            self._star_load().fill(spec)
        logger.info("run %s committed %s", self.name, spec.name)

    def _star_load(self) -> StarLoad:
        """Build a load from this run's staged rows, matching plays against all staged songs."""
        songs_table = self.warehouse.table(STAGING_SONGS)
        return StarLoad(
            self.warehouse,
            events=self.warehouse.table(STAGING_EVENTS).read_load(self.name),
            songs=songs_table.read_load(self.name),
            name=self.name,
            strict=self.strict,
            catalog=songs_table.read(),
        )


def load_warehouse(
    spark: SparkSession,
    logs_dir: str,
    json_paths: str | None,
    songs_dir: str,
    location: str,
    run_name: str,
    *,
    strict: bool = False,
) -> Warehouse:
    """Run the ETL job on directories of JSON files, writing to the warehouse at ``location``."""
    warehouse = Warehouse(spark, location)
    EtlRun(
        warehouse, read_feeds(spark, logs_dir, json_paths, songs_dir), run_name, strict
    ).start()
    return warehouse
