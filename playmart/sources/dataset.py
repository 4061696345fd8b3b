"""Reader for a data folder of source tables, each a Parquet file or folder named ``<name>.parquet``.

A warehouse can also be used as a data folder for the tables it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.runtime import folders
from playmart.runtime.session import estimated_bytes
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES, TableSpec
from playmart.sources.feeds import Feeds
from playmart.storage.tables import Table
from playmart.storage.warehouse import Warehouse

INCOMING_EVENTS = TableSpec(
    "incoming_events", {"batch_date": "date", **STAGING_EVENTS.columns}
)
INCOMING_SONGS = TableSpec(
    "incoming_songs", {"batch_date": "date", **STAGING_SONGS.columns}
)
LOG_LINES = TableSpec(
    "log_lines", {"file_path": "string", "line_no": "bigint", "body": "string"}
)
SONG_FILES = TableSpec("song_files", {"file_path": "string", "body": "string"})
LOG_JSONPATHS = TableSpec(
    "log_jsonpaths", {"column_no": "bigint", "json_path": "string"}
)
TABLES = (
    *STAGING_TABLES,
    INCOMING_EVENTS,
    INCOMING_SONGS,
    LOG_LINES,
    SONG_FILES,
    LOG_JSONPATHS,
)

_SMALL_FEED_BYTES_PER_CORE = 8 << 20


class Dataset:
    """Reads the tables of a data folder with their declared schemas, without schema inference."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.as_warehouse = Warehouse(spark, folder)

    def events(self) -> DataFrame:
        """Read the staged activity log, with one row per logged request."""
        return self._read(STAGING_EVENTS)

    def songs(self) -> DataFrame:
        """Read the staged catalogue, with one row per source song record."""
        return self._read(STAGING_SONGS)

    def staging(self) -> tuple[DataFrame, DataFrame]:
        """Read the staged events and songs, the inputs to most jobs."""
        return self.events(), self.songs()

    def incoming_events(self) -> DataFrame:
        """Read the daily incremental event batches that follow the staged log."""
        return self._read(INCOMING_EVENTS)

    def incoming_songs(self) -> DataFrame:
        """Read the daily incremental song batches that follow the staged catalogue."""
        return self._read(INCOMING_SONGS)

    def log_lines(self) -> DataFrame:
        """Read raw log lines with their file path and line number."""
        return self._spread(self._read(LOG_LINES))

    def song_files(self) -> DataFrame:
        """Read raw song files, one row per file."""
        return self._spread(self._read(SONG_FILES))

    def json_paths(self) -> list[str]:
        """Return the JSON path of each event column, in table order."""
        # Fetching one extra row is enough for the load to reject a list with too many paths.
        paths = (
            self._read(LOG_JSONPATHS)
            .orderBy("column_no")
            .take(len(STAGING_EVENTS.columns) + 1)
        )
        return [row.json_path for row in paths]

    def feeds(self) -> Feeds:
        """Return both raw feeds and the JSON paths."""
        return Feeds(self.log_lines(), self.json_paths(), self.song_files())

    def stored(self, spec: TableSpec) -> Table | None:
        """Return the warehouse table for ``spec``, or ``None`` if it has no loads in this folder."""
        table = self.as_warehouse.table(spec)
        return table if table.loads() else None

    def stream_source(self, spec: TableSpec) -> str:
        """Return the table's path as a glob, so a streaming source also accepts a single file."""
        if table := self.stored(spec):
            return table.load_pattern
        if f"{spec.name}.parquet" not in folders.list_child_names(
            self.spark, self.folder
        ):
            raise FileNotFoundError(f"{self.folder} has no {spec.name}.parquet")
        return f"{self.folder}/{{{spec.name}.parquet}}"

    def _read(self, spec: TableSpec) -> DataFrame:
        if table := self.stored(spec):
            return table.read()
        return self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )

    def _spread(self, records: DataFrame) -> DataFrame:
        """Repartition a small feed to parse it on all cores, as it may be a single row group."""
        cores = self.spark.sparkContext.defaultParallelism
        if estimated_bytes(records) > cores * _SMALL_FEED_BYTES_PER_CORE:
            return records
        return records.repartition(cores, *records.drop("body").columns)
