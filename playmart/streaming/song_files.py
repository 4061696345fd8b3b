"""Incremental loading of the song staging table from a tree of single-document JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from playmart.operators.relational import literal_rows, union_by_name
from playmart.runtime import folders
from playmart.runtime.scratch import materialize, scratch_scope
from playmart.runtime.session import overridden
from playmart.schemas import STAGING_SONGS, TableSpec
from playmart.sources.file_trees import list_files, mounted_folder, read_files
from playmart.sources.loading import rejected_records
from playmart.sources.records import LOADED, SKIPPED, has_parse_status, parse_records
from playmart.storage.warehouse import Warehouse
from playmart.streaming.jobs import StreamJob, create_file_reader, read_parquet_stream

# The song staging table, with the source file of each synced row.
TRACED_STAGING_SONGS = TableSpec(
    STAGING_SONGS.name, {"file_path": "string", **STAGING_SONGS.columns}
)
SONG_FILE_LOADS = TableSpec(
    "song_file_loads",
    {
        "file_path": "string",
        "run_no": "int",
        "size_bytes": "bigint",
        "outcome": "string",
    },
    bookkeeping=True,
)
# One row per file discovered in a mounted folder. This table is the source of the load stream.
SONG_FILE_ARRIVALS = TableSpec(
    "song_file_arrivals", {"file_path": "string"}, bookkeeping=True
)
# One load per completed run, so an interrupted run resumes with the same run number.
SONG_SYNC_RUNS = TableSpec("song_sync_runs", {"run_no": "int"}, bookkeeping=True)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def sync_songs(
    warehouse: Warehouse, root: str, files_per_batch: int | None = None
) -> int:
    """Recursively load the unprocessed files under ``root`` and return the run number.

    Each file is parsed as one document. Valid documents are appended to staging in a few files,
    rejected ones are quarantined with their path, and both are recorded in the load history.
    Blank files are skipped silently. Names that start with ``_`` or ``.`` are ignored as
    incomplete uploads. A warehouse tracks one root, whose files must appear atomically and not
    change afterwards.

    A mounted folder is listed, compared with earlier runs and read entirely on the executors. A
    remote store requires Spark's file source, which keeps the file names on the driver.
    """
    spark = warehouse.spark
    runs = warehouse.table(SONG_SYNC_RUNS)
    run_no = runs.next_load_no()
    mount_path = mounted_folder(spark, root)

    def apply_batch(warehouse: Warehouse, files: DataFrame, load: str) -> None:
        songs = warehouse.table(TRACED_STAGING_SONGS)
        history = warehouse.table(SONG_FILE_LOADS)
        if history.has_load(load):
            return
        documents = read_files(files, mount_path) if mount_path else files
        parsed = materialize(parse_records(documents, STAGING_SONGS).hint("rebalance"))
        if not songs.has_load(load):
            songs.commit(
                load, parsed.filter(has_parse_status(LOADED)), rejected_records(parsed)
            )
        audit_columns = {"run_no": lit(run_no), "outcome": col("verdict")}
        history.commit(
            load, parsed.filter(~has_parse_status(SKIPPED)).withColumns(audit_columns)
        )

    if mount_path:
        job_name, files = "song_arrival_loading", _record_and_stream_arrivals(
            warehouse, mount_path, files_per_batch
        )
    else:
        job_name, files = "song_loading", _read_document_stream(
            spark, root, files_per_batch
        )
    StreamJob(job_name, files, apply_batch, fills_main_tables=True).catch_up(warehouse)
    runs.commit(
        f"run-{run_no}", literal_rows(spark, [(run_no,)], list(SONG_SYNC_RUNS.columns))
    )
    return run_no


def read_synced_files(warehouse: Warehouse) -> DataFrame:
    """Return the load history joined to staged songs; song columns are null for rejected files."""
    songs = warehouse.table(TRACED_STAGING_SONGS).read()
    return warehouse.table(SONG_FILE_LOADS).read().join(songs, "file_path", "left")


def _record_and_stream_arrivals(
    warehouse: Warehouse, root: str, files_per_batch: int | None
) -> DataFrame:
    """Record new files under ``root`` and return the stream of recorded paths."""
    spark = warehouse.spark
    arrivals = warehouse.table(SONG_FILE_ARRIVALS)
    # Files loaded through Spark's file source are in the load history or staging, but not arrivals.
    tables = warehouse.read_tables(
        (SONG_FILE_ARRIVALS, SONG_FILE_LOADS, TRACED_STAGING_SONGS)
    )
    known_files = union_by_name(df.select("file_path") for df in tables.values())
    batch_size_conf = {"spark.sql.files.maxRecordsPerFile": str(files_per_batch or 0)}
    with scratch_scope(spark):
        all_files = list_files(spark, root)
        new_files = materialize(
            all_files.join(known_files.hint("merge"), "file_path", "left_anti")
        )
        if not (arrivals.loads() and new_files.isEmpty()):
            with overridden(spark, batch_size_conf):
                arrivals.commit(f"listing-{arrivals.next_load_no()}", new_files)
    listings_per_batch = 1 if files_per_batch else None
    return read_parquet_stream(
        spark, arrivals.load_pattern, SONG_FILE_ARRIVALS, listings_per_batch
    )


def _read_document_stream(
    spark: SparkSession, root: str, files_per_batch: int | None
) -> DataFrame:
    root = folders.qualify_path(spark, root).rstrip("/")
    reader = (
        create_file_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(root, recursiveFileLookup=True).select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("body"),
    )
