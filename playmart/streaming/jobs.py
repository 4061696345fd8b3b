"""Streaming file sources and a job runner that stores its checkpoints in the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playmart.runtime.scratch import scratch_scope
from playmart.schemas import TableSpec
from playmart.sources.feeds import to_line_records
from playmart.storage.tables import STREAM_LOAD_PREFIX
from playmart.storage.warehouse import Warehouse

# Input size limit per micro-batch, so a backlog is processed and committed incrementally.
BYTES_PER_BATCH = 64 << 30
# Spark skips files this much older than the newest. Set high to pick up moved or restored files.
_MAX_FILE_AGE = "1000000d"


def create_file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once, regardless of age, in size-limited batches."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_parquet_stream(
    spark: SparkSession,
    source_path: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_path`` using the schema in ``spec``."""
    return (
        create_file_reader(spark, files_per_batch).schema(spec.ddl).parquet(source_path)
    )


def read_log_file_stream(
    spark: SparkSession, source_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the raw log files found recursively under ``source_path``."""
    return to_line_records(
        create_file_reader(spark, files_per_batch).text(
            source_path, recursiveFileLookup=True
        )
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Attributes:
        name: Identifies the job's checkpoint within a warehouse.
        stream: The input streaming DataFrame.
        apply_batch: Writes one micro-batch to the warehouse under the given load name. It must be
            idempotent for that name, even if an earlier call failed partway through.
        snapshot: A table that every batch overwrites or upserts into. The running job deletes the
            versions it wrote once they are a few batches old.
        fills_main_tables: Whether the job writes to tables that a warehouse reset truncates. If so,
            it starts from a new checkpoint after a reset.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[Warehouse, DataFrame, str], None]
    snapshot: TableSpec | None = None
    fills_main_tables: bool = False

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, running every ``trigger_interval`` or until caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart if the checkpoint is lost. The query ID keeps load names unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(warehouse.spark):
                self.apply_batch(
                    warehouse, batch_df, f"{STREAM_LOAD_PREFIX}{query_id}.{batch_id}"
                )
            if self.snapshot:
                open_table = (
                    warehouse.keyed if self.snapshot.updated_by else warehouse.snapshot
                )
                open_table(self.snapshot).discard_own_versions()

        get_folder = (
            warehouse.bookkeeping_folder if self.fills_main_tables else warehouse.folder
        )
        checkpoint_path = f"{get_folder('stream_progress')}/{self.name}"
        writer = self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all currently available files, then stop."""
        self.start(warehouse).awaitTermination()
