"""Exact deduplication with stateful streaming, using only built-in operations.

The first stream hashes the texts in incoming Parquet files. The second keeps one RocksDB state
entry per digest, with no TTL: the row count, and the id and *locator* (file path and row index) of
the canonical row. Texts are excluded from the state and its shuffle, and each task pre-aggregates
its rows, so large duplicate groups cost no more than small ones. When a digest occurs more than
once, the texts are fetched by locator and compared byte for byte to rule out hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct
from pyspark.sql.streaming import DataStreamWriter

from playmart.llm.columns import ascii_lower, null_to_empty
from playmart.operators.joins import lookup_join, prefilter_by_keys
from playmart.runtime import folders
from playmart.runtime.scratch import materialize, parquet_location, scratch_location
from playmart.runtime.session import overridden
from playmart.streaming.jobs import create_file_reader

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.maxMemoryUsageMB": "256",
    # Stop each partition's state store from preallocating megabytes of disk regardless of its size.
    f"{_ROCKSDB}.allowFAllocate": "false",
}

_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_INPUT_SCHEMA = f"digest string, doc_id bigint, locator {_LOCATOR_TYPE}"
_ENTRY_SCHEMA = f"digest string, keeper struct<doc_id: bigint, locator: {_LOCATOR_TYPE}>, copies bigint"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 encoded ``text`` as lowercase hex."""
    return sha2(text, 256)


class DuplicateIndex:
    """Incremental index of duplicate documents in the Parquet file or directory ``source``.

    Texts are compared after ASCII lowercasing, with null treated as empty. The row with the largest
    ``doc_id`` in each group is canonical; null ids sort lowest. Texts are compared in full
    regardless of length, so a ``digest`` collision never merges different texts.

    Checkpoints and state are stored in the shared directory ``location``, from which later runs
    resume. ``source`` must be append-only: files may be added but not modified or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source
        self._location = location
        self._digest = digest

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Index the files added since the last call, processing each exactly once."""
        parent, _, name = self._source.rstrip("/").rpartition("/")
        # Use a glob pattern so that the source can also be a single file.
        source_reader = create_file_reader(self._spark, files_per_batch).schema(
            "doc_id bigint, text string"
        )
        hashed_docs = source_reader.parquet(f"{parent}/{{{name}}}").select(
            self._digest(_normalize_text()).alias("digest"), "doc_id", _row_locator()
        )
        self._run(
            "digesting",
            hashed_docs.writeStream.format("parquet").options(path=self._arrivals),
        )

        digest_reader = create_file_reader(self._spark, files_per_batch).schema(
            _INPUT_SCHEMA
        )
        changelog_writer = _aggregate_duplicates(
            digest_reader.parquet(self._arrivals), "digest"
        ).writeStream
        folders.make_folder(self._spark, self._changes)
        with overridden(self._spark, STATE_STORE_CONF):
            self._run(
                "registering",
                changelog_writer.outputMode("update").foreachBatch(self._log_changes),
            )

    def decisions(self) -> DataFrame:
        """Return each indexed row's ``doc_id``, ``locator``, ``digest`` and duplicate group.

        ``copies`` is the group size, and ``keeper`` holds the canonical row's id and locator.
        """
        hashed_docs = self._spark.read.schema(_INPUT_SCHEMA).parquet(self._arrivals)
        changelog = self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._changes)
        # State values never decrease, so the maximum is the latest version.
        duplicate_groups = materialize(
            changelog.filter(col("copies") > 1)
            .groupBy("digest")
            .agg(F.max("keeper").alias("keeper"), F.max("copies").alias("copies"))
        )
        joined = materialize(
            lookup_join(hashed_docs, duplicate_groups, ["digest"], "left")
        )
        singleton_columns = {
            "keeper": struct("doc_id", "locator"),
            "copies": lit(1).cast("long"),
        }
        unique_docs = joined.filter(col("copies").isNull()).withColumns(
            singleton_columns
        )
        return unique_docs.unionByName(
            self._confirmed(joined.filter(col("copies").isNotNull()))
        )

    @property
    def _arrivals(self) -> str:
        return f"{self._location}/arrivals"

    @property
    def _changes(self) -> str:
        return f"{self._location}/changes"

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_path = f"{self._location}/progress/{name}"
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        ).awaitTermination()

    def _log_changes(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Replaying a batch is safe: it appends the same versions, leaving each maximum unchanged.
        batch_df.write.mode("append").parquet(self._changes)

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates against their canonical rows, regrouping by text on a hash collision."""
        source_df = self._spark.read.schema("text string").parquet(self._source)
        source_df = prefilter_by_keys(
            source_df.select(_row_locator(), "text"),
            candidates,
            ["locator"],
            candidates.count(),
        )
        texts = materialize(
            candidates.join(source_df, "locator").withColumn("text", _normalize_text())
        )

        canonical_texts = texts.filter(_is_canonical_row()).select(
            "digest", col("text").alias("kept_text")
        )
        text_pairs = lookup_join(
            texts.select("digest", "text"), canonical_texts, ["digest"]
        )
        if not text_pairs.filter(col("text") != col("kept_text")).count():
            return candidates
        groups = _aggregate_duplicates(texts, "text")
        return lookup_join(texts.drop("keeper", "copies"), groups, ["text"]).drop(
            "text"
        )


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Rows are streamed through a new :class:`DuplicateIndex`, which defines text equality and selects
    canonical rows. If duplicates tie for the largest id, exactly one is kept. Columns other than
    ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
    """
    return _run_deduplication(docs.sparkSession, parquet_location(docs), digest).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        _is_canonical_row().alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns."""
    spark = docs.sparkSession
    source = parquet_location(docs)
    duplicates = materialize(
        _run_deduplication(spark, source, sha256)
        .filter(~_is_canonical_row())
        .select("locator")
    )
    source_df = spark.read.schema(docs.schema).parquet(source)
    rows = source_df.select(
        _row_locator(source_df.metadataColumn("_metadata")), struct("*").alias("row")
    )
    return lookup_join(rows, duplicates, ["locator"], "left_anti").select("row.*")


def _run_deduplication(
    spark: SparkSession, source: str, digest: Callable[[Column], Column]
) -> DataFrame:
    index = DuplicateIndex(spark, source, scratch_location(spark, "copies"), digest)
    index.catch_up()
    return index.decisions()


def _aggregate_duplicates(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.max(struct("doc_id", "locator")).alias("keeper"), count("*").alias("copies")
    )


def _is_canonical_row() -> Column:
    return col("locator") == col("keeper.locator")


def _normalize_text() -> Column:
    return ascii_lower(null_to_empty("text"))


def _row_locator(metadata: Column | None = None) -> Column:
    metadata = col("_metadata") if metadata is None else metadata
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return locator.alias("locator")
