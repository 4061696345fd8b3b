"""The warehouse: a root folder of tables and the catalog database that exposes them to Spark SQL."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from playmart.operators.relational import union_by_name
from playmart.runtime import folders
from playmart.runtime.scratch import scratch_location
from playmart.schemas import WAREHOUSE_TABLES, TableSpec
from playmart.storage.partitioned import PartitionedTable
from playmart.storage.tables import KeyedTable, SnapshotTable, Table

logger = logging.getLogger(__name__)

# Spark does not preserve NOT NULL on Parquet tables, so the catalog stores it as a column comment.
_REQUIRED = "required"
_RESETS = "resets"


class Warehouse:
    """The tables under ``location``, which defaults to a temporary folder in scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = folders.qualify_path(
            spark, location or scratch_location(spark, "warehouse")
        )
        self.database = (
            f"playmart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Open an append-only table."""
        return Table(self.spark, self._table_folder(spec), spec)

    def snapshot(self, spec: TableSpec) -> SnapshotTable:
        """Open a table that is fully replaced by each load."""
        return SnapshotTable(self.spark, self._table_folder(spec), spec)

    def keyed(self, spec: TableSpec) -> KeyedTable:
        """Open a table where each load upserts by key."""
        return KeyedTable(self.spark, self._table_folder(spec), spec)

    def partitioned(self, spec: TableSpec) -> PartitionedTable:
        """Open a table that uses dynamic partition overwrite."""
        return PartitionedTable(self.spark, self._table_folder(spec), spec)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a new version of a result table and read it back."""
        table = self.snapshot(TableSpec(name, dict(df.dtypes)))
        table.commit(f"version-{table.next_load_no()}", df)
        return table.read()

    def read_tables(
        self, specs: Sequence[TableSpec] = WAREHOUSE_TABLES
    ) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, each with the data committed at call time."""
        return {spec.name: self.table(spec).read() for spec in specs}

    def folder(self, name: str) -> str:
        """Return the current folder of the named table."""
        return self._folder_of(name, self._generation(name))

    def bookkeeping_folder(self, name: str) -> str:
        """Return a folder for job state, such as checkpoints. The path changes on every reset."""
        reset_count = self.reset_count()
        return (
            f"{self.location}/{_RESETS}/{reset_count}/{name}"
            if reset_count
            else self.folder(name)
        )

    def reset_count(self) -> int:
        """Return the number of times the main tables have been reset."""
        reset_numbers = folders.list_child_names(
            self.spark, f"{self.location}/{_RESETS}", "[0-9]*"
        )
        return max(map(int, reset_numbers), default=0)

    def catalog_name(self, spec: TableSpec) -> str:
        """Return the table's qualified name in Spark SQL."""
        return f"{self.database}.`{spec.name}`"

    def create_database(self) -> None:
        """Create the warehouse database in the session catalog if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.location)}"
        )

    def create_tables(self) -> None:
        """Register any main tables missing from the catalog, preserving existing data."""
        self.create_database()
        for spec in WAREHOUSE_TABLES:
            self._create_table(spec, self._generation(spec.name))

    def reset(self) -> list[str]:
        """Drop the seven main tables, recreate them empty and return any orphaned folders.

        Other tables are unaffected, but jobs that write to the main tables lose their progress. The
        catalog deletes managed tables, and this process deletes the loads it wrote. Files written
        by another process without a shared metastore are never deleted here. Instead, the table is
        recreated in a new folder, and the old folder is returned for its owner to clean up.
        """
        self.create_database()
        orphaned_folders = []
        for spec in WAREHOUSE_TABLES:
            self._discard_own_contents(self.folder(spec.name))
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(spec)}")
            generation = self._generation(spec.name)
            folder = self._folder_of(spec.name, generation)
            if folders.list_child_names(self.spark, folder):
                logger.warning("%s is no longer part of the warehouse", folder)
                orphaned_folders.append(folder)
                generation += 1
                folders.make_folder(self.spark, self._folder_of(spec.name, generation))
            self._create_table(spec, generation)
        folders.make_folder(
            self.spark, f"{self.location}/{_RESETS}/{self.reset_count() + 1}"
        )
        return orphaned_folders

    @contextmanager
    def replacing(self, spec: TableSpec) -> Iterator[str]:
        """Yield a temporary folder for rewriting a table, then swap it in with a single rename.

        Loads that this process wrote to the old folder are deleted. Any others are left in place
        and reported by :meth:`superseded_folders`.
        """
        old_table = self.table(spec)
        generation = self._generation(spec.name) + 1
        folder = self._folder_of(spec.name, generation)
        with folders.hidden_draft(self.spark, self.location) as temp_folder:
            yield temp_folder
            child_names = folders.list_child_names(self.spark, temp_folder)
            folders.publish(self.spark, temp_folder, folder)
        for name in child_names:
            folders.register_owned_folder(f"{folder}/{name}")
        if self.spark.catalog.tableExists(self.catalog_name(spec)):
            self._point_catalog_at(spec, generation)
        self._discard_own_contents(old_table.folder)
        if old_table.loads():
            logger.warning("%s is no longer part of the warehouse", old_table.folder)

    def superseded_folders(self, spec: TableSpec) -> list[str]:
        """Return the load folders left behind by earlier resets or rewrites of the table."""
        return [
            load.folder
            for generation in range(1, self._generation(spec.name))
            for load in Table(
                self.spark, self._folder_of(spec.name, generation), spec
            ).loads()
        ]

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement that can reference the main tables by their unqualified names."""
        self.create_tables()
        catalog = self.spark.catalog
        for spec in WAREHOUSE_TABLES:
            catalog.refreshTable(self.catalog_name(spec))
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def describe(self) -> DataFrame:
        """Return catalog metadata for the main tables, one row per column, with table row counts."""
        return union_by_name(map(self._describe_table, WAREHOUSE_TABLES))

    def _describe_table(self, spec: TableSpec) -> DataFrame:
        self.spark.catalog.refreshTable(self.catalog_name(spec))
        table_df = self.spark.table(self.catalog_name(spec))
        column_structs = [
            struct(
                lit(spec.name).alias("table_name"),
                lit(column_no).alias("column_no"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.metadata.get("comment") == _REQUIRED).alias("required"),
            )
            for column_no, field in enumerate(table_df.schema, start=1)
        ]
        count_df = table_df.agg(count("*").alias("row_count"))
        return count_df.select(inline(array(*column_structs)), "row_count")

    def _create_table(self, spec: TableSpec, generation: int) -> None:
        columns_ddl = ", ".join(
            f"`{name}` {data_type}"
            + (f" COMMENT '{_REQUIRED}'" if name in spec.required else "")
            for name, data_type in spec.columns.items()
        )
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name(spec)} ({columns_ddl}) "
            "USING parquet OPTIONS (recursiveFileLookup 'true')"
        )
        folder = self._folder_of(spec.name, generation)
        if generation > 1 or folders.list_child_names(self.spark, folder):
            statement += f" LOCATION {to_sql_literal(folder)}"
        self.spark.sql(statement)
        if generation > 1:
            self._point_catalog_at(spec, generation)

    def _discard_own_contents(self, folder: str) -> None:
        for name in folders.list_child_names(self.spark, folder):
            folders.delete_if_owned(self.spark, f"{folder}/{name}")

    def _point_catalog_at(self, spec: TableSpec, generation: int) -> None:
        location_literal = to_sql_literal(self._folder_of(spec.name, generation))
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name(spec)} SET LOCATION {location_literal}"
        )

    def _table_folder(self, spec: TableSpec) -> str:
        return (
            self.bookkeeping_folder(spec.name)
            if spec.bookkeeping
            else self.folder(spec.name)
        )

    def _generation(self, name: str) -> int:
        """Return the highest ``n`` among ``<name>.<n>`` folders from resets or rewrites, or 1."""
        generation_folders = folders.list_child_names(
            self.spark, self.location, f"{name}.*"
        )
        suffixes = (folder.removeprefix(f"{name}.") for folder in generation_folders)
        return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=1)

    def _folder_of(self, name: str, generation: int) -> str:
        return f"{self.location}/{name}" + (f".{generation}" if generation > 1 else "")


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
