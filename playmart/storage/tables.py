"""Parquet tables updated through atomic, named loads.

Each load is a ``load=<number>-<name>`` folder. It is written under a hidden name and then renamed,
so the folder serves as both the data and a durable commit marker. Jobs check
:meth:`Table.has_load` to make restarts and replays idempotent. Concurrent writes to the same table
are not supported.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_replace,
    substring_index,
    trunc,
)

from playmart.operators.joins import enrich, lookup_join
from playmart.runtime import folders
from playmart.runtime.scratch import materialize
from playmart.schemas import TableSpec

# Conventional name for a table's first load.
INITIAL_LOAD = "initial"
# Name prefix for loads committed by streaming jobs.
STREAM_LOAD_PREFIX = "stream-"
# A keyed table is compacted into a full snapshot once readers have to merge this many loads.
LOADS_PER_COMPACTION = 16

_LOAD_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_LOAD_FOLDER_RE = re.compile(rf"load=(\d+)-({_LOAD_NAME_PATTERN})")
_QUARANTINE_PATH = "_quarantine/rows"
_MONTH_COLUMN = "filed_month"
_FULL_SNAPSHOT_MARKER = "_whole"
_BUCKETS_PREFIX = "_buckets-"
# A load with this prefix contains the rows of all earlier loads, each tagged with its source load.
_COMPACTED_PREFIX = "compacted."
_FIRST_LOAD_COLUMN = "first_load"


class Load(NamedTuple):
    """A committed load. Loads are numbered from 1 in commit order."""

    number: int
    name: str
    folder: str

    @property
    def label(self) -> str:
        """The ``<number>-<name>`` label used in the load's folder name."""
        return f"{self.number:06d}-{self.name}"


class Table:
    """An append-only table whose contents are the union of all its loads."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spark = spark
        self.folder = folder
        self.spec = spec

    @property
    def load_pattern(self) -> str:
        """A glob matching the committed loads, for reading the table as a streaming source."""
        return f"{self.folder}/load=*"

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        return self._matching("load=*")

    def has_load(self, name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return bool(self._named(name))

    def buckets(self) -> int | None:
        """Return the bucket count used by every load, or ``None`` if the table is not bucketed."""
        if self.spec.distribution_key is None:
            return None
        markers = folders.list_child_names(
            self.spark, self.folder, f"{_BUCKETS_PREFIX}*"
        )
        return int(markers[0].removeprefix(_BUCKETS_PREFIX)) if markers else None

    def commit(
        self, name: str, rows: DataFrame, quarantine: DataFrame | None = None
    ) -> None:
        """Commit ``rows`` and any quarantined rows as one load, resolving columns by name."""
        with folders.hidden_draft(self.spark, self.folder) as temp_folder:
            load_folder = self._new_load_folder(name)
            self._write(rows, temp_folder)
            self._publish(temp_folder, load_folder, quarantine)

    def commit_part(
        self,
        name: str,
        rows: DataFrame,
        partition: tuple[str, str],
        build_quarantine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Commit the ``rows`` that match ``partition``, a ``(column, value)`` pair.

        ``rows`` must already have the table's data types. They are computed and written only once,
        partitioned by that column, and the selected partition becomes the load. Before the commit,
        ``build_quarantine`` receives all written rows and either returns those to quarantine or
        raises to abort the load.
        """
        column, value = partition
        with folders.hidden_draft(self.spark, self.folder) as temp_folder:
            load_folder = self._new_load_folder(name)
            output_path = f"{temp_folder}/rows"
            partition_path = f"{temp_folder}/rows/{column}={value}"
            rows.write.partitionBy(column).parquet(output_path)
            quarantine = build_quarantine(
                self.spark.read.schema(rows.schema).parquet(output_path)
            )
            self._publish(partition_path, load_folder, quarantine)

    def copy_compacted(self, folder: str, buckets: int | None = None) -> None:
        """Write a compacted copy to a new ``folder``, keeping the current bucket count by default.

        The copy preserves all load names and each row's source load.
        """
        target = self._with_origins(folder)
        self._mark_copy(folder, buckets or self.buckets())
        if self.loads():
            rows = self._scan(self.loads()).withColumn(
                _FIRST_LOAD_COLUMN, _first_load_label()
            )
            if not (target.buckets() or self.spec.dated_by):
                rows = rows.hint("rebalance")
            target.commit(
                f"{_COMPACTED_PREFIX}{self.next_load_no()}",
                rows,
                self.read_quarantine(),
            )

    def copy_filtered(
        self,
        folder: str,
        keep: Callable[[DataFrame], DataFrame],
        quarantine: DataFrame | None,
    ) -> None:
        """Copy the rows returned by ``keep`` to a new ``folder``, preserving each row's load."""
        target = self._with_origins(folder)
        target._write_files(
            keep(self._scan(self.loads())), folder, self.buckets(), "load"
        )
        self._mark_copy(folder, self.buckets())
        if quarantine is not None:
            quarantine.hint("rebalance").write.parquet(
                f"{target.loads()[-1].folder}/{_QUARANTINE_PATH}"
            )

    def is_compact(self) -> bool:
        """Return whether all rows are stored in a single load."""
        loads = self.loads()
        return len(loads) <= 1 or loads[-1].name.startswith(_COMPACTED_PREFIX)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(self._current_loads()).select(*self.spec.columns)

    def read_load(self, name: str) -> DataFrame:
        """Read the rows of one load. The result is empty if the load is not committed."""
        return self.read_loads(self._named(name))

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the rows of the given loads, even if they have since been compacted."""
        min_load_no = min((load.number for load in loads), default=None)
        compacted = self._matching(f"load=*-{_COMPACTED_PREFIX}*")[-1:] if loads else []
        if not compacted or compacted[0].number < min_load_no:
            return self._scan(loads).select(*self.spec.columns)
        in_loads = _first_load_label().isin([load.label for load in loads])
        return (
            self._scan(sorted({*loads, *compacted}))
            .filter(in_loads)
            .select(*self.spec.columns)
        )

    def read_with_position(self) -> DataFrame:
        """Read the table with ``data_file`` and zero-based ``row_in_file`` columns appended."""
        return self._scan(self._current_loads(), positions=True).select(
            *self.spec.columns, "data_file", "row_in_file"
        )

    def read_with_load_no(self) -> DataFrame:
        """Read the table with each row's source load number as the first column."""
        load_no = (
            substring_index(_first_load_label(), "-", 1).cast("int").alias("load_no")
        )
        return self._scan(self._current_loads()).select(load_no, *self.spec.columns)

    def read_with_load_name(self) -> DataFrame:
        """Read the table with each row's source load name as the last column."""
        load_name = regexp_replace(_first_load_label(), r"^\d+-", "").alias("load_name")
        return self._scan(self._current_loads()).select(*self.spec.columns, load_name)

    def read_since(self, first_day: dt.date) -> DataFrame:
        """Read a date-partitioned table from ``first_day`` onward, pruning earlier data."""
        return self._scan_since(self._current_loads(), first_day).select(
            *self.spec.columns
        )

    def read_days(
        self, days: Collection[dt.date], except_load: str | None = None
    ) -> DataFrame:
        """Read the given days from a date-partitioned table, pruning all other months."""
        if not days:
            return self._scan([]).select(*self.spec.columns)
        in_months = col(_MONTH_COLUMN).isin(
            sorted({day.replace(day=1) for day in days})
        )
        loads = [load for load in self._current_loads() if load.name != except_load]
        rows = self._scan_since(loads, min(days)).filter(
            in_months & self._day().isin(sorted(days))
        )
        return rows.select(*self.spec.columns)

    def read_quarantine(self) -> DataFrame | None:
        """Read the quarantined rows of all loads, or return ``None`` if no load has a quarantine."""
        paths = [f"{load.folder}/{_QUARANTINE_PATH}" for load in self.loads()]
        paths = [path for path in paths if folders.list_child_names(self.spark, path)]
        return self.spark.read.parquet(*paths) if paths else None

    def next_load_no(self) -> int:
        """Return the number to assign to the next load."""
        return max((load.number for load in self.loads()), default=0) + 1

    def next_identity(self) -> int:
        """Return the next ID. IDs only increase, so the latest non-empty load has the maximum."""
        for load in reversed(self.loads()):
            max_id = self._scan([load]).agg(F.max(self.spec.identity)).first()[0]
            if max_id is not None:
                return max_id + 1
        return 0

    def _new_load_folder(self, name: str) -> str:
        if self.has_load(name):
            raise ValueError(f"{self.spec.name} already has a load called {name!r}")
        return f"{self.folder}/load={self.next_load_no():06d}-{name}"

    def _publish(
        self, temp_folder: str, load_folder: str, quarantine: DataFrame | None
    ) -> None:
        if quarantine is not None:
            quarantine.hint("rebalance").write.parquet(
                f"{temp_folder}/{_QUARANTINE_PATH}"
            )
        folders.publish(self.spark, temp_folder, load_folder)

    def _matching(self, pattern: str) -> list[Load]:
        names = folders.list_child_names(self.spark, self.folder, pattern)
        matches = filter(None, map(_LOAD_FOLDER_RE.fullmatch, names))
        return sorted(Load(int(m[1]), m[2], f"{self.folder}/{m[0]}") for m in matches)

    def _named(self, name: str) -> list[Load]:
        if not re.fullmatch(_LOAD_NAME_PATTERN, name):
            raise ValueError(
                f"a load name may hold letters, digits and '_.-', unlike {name!r}"
            )
        return [load for load in self._matching(f"load=*-{name}") if load.name == name]

    def _current_loads(self) -> list[Load]:
        return self.loads()

    def _day(self) -> Column:
        return col(self.spec.dated_by).cast("date")

    def _write(self, rows: DataFrame, folder: str) -> None:
        self._write_files(rows, folder, self.buckets())

    def _write_files(
        self, rows: DataFrame, folder: str, buckets: int | None, *partition_columns: str
    ) -> None:
        """Write ``rows`` in the table's layout, partitioned first by ``partition_columns``."""
        spec = self.spec
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in spec.columns.items()
        )
        rows = self._gathered(rows.selectExpr(*cast_exprs, *partition_columns), buckets)
        if spec.dated_by:
            rows = rows.withColumn(_MONTH_COLUMN, trunc(self._day(), "month"))
            partition_columns += (_MONTH_COLUMN,)
        sort_key = spec.sort_key or spec.distribution_key or spec.dated_by
        if not buckets:
            rows = (
                rows.sortWithinPartitions(*partition_columns, sort_key)
                if sort_key
                else rows
            )
            rows.write.parquet(folder, partitionBy=list(partition_columns))
            return
        # Spark supports bucketing only for catalog tables. Dropping an external one keeps its files.
        temp_table = f"playmart_draft_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(buckets, spec.distribution_key).sortBy(sort_key)
        try:
            writer.saveAsTable(
                temp_table, "parquet", partitionBy=list(partition_columns), path=folder
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _gathered(self, rows: DataFrame, buckets: int | None) -> DataFrame:
        """Co-locate rows by output file. Rebalancing splits groups too large for a single task."""
        spec = self.spec
        if buckets:
            keys = [pmod(F.hash(spec.distribution_key), lit(buckets))]
            keys += [trunc(self._day(), "month")] if spec.dated_by else []
        elif spec.dated_by:
            keys = [self._day()]
        else:
            return rows
        return (
            rows.withColumn("_group", F.hash(*keys))
            .hint("rebalance", "_group")
            .drop("_group")
        )

    def _mark_copy(self, folder: str, buckets: int | None) -> None:
        """Create the copy's bucket marker and a folder for every load, including empty ones."""
        markers = [f"{_BUCKETS_PREFIX}{buckets}"] if buckets else []
        for name in (*markers, *(f"load={load.label}" for load in self.loads())):
            folders.make_folder(self.spark, f"{folder}/{name}")

    def _with_origins(self, folder: str) -> Table:
        """Return a table at ``folder`` with this spec plus a column for each row's source load."""
        columns = {**self.spec.columns, _FIRST_LOAD_COLUMN: "string"}
        return Table(self.spark, folder, replace(self.spec, columns=columns))

    def _scan(self, loads: Sequence[Load], *, positions: bool = False) -> DataFrame:
        partition_columns = {"load": "string"} | (
            {_MONTH_COLUMN: "date"} if self.spec.dated_by else {}
        )
        columns = {
            **self.spec.columns,
            _FIRST_LOAD_COLUMN: "string",
            **partition_columns,
        }
        if not loads:
            columns |= (
                {"data_file": "string", "row_in_file": "bigint"} if positions else {}
            )
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(replace(self.spec, columns=columns).ddl)
        rows = reader.option("basePath", self.folder).parquet(
            *(load.folder for load in loads)
        )
        position_exprs = (
            "_metadata.file_path AS data_file",
            "_metadata.row_index AS row_in_file",
        )
        return rows.selectExpr("*", *position_exprs) if positions else rows

    def _scan_since(self, loads: Sequence[Load], first_day: dt.date) -> DataFrame:
        date_column = self.spec.dated_by
        start = lit(first_day).cast(self.spec.columns[date_column])
        in_range = (col(_MONTH_COLUMN) >= first_day.replace(day=1)) & (
            col(date_column) >= start
        )
        return self._scan(loads).filter(in_range)


class SnapshotTable(Table):
    """A table where each load is a full snapshot. Earlier versions remain readable."""

    def discard_own_versions(self, keep: int = 3) -> None:
        """Delete versions written by this process, except those among the latest ``keep``."""
        for load in self.loads()[: -max(keep, 1)]:
            folders.delete_if_owned(self.spark, load.folder)

    def _current_loads(self) -> list[Load]:
        return self.loads()[-1:]


class KeyedTable(Table):
    """A merge-on-read table where each load upserts changed keys, replacing all their rows.

    Periodically, a load also includes the unchanged keys and is marked as a full snapshot. Readers
    start from the latest snapshot. Earlier load names are retained, so replays remain idempotent.
    """

    def read(self) -> DataFrame:
        """Read the current contents, deduplicating only the changes since the last full snapshot."""
        loads = self._current_loads()
        snapshot_df = self._scan(loads[:1]).select(*self.spec.columns)
        if len(loads) <= 1:
            return snapshot_df
        changes_df = self._scan(loads[1:])
        key = self.spec.updated_by
        unchanged_df = lookup_join(
            snapshot_df, changes_df.select(key).distinct(), [key], "left_anti"
        )
        return self._newest(changes_df).unionByName(unchanged_df)

    def read_keys(self, wanted: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``wanted``, which must be unique."""
        key = self.spec.updated_by
        versions_df = self._scan(self._current_loads())
        return self._newest(
            lookup_join(versions_df, wanted.select(key), [key], "left_semi")
        )

    def discard_own_versions(self) -> None:
        """Delete superseded loads written by this process, retaining one compaction cycle."""
        for load in self.loads()[: -len(self._current_loads()) - LOADS_PER_COMPACTION]:
            folders.delete_if_owned(self.spark, load.folder)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        load_no = substring_index("load", "-", 1).cast("int")
        rank = F.rank().over(
            Window.partitionBy(self.spec.updated_by).orderBy(load_no.desc())
        )
        return (
            versions_df.withColumn("_age", rank)
            .filter("_age = 1")
            .select(*self.spec.columns)
        )

    def _current_loads(self) -> list[Load]:
        loads = self.loads()
        for index in range(len(loads) - 1, 0, -1):
            if folders.list_child_names(
                self.spark, loads[index].folder, _FULL_SNAPSHOT_MARKER
            ):
                return loads[index:]
        return loads

    def _write(self, rows: DataFrame, folder: str) -> None:
        if len(self._current_loads()) < LOADS_PER_COMPACTION:
            super()._write(rows, folder)
            return
        rows = materialize(rows.select(*self.spec.columns))
        key = self.spec.updated_by
        unchanged_df = enrich(
            self.read(), (rows.select(key).distinct(), [key]), how="left_anti"
        )
        super()._write(rows.unionByName(unchanged_df), folder)
        folders.make_folder(self.spark, f"{folder}/{_FULL_SNAPSHOT_MARKER}")


def _first_load_label() -> Column:
    """Return the label of the load that originally wrote a scanned row."""
    return coalesce(_FIRST_LOAD_COLUMN, "load")
