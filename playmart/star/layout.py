"""A read-optimised copy of the star schema, laid out by its distribution and sort keys.

Facts and artists are bucketed identically by ``artist_id``, so joins and aggregations on it need
no shuffle. However, each bucket is read by a single task, so a hot artist would cause skew. Facts
for hot artists are therefore stored in a separate partition, which is read in size-based splits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from playmart.operators.joins import SALT_COUNT_COLUMN, HotKeys
from playmart.operators.relational import count_by, literal_rows
from playmart.runtime import folders
from playmart.runtime.concurrency import map_concurrently
from playmart.schemas import ARTISTS, SONGPLAYS, STAR_TABLES, TableSpec
from playmart.star.questions import ARTIST_COLUMN_ALIASES, plays_with_artists
from playmart.storage.warehouse import Warehouse, to_sql_literal

FACTS_PER_BUCKET = 8_000_000
MIN_BUCKETS = 8
# Spark's default maximum number of buckets per table.
MAX_BUCKETS = 100_000

# Single-row manifest committed after all five tables. It records the completed copy, its bucket
# count and, if it was built from the warehouse's own star schema, the source version.
LAYOUT = TableSpec(
    "star_layout", {"copy_no": "int", "buckets": "int", "star_version": "string"}
)

_COPIES_FOLDER = "star_copies"
_DISTRIBUTION_KEY = SONGPLAYS.distribution_key
_HOT_ARTIST_COLUMN = "hit_artist"


class StarLayout:
    """A read-optimised copy of the star schema, registered in the session catalog."""

    def __init__(self, warehouse: Warehouse, copy_no: int, buckets: int) -> None:
        self.spark = warehouse.spark
        self.folder = f"{warehouse.folder(_COPIES_FOLDER)}/{copy_no}"
        self.buckets = buckets
        self._name_prefix = f"{warehouse.database}.layout{copy_no}_"
        warehouse.create_database()

    @classmethod
    def write(
        cls,
        warehouse: Warehouse,
        tables: Mapping[str, DataFrame] | None = None,
        buckets: int | None = None,
    ) -> StarLayout:
        """Write a new copy of the five ``tables``, defaulting to those in the warehouse.

        The default bucket count scales with the number of fact rows.
        """
        version = "" if tables else _star_version(warehouse)
        tables = tables or warehouse.read_tables(STAR_TABLES)
        if buckets is None:
            buckets = choose_bucket_count(tables[SONGPLAYS.name].count())
        spark = warehouse.spark
        copy_names = folders.list_child_names(spark, warehouse.folder(_COPIES_FOLDER))
        copy_no = (
            max((int(name) for name in copy_names if name.isdigit()), default=0) + 1
        )
        layout = cls(warehouse, copy_no, buckets)
        map_concurrently(
            spark, lambda spec: layout._store(spec, tables[spec.name]), STAR_TABLES
        )
        manifest = literal_rows(
            spark, [(copy_no, buckets, version)], list(LAYOUT.columns)
        )
        warehouse.snapshot(LAYOUT).commit(f"copy-{copy_no}", manifest)
        return layout

    @classmethod
    def open(cls, warehouse: Warehouse) -> StarLayout:
        """Open the latest complete copy, which may have been written by another session."""
        manifest = warehouse.snapshot(LAYOUT).read().first()
        if manifest is None:
            raise FileNotFoundError(
                f"no star layout has been written to {warehouse.location}"
            )
        layout = cls(warehouse, manifest.copy_no, manifest.buckets)
        for spec in STAR_TABLES:
            layout._declare(spec)
        layout.spark.catalog.recoverPartitions(layout.catalog_name(SONGPLAYS))
        return layout

    @classmethod
    def current(cls, warehouse: Warehouse) -> StarLayout | None:
        """Return the latest copy if it is up to date with the warehouse, otherwise ``None``."""
        manifest_table = warehouse.snapshot(LAYOUT)
        if (
            manifest_table.loads()
            and manifest_table.read().first().star_version == _star_version(warehouse)
        ):
            return cls.open(warehouse)
        return None

    def catalog_name(self, spec: TableSpec) -> str:
        """Return the table's fully qualified Spark SQL name."""
        return self._name_prefix + spec.name

    def read(self, spec: TableSpec) -> DataFrame:
        """Read one of the five tables, allowing a hot artist's facts to be split across tasks."""
        if spec is SONGPLAYS:
            colocated_facts, hot_facts = self.facts()
            return colocated_facts.unionByName(hot_facts)
        return self.spark.table(self.catalog_name(spec)).select(*spec.columns)

    def plays_with_artists(self) -> DataFrame:
        """Join facts to all matching artist rows. Only facts for hot artists may be shuffled."""
        colocated_facts, hot_facts = self.facts()
        artists = self.read(ARTISTS)
        joined_df = colocated_facts.join(
            artists.withColumnsRenamed(ARTIST_COLUMN_ALIASES), _DISTRIBUTION_KEY
        )
        return plays_with_artists(hot_facts, artists).unionByName(joined_df)

    def join_sizes(self) -> DataFrame:
        """Return the dimension, fact and join output row counts for each artist id."""
        colocated_facts, hot_facts = self.facts()
        counts = (
            count_by(self.read(ARTISTS), _DISTRIBUTION_KEY, name="artist_rows")
            .join(
                count_by(colocated_facts, _DISTRIBUTION_KEY, name="colocated_plays"),
                _DISTRIBUTION_KEY,
                "left",
            )
            .join(
                count_by(hot_facts, _DISTRIBUTION_KEY, name="hit_plays"),
                _DISTRIBUTION_KEY,
                "left",
            )
        )
        play_count = coalesce("colocated_plays", "hit_plays", lit(0))
        joined_row_count = (col("artist_rows") * play_count).alias("joined_rows")
        return counts.select(
            _DISTRIBUTION_KEY,
            "artist_rows",
            play_count.alias("plays"),
            joined_row_count,
        )

    def facts(self) -> tuple[DataFrame, DataFrame]:
        """Return a bucketed scan of regular facts and a plain file scan of hot-artist facts."""
        bucketed_df = self.spark.table(self.catalog_name(SONGPLAYS))
        parquet_df = self.spark.read.schema(bucketed_df.schema).parquet(
            f"{self.folder}/{SONGPLAYS.name}"
        )
        return bucketed_df.filter(~col(_HOT_ARTIST_COLUMN)).drop(
            _HOT_ARTIST_COLUMN
        ), parquet_df.filter(col(_HOT_ARTIST_COLUMN)).drop(_HOT_ARTIST_COLUMN)

    def _declare(self, spec: TableSpec) -> None:
        clauses = ["USING parquet"]
        if spec is SONGPLAYS:
            clauses.append(f"PARTITIONED BY ({_HOT_ARTIST_COLUMN} boolean)")
        if spec.distribution_key:
            clauses.append(
                f"CLUSTERED BY ({spec.distribution_key}) "
                f"SORTED BY ({spec.sort_key or spec.distribution_key}) INTO {self.buckets} BUCKETS"
            )
        clauses.append("LOCATION " + to_sql_literal(f"{self.folder}/{spec.name}"))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name(spec)} ({spec.ddl}) {' '.join(clauses)}"
        )

    def _store(self, spec: TableSpec, df: DataFrame) -> None:
        folders.make_folder(self.spark, f"{self.folder}/{spec.name}")
        self._declare(spec)
        df = df.select(*spec.columns)
        if spec is SONGPLAYS:
            marked_df = HotKeys(df, [_DISTRIBUTION_KEY], pieces=2 * self.buckets).mark(
                df
            )
            salt = pmod(col(SONGPLAYS.identity), col(SALT_COUNT_COLUMN))
            salted_df = marked_df.withColumns(
                {_HOT_ARTIST_COLUMN: col(SALT_COUNT_COLUMN) > 1, "_piece": salt}
            ).drop(SALT_COUNT_COLUMN)
            output_df = self._gather_buckets(
                salted_df, _HOT_ARTIST_COLUMN, "_piece"
            ).drop("_piece")
        elif spec.distribution_key:
            output_df = self._gather_buckets(df)
        else:
            # Break ties on the other columns so rows with the same sort key can span files.
            output_df = df.orderBy(spec.sort_key, *df.drop(spec.sort_key).columns)
        output_df.write.insertInto(self.catalog_name(spec))

    def _gather_buckets(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Rebalance by bucket and ``extra_keys`` to avoid writing one file per task per bucket."""
        bucket_id = pmod(F.hash(_DISTRIBUTION_KEY), lit(self.buckets))
        rebalanced_df = df.withColumn("_bucket", bucket_id).hint(
            "rebalance", "_bucket", *extra_keys
        )
        return rebalanced_df.drop("_bucket")


def choose_bucket_count(fact_count: int) -> int:
    """Return the bucket count for ``fact_count`` rows, clamped to the allowed range."""
    return min(max(math.ceil(fact_count / FACTS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)


def _star_version(warehouse: Warehouse) -> str:
    """Return a checksum that changes on every load, rewrite or reset of the star schema tables."""
    loads = (load for spec in STAR_TABLES for load in warehouse.table(spec).loads())
    load_paths = [load.folder.removeprefix(warehouse.location) for load in loads]
    return hashlib.sha256(
        f"{warehouse.reset_count()} {load_paths}".encode()
    ).hexdigest()
