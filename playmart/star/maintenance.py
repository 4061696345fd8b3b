"""Bucketing and compaction for the warehouse's star schema tables.

Once a warehouse is bucketed, every job writes facts and artists with the same bucketing on
``artist_id``. The two tables can then be joined without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from playmart.operators.relational import count_by
from playmart.runtime.concurrency import map_concurrently
from playmart.schemas import ARTISTS, SONGPLAYS, STAR_TABLES, TableSpec
from playmart.star import questions
from playmart.storage.tables import Table
from playmart.storage.warehouse import Warehouse, to_sql_literal

# Buckets exceeding this multiple of the mean fact count are skewed and are split across tasks.
BUCKET_SKEW_FACTOR = 2


def distribute_star(warehouse: Warehouse, buckets: int) -> None:
    """Set the bucket count of facts and artists, for both existing rows and future loads."""
    if buckets < 1:
        raise ValueError(f"a table needs at least one bucket, not {buckets}")
    for spec in (SONGPLAYS, ARTISTS):
        table = warehouse.table(spec)
        if table.buckets() != buckets:
            with warehouse.replacing(spec) as folder:
                table.copy_compacted(folder, buckets)


def compact_star(warehouse: Warehouse) -> list[str]:
    """Compact each star schema table and return the superseded folders that remain.

    Each table is replaced atomically, or skipped if already compact. Rows, ids, quarantined
    records, layout and load names are preserved, so replaying a load remains idempotent.
    """

    def compact_table(spec: TableSpec) -> list[str]:
        table = warehouse.table(spec)
        if not table.is_compact():
            with warehouse.replacing(spec) as folder:
                table.copy_compacted(folder)
        return warehouse.superseded_folders(spec)

    return [
        path
        for paths in map_concurrently(warehouse.spark, compact_table, STAR_TABLES)
        for path in paths
    ]


def is_distributed(warehouse: Warehouse) -> bool:
    """Return whether facts and artists are both bucketed with the same bucket count."""
    buckets = warehouse.table(SONGPLAYS).buckets()
    return buckets is not None and buckets == warehouse.table(ARTISTS).buckets()


def colocated_plays_with_artists(warehouse: Warehouse) -> DataFrame:
    """Join a bucketed warehouse's facts to all matching artist rows using a bucketed join.

    Skewed buckets, such as those containing a hot artist, are read in size-based splits instead.
    """
    table = warehouse.table(SONGPLAYS)
    facts = table.read_with_position()
    bucket_id = _extract_bucket_id("data_file")
    skewed_buckets = _find_skewed_buckets(table)

    colocated_facts = _read_bucketed_table(warehouse, SONGPLAYS).filter(
        ~_extract_bucket_id("_metadata.file_path").isin(skewed_buckets)
    )
    artists = _read_bucketed_table(warehouse, ARTISTS).withColumnsRenamed(
        questions.ARTIST_COLUMN_ALIASES
    )
    joined_df = colocated_facts.join(artists, SONGPLAYS.distribution_key)
    skewed_facts = facts.filter(bucket_id.isin(skewed_buckets)).select(
        *SONGPLAYS.columns
    )
    return questions.plays_with_artists(
        skewed_facts, warehouse.table(ARTISTS).read()
    ).unionByName(joined_df)


def facts_with_file_positions_and_artist_counts(warehouse: Warehouse) -> DataFrame:
    """Return a bucketed warehouse's facts with ``artist_rows``, ``data_file`` and ``row_in_file``.

    Artist row counts are computed and joined per bucket, except for skewed buckets.
    """
    table = warehouse.table(SONGPLAYS)
    join_key = SONGPLAYS.distribution_key
    skewed_buckets = _find_skewed_buckets(table)
    is_skewed = _extract_bucket_id("data_file").isin(skewed_buckets)
    position_exprs = (
        "_metadata.file_path AS data_file",
        "_metadata.row_index AS row_in_file",
    )
    colocated_facts = (
        _read_bucketed_table(warehouse, SONGPLAYS)
        .selectExpr("*", *position_exprs)
        .filter(~is_skewed)
    )
    artist_counts = count_by(
        _read_bucketed_table(warehouse, ARTISTS), join_key, name="artist_rows"
    )
    # Use a hash join to avoid sorting the facts by artist.
    joined_df = colocated_facts.join(
        artist_counts.hint("shuffle_hash"), join_key, "left"
    ).fillna(0, "artist_rows")
    if skewed_buckets:
        skewed_facts = table.read_with_position().filter(is_skewed)
        dimensions = {"artist_rows": (warehouse.table(ARTISTS).read(), join_key)}
        joined_df = joined_df.unionByName(
            questions.with_dimension_row_counts(skewed_facts, dimensions)
        )
    return joined_df.select(
        *SONGPLAYS.columns, "artist_rows", "data_file", "row_in_file"
    )


def _find_skewed_buckets(table: Table) -> list[str]:
    rows_per_file = table.read_with_position().groupBy("data_file").count()
    # Collects at most one row per bucket to the driver.
    bucket_sizes = dict(
        rows_per_file.groupBy(_extract_bucket_id("data_file")).sum("count").collect()
    )
    threshold = BUCKET_SKEW_FACTOR * sum(bucket_sizes.values()) / table.buckets()
    return [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]


def _extract_bucket_id(path_column: str) -> Column:
    """Extract the bucket id that Spark appends to a file name."""
    return regexp_extract(path_column, r"_(\d+)\.[^/]*$", 1)


def _read_bucketed_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a table's committed loads through a catalog entry that declares its bucketing."""
    spark = warehouse.spark
    table = warehouse.table(spec)
    version = table.folder.rpartition("/")[2].replace(".", "_")
    table_name = f"{warehouse.database}.{version}_in_{table.buckets()}_buckets"
    warehouse.create_database()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.ddl}) "
        "USING parquet OPTIONS (recursiveFileLookup 'true') "
        f"CLUSTERED BY ({spec.distribution_key}) INTO {table.buckets()} BUCKETS "
        f"LOCATION {to_sql_literal(table.folder)}"
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
