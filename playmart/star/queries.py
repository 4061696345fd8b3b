"""Jobs that build and query the star schema from a data directory.

Jobs that store tables write to ``location``, or to scratch space if it is omitted. Loads are
idempotent per table and ``load`` name: a rerun only reads the table back, so use a new name for
new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from playmart.sources.dataset import Dataset
from playmart.star import questions
from playmart.star.filling import StarLoad
from playmart.star.layout import StarLayout
from playmart.star.reading import StarReader
from playmart.star.rows import CLIENT_COLUMNS
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse


def build_songplays(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load the fact table with the distinct plays that match a song, assigning surrogate keys."""
    return _build_star_table(spark, data_dir, location, load, SONGPLAYS)


def build_users(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load the user dimension with every name and level recorded in each user's play events."""
    return _build_star_table(spark, data_dir, location, load, USERS)


def build_songs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load the song dimension with the distinct song records that have all required values."""
    return _build_star_table(spark, data_dir, location, load, SONGS)


def build_artists(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load the artist dimension with every name and location recorded for each artist."""
    return _build_star_table(spark, data_dir, location, load, ARTISTS)


def build_time(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load: str = INITIAL_LOAD,
) -> DataFrame:
    """Load the time dimension with the calendar parts of the stored facts' start times."""
    return _build_star_table(spark, data_dir, location, load, TIME)


def write_star_layout(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the star schema co-located by artist and return the join size for each artist."""
    tables = StarReader(spark, data_dir).tables()
    return StarLayout.write(Warehouse(spark, location), tables).join_sizes()


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the two staging tables and the five star schema tables."""
    reader = StarReader(spark, data_dir)
    staging_tables = {
        spec.name: df for spec, df in zip(STAGING_TABLES, reader.data.staging())
    }
    return questions.row_counts(
        staging_tables | reader.tables(without=(*CLIENT_COLUMNS, SONGPLAYS.identity))
    )


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user dimension rows per subscription level."""
    return questions.users_by_level(StarReader(spark, data_dir).users())


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eight most played artist names."""
    reader = StarReader(spark, data_dir)
    return questions.top_artists(reader.facts(), reader.artists())


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eight most played song titles."""
    reader = StarReader(spark, data_dir)
    return questions.top_songs(reader.facts(), reader.songs())


def _build_star_table(
    spark: SparkSession, data_dir: str, location: str | None, load: str, spec: TableSpec
) -> DataFrame:
    staging_tables = Dataset(spark, data_dir).staging()
    return StarLoad(Warehouse(spark, location), *staging_tables, load).fill(spec).read()
