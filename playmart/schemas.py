"""Definitions of the two staging tables and the five star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: The table name, also used as its folder name.
        columns: Column names and their Spark SQL types, in table order.
        required: NOT NULL columns, enforced on insert.
        primary_key: The declared primary key. Violations are reported, but it is not enforced.
        identity: A column populated with consecutive ids on insert.
        distribution_key: The bucketing column in the co-located layout.
        sort_key: The column that the table's files are sorted by.
        dated_by: A date or timestamp column. If set, the table is partitioned by month and
            clustered by day, so incremental jobs read only the affected days.
        partition_by: The partition columns of a table that is overwritten per partition.
        updated_by: The upsert key of a keyed table. Loads replace rows with matching values.
        bookkeeping: Whether the table tracks processing state for the seven main tables, and is
            therefore reset along with them.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    primary_key: str | None = None
    identity: str | None = None
    distribution_key: str | None = None
    sort_key: str | None = None
    dated_by: str | None = None
    partition_by: tuple[str, ...] = ()
    updated_by: str | None = None
    bookkeeping: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def supplied_columns(self) -> list[str]:
        """The columns an insert must supply: all except the identity column."""
        return [name for name in self.columns if name != self.identity]

    @property
    def checked_columns(self) -> list[str]:
        """The required columns, excluding the identity column."""
        return [name for name in self.required if name != self.identity]


STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "sessionid": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    },
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "song_id": "string",
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "duration": "double",
        "num_songs": "int",
        "title": "string",
        "year": "int",
    },
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    required=(
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
    ),
    primary_key="songplay_id",
    identity="songplay_id",
    distribution_key="artist_id",
    sort_key="songplay_id",
    dated_by="start_time",
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id",),
    primary_key="user_id",
    sort_key="user_id",
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    required=("song_id", "title", "artist_id", "year", "duration"),
    primary_key="song_id",
    sort_key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    required=("artist_id",),
    primary_key="artist_id",
    distribution_key="artist_id",
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    required=("start_time",),
    primary_key="start_time",
    sort_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
# Each foreign key in the fact table has the same name as its dimension's primary key.
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSIONS)
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)
