"""Builders for small test inputs. All names and values are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec
from playmart.sources import dataset

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_CAMEL_CASE_KEYS = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)

LOG_KEYS = {name: name for name in STAGING_EVENTS.columns} | {
    k.lower(): k for k in _CAMEL_CASE_KEYS
}
JSON_PATHS = [f"$['{key}']" for key in LOG_KEYS.values()]


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    since_epoch = dt.datetime.fromisoformat(timestamp) - dt.datetime(1970, 1, 1)
    return since_epoch // dt.timedelta(milliseconds=1)


def make_event(**overrides: object) -> dict:
    """Build a play event for the default :func:`song`, with optional column overrides."""
    return {
        "artist": "Ann",
        "auth": "Logged In",
        "firstname": "Uma",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Vale",
        "length": 100.5,
        "level": "free",
        "location": "Town, AA",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.7e12,
        "sessionid": 1,
        "song": "One",
        "status": 200,
        "ts": to_epoch_ms("2024-12-01 12:00:00"),
        "useragent": "Player/1",
        "userid": 1,
        **overrides,
    }


def song(**overrides: object) -> dict:
    """Build a song catalogue record, with optional column overrides."""
    return {
        "song_id": "S1",
        "artist_id": "A1",
        "artist_latitude": None,
        "artist_longitude": None,
        "artist_location": "",
        "artist_name": "Ann",
        "duration": 100.5,
        "num_songs": 1,
        "title": "One",
        "year": 0,
        **overrides,
    }


def log_line(row: dict) -> str:
    """Serialize an event as a JSON line in the service's log format."""
    return json.dumps({LOG_KEYS[name]: value for name, value in row.items()})


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def table(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and types."""
    return make_df(
        spark, TableSpec("rows", columns), (dict(zip(columns, row)) for row in rows)
    )


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, STAGING_EVENTS, rows)


def songs(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, STAGING_SONGS, rows)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each dataset table to ``folder`` as Parquet, skipping any that already exist.

    Omitted tables are written empty, except ``log_jsonpaths``, which defaults to ``JSON_PATHS``.
    """
    json_path_rows = [
        {"column_no": n, "json_path": path}
        for n, path in enumerate(JSON_PATHS, start=1)
    ]
    tables = {"log_jsonpaths": json_path_rows[::-1], **tables}
    for spec in dataset.TABLES:
        path = folder / f"{spec.name}.parquet"
        if not path.exists():
            pq.write_table(make_arrow_table(spec, tables.get(spec.name, [])), path)
    return str(folder)
