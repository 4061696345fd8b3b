"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(query: str, data_dir: str) -> list[tuple]:
    """Run ``query`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``query``.

    The surrogate key ``songplay_id`` is checked separately: it must cover 0 to n - 1 in any order.
    """
    sql_schema = run_sql(f"DESCRIBE {query}", data_dir)
    expected_dtypes = [
        (name, SPARK_TYPES.get(sql_type, sql_type)) for name, sql_type, *_ in sql_schema
    ]
    assert df.drop("songplay_id").dtypes == expected_dtypes

    rows = df.collect()
    if "songplay_id" in df.columns:
        assert sorted(row.songplay_id for row in rows) == list(range(len(rows)))
    column_indices = [df.columns.index(name) for name, _ in expected_dtypes]
    actual_rows = [[row[index] for index in column_indices] for row in rows]
    assert_same_rows(actual_rows, run_sql(query, data_dir))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows, including duplicates, match in any order within float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-15)
    return got == wanted
