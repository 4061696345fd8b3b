"""Relational helpers shared by the star schema build and its reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from playmart.functions.hashes import row_fingerprint


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping`` and rename each to its mapped name."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is null."""
    return df.filter(col(key).isNotNull())


def select_with_fingerprint(df: DataFrame, selected_cols: Sequence[str]) -> DataFrame:
    """Select ``selected_cols`` and replace any other columns with a fingerprint.

    Distinct rows stay distinct, but shuffle at a fraction of the size.
    """
    other_cols = [name for name in df.columns if name not in selected_cols]
    return df.select(*selected_cols, *row_fingerprint(other_cols)) if other_cols else df


def count_by(
    df: DataFrame, key: str, counted: str = "*", name: str = "count"
) -> DataFrame:
    """Count rows per ``key``, or the non-null values of ``counted`` if it names a column."""
    return df.groupBy(key).agg(count(counted).alias(name))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], column_names: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame from literals, so that reading it needs no Python worker."""
    structs = (struct(*map(lit, row)) for row in rows)
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*structs)))
        .toDF(*column_names)
    )
