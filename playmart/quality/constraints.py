"""Constraint violation reports for the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from playmart.functions.nulls import sum_or_zero
from playmart.operators.relational import union_by_name
from playmart.schemas import DIMENSIONS, SONGPLAYS, STAR_TABLES, TableSpec


def count_null_violations(candidates: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls in the candidate rows for each required column of the star schema."""
    return union_by_name(
        _count_required_nulls(spec, candidates[spec.name]) for spec in STAR_TABLES
    )


def count_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations of the five primary keys and four foreign keys.

    A primary key violation is a key value that appears in multiple rows. A foreign key violation
    is a fact with no matching dimension row.
    """
    dim_keys = (
        _explode_table_keys(tables[spec.name], [spec], "held") for spec in DIMENSIONS
    )
    # Scan the facts once for all five keys. Aggregating instead of joining avoids hot-key skew.
    key_counts = (
        union_by_name(
            [
                _explode_table_keys(tables[SONGPLAYS.name], STAR_TABLES, "used"),
                *dim_keys,
            ]
        )
        .groupBy("table", *(spec.primary_key for spec in STAR_TABLES))
        .agg(count("held").alias("rows"), count("used").alias("facts"))
    )
    dim_rows = col("rows")
    fact_rows = col("facts")
    aggs = {
        f"pk_{SONGPLAYS.name}": count_if(
            (col("table") == SONGPLAYS.name) & (fact_rows > 1)
        )
    }
    for spec in DIMENSIONS:
        is_dim_key = col("table") == spec.name
        aggs[f"pk_{spec.name}"] = count_if(is_dim_key & (dim_rows > 1))
        aggs[f"fk_{spec.name}"] = sum_or_zero(
            when(is_dim_key & (dim_rows == 0), fact_rows)
        )
    violation_counts = key_counts.agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return violation_counts.unpivot([], None, "constraint_name", "violations")


def find_attribute_conflicts(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Find attributes with multiple distinct values, including null, for one dimension key."""
    string_df = df.select(*(col(name).cast("string") for name in spec.columns))
    values = string_df.unpivot(
        spec.primary_key, None, "column_name", "value"
    ).distinct()
    return (
        values.groupBy(col(spec.primary_key).alias("key_value"), "column_name")
        .agg(count("*").alias("value_count"))
        .filter(col("value_count") > 1)
        .select(lit(spec.name).alias("table_name"), "*")
    )


def _count_required_nulls(spec: TableSpec, df: DataFrame) -> DataFrame:
    null_counts = [
        count_if(col(name).isNull()).alias(name) for name in spec.checked_columns
    ]
    counts = df.agg(count("*").alias("checked_rows"), *null_counts)
    return counts.unpivot("checked_rows", None, "column_name", "violations").select(
        lit(spec.name).alias("table_name"), "column_name", "checked_rows", "violations"
    )


def _explode_table_keys(
    df: DataFrame, specs: Sequence[TableSpec], flag_col: str
) -> DataFrame:
    """Emit each row once per ``table`` in ``specs``, with only its key and ``flag_col`` set."""
    exploded = df.withColumn("table", explode(lit([spec.name for spec in specs])))
    keys = (
        when(col("table") == spec.name, col(spec.primary_key)).alias(spec.primary_key)
        for spec in specs
    )
    return exploded.select("table", *keys, lit(True).alias(flag_col))
