"""Data profiling for warehouse tables and raw logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from playmart.functions.nulls import sum_or_zero
from playmart.functions.strict_json import decode_key_and_type, parse_tagged_entries
from playmart.functions.times import to_epoch_ms
from playmart.operators.relational import literal_rows, union_by_name
from playmart.schemas import TableSpec
from playmart.sources.records import split_json_path

# A common default size in SQL warehouses for a VARCHAR column with no declared length.
DEFAULT_TEXT_BYTES = 256

DISTRIBUTION_KEY_CANDIDATES = (
    "start_time",
    "user_id",
    "song_id",
    "artist_id",
    "session_id",
)


def column_profile(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Count nulls and exact distinct values per column, plus empty and oversized strings."""
    # Add a placeholder row per column so that an empty table is still profiled.
    placeholders = literal_rows(rows.sparkSession, zip(spec.columns), ["column_name"])
    counts = union_by_name([value_counts(rows, list(spec.columns)), placeholders])

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    text_columns = [name for name, dtype in spec.columns.items() if dtype == "string"]
    is_text = col("column_name").isin(text_columns)
    is_null = col("text").isNull() & col("whole").isNull() & col("real").isNull()
    byte_length = octet_length("text").cast("bigint")
    profile = counts.groupBy("column_name").agg(
        sum_or_zero("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_text, count_rows_where(byte_length == 0)).alias("empty_count"),
        F.max(byte_length).alias("max_bytes"),
        when(is_text, count_rows_where(byte_length > DEFAULT_TEXT_BYTES)).alias(
            "over_256_bytes"
        ),
    )
    return profile.select(lit(spec.name).alias("table_name"), "*")


def log_key_inventory(log_lines: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """List each top-level log key and value type, where it occurs and whether it is loaded."""
    mapped_keys = [split_json_path(path)[0] for path in json_paths]
    entries = log_lines.select("file_path", explode(parse_tagged_entries(col("body"))))
    key, json_type = decode_key_and_type(col("key"), col("value"))
    return (
        entries.groupBy(
            key.alias("json_key"), json_type.alias("json_type"), "file_path"
        )
        .count()
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            count("*").alias("file_count"),
            F.min("file_path").alias("first_file"),
            col("json_key").isin(mapped_keys).alias("mapped"),
        )
    )


def measure_key_skew(
    facts: DataFrame, keys: Sequence[str] = DISTRIBUTION_KEY_CANDIDATES
) -> DataFrame:
    """Measure the skew of the fact table for each candidate distribution key in ``keys``.

    The exact median is computed from a histogram of group sizes, which stays small.
    """
    histogram = (
        value_counts(facts, keys)
        .groupBy(col("column_name").alias("key_column"), col("count").alias("rows"))
        .agg(count("*").alias("keys"))
    )
    window = Window.partitionBy("key_column")
    reaches_median = 2 * F.sum("keys").over(window.orderBy("rows")) >= F.sum(
        "keys"
    ).over(window)
    return (
        histogram.withColumn("past_middle", reaches_median)
        .groupBy("key_column")
        .agg(
            F.sum("keys").alias("key_count"),
            F.max("rows").alias("max_rows"),
            F.min(when(col("past_middle"), col("rows"))).alias("median_rows"),
            (F.max("rows") / F.sum(col("rows") * col("keys"))).alias("top_share"),
        )
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each value in ``columns``, using one scan and one shuffle.

    Values are stored in ``text``, ``whole`` or ``real`` by data type to avoid casting to string.
    """
    dtypes = dict(rows.dtypes)

    def build_value_struct(name: str) -> Column:
        dtype, value = dtypes[name], col(name)
        fields = {
            "text": lit(None).cast("string"),
            "whole": lit(None).cast("bigint"),
            "real": lit(None).cast("double"),
        }
        if dtype == "string":
            fields["text"] = value
        elif dtype == "double":
            fields["real"] = value
        else:
            fields["whole"] = (
                to_epoch_ms(value) if dtype == "timestamp_ntz" else value.cast("bigint")
            )
        aliased_fields = (expr.alias(field_name) for field_name, expr in fields.items())
        return struct(lit(name).alias("column_name"), *aliased_fields)

    unpivoted = rows.select(inline(array(*map(build_value_struct, columns))))
    return unpivoted.groupBy(*unpivoted.columns).count()
