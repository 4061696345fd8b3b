"""Parse raw JSON records into typed rows, each with a parse status."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get_json_object,
    lit,
    when,
)

from playmart.functions.strict_json import (
    is_blank,
    may_contain_number,
    extract_values,
    try_cast_value,
    extract_raw_values,
)
from playmart.schemas import TableSpec

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

# Matches the first segment of a JSON path ($['key'], $["key"] or $.key) and any remaining segments.
_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\['(.*?)'\]|\["(.*?)"\]|\.([^.\[]+))([.\[].*)?"""
)


def split_json_path(path: str) -> tuple[str, str | None]:
    """Split a JSON path into its top-level key and the nested path under that key, if any."""
    match = _JSON_PATH_PATTERN.fullmatch(path)
    if match is None:
        raise ValueError(f"{path!r} is not a JSON path such as $['key'] or $.key")
    *key_groups, nested_path = match.groups()
    return (
        next(key for key in key_groups if key is not None),
        nested_path and f"${nested_path}",
    )


def parse_records(
    records: DataFrame, spec: TableSpec, json_paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse each record's ``body`` into the columns of ``spec``, keeping its other columns.

    JSON paths map to columns by position. Without paths, keys map to columns by name.
    ``verdict`` is 'skipped' for a blank body, 'rejected' if the body is not exactly one JSON
    object or a value cannot be cast to its column type, and otherwise 'loaded'. Only rejected
    records keep their ``body``. They also get a ``reason`` and the first invalid ``column_name``.
    """
    column_paths = _map_columns_to_json_paths(spec, json_paths)
    keys = list(dict.fromkeys(key for key, _ in column_paths.values()))
    passthrough_columns = records.drop("body").columns

    # The generator blocks predicate pushdown, so downstream filters do not reparse the body.
    values = explode(array(extract_values(col("body"), keys)))
    parsed_df = records.select("*", values.alias("_values"))

    def get_parsed_value(key: str) -> Column:
        return col(f"_values.v{keys.index(key)}")

    # String columns preserve a number's original formatting. Reparse only the few records that
    # may have a number in such a column.
    string_keys = [
        column_paths[name][0]
        for name, dtype in spec.columns.items()
        if dtype == "string"
    ]
    needs_reparse = reduce(
        or_,
        (may_contain_number(get_parsed_value(key)) for key in string_keys),
        lit(False),
    )
    raw_values = when(needs_reparse, extract_raw_values(col("body"), keys))
    parsed_df = parsed_df.select("*", explode(array(raw_values)).alias("_as_written"))

    def get_string_value(name: str) -> Column:
        key, nested_path = column_paths[name]
        value = get_parsed_value(key)
        if key in string_keys:
            value = coalesce(col("_as_written")[keys.index(key)], value)
        return get_json_object(value, nested_path) if nested_path else value

    typed_df = parsed_df.withColumns(
        {
            name: try_cast_value(get_string_value(name), dtype)
            for name, dtype in spec.columns.items()
        }
    )
    cast_failures = [
        when(col(name).isNull() & (get_string_value(name) != ""), name)
        for name, dtype in spec.columns.items()
        if dtype != "string"
    ]
    validated_df = typed_df.withColumn(
        "column_name", coalesce(*cast_failures, lit(None).cast("string"))
    )

    is_not_object = col("_values").isNull()
    reason = when(is_not_object & ~is_blank(col("body")), "not_an_object").when(
        col("column_name").isNotNull(), "bad_value"
    )
    is_rejected = col("reason").isNotNull()
    return validated_df.withColumn("reason", reason).select(
        *passthrough_columns,
        *spec.columns,
        when(is_rejected, REJECTED)
        .when(is_not_object, SKIPPED)
        .otherwise(LOADED)
        .alias("verdict"),
        "reason",
        "column_name",
        when(is_rejected, col("body")).alias("body"),
    )


def has_parse_status(status: str) -> Column:
    """Return a predicate matching records with the given parse status."""
    return col("verdict") == status


def _map_columns_to_json_paths(
    spec: TableSpec, json_paths: Sequence[str] | None
) -> dict[str, tuple[str, str | None]]:
    if json_paths is None:
        return {name: (name, None) for name in spec.columns}
    if len(json_paths) != len(spec.columns):
        raise ValueError(f"{spec.name} needs exactly {len(spec.columns)} JSON paths")
    return dict(zip(spec.columns, map(split_json_path, json_paths)))
