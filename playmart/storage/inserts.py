"""Inserts that enforce a table's spec by validating required columns and generating identity IDs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from playmart.errors import MissingValuesError
from playmart.functions.nulls import all_not_null, null_column_names
from playmart.operators.joins import anti_join_stored
from playmart.operators.numbering import with_ids_from_partition_sizes
from playmart.runtime.scratch import checkpoint
from playmart.storage.tables import Table

logger = logging.getLogger(__name__)


def insert(
    table: Table, df: DataFrame, load_name: str, *, strict: bool = False
) -> None:
    """Append ``df`` as a single load, unless that load is already committed.

    Rows with a null in a required column are quarantined along with the names of those columns.
    Identity values continue from the current maximum, without gaps.

    Raises:
        MissingValuesError: If ``strict`` is set and a required column contains a null.
    """
    spec = table.spec
    if table.has_load(load_name):
        logger.info(
            "%s already has the load %s, which is skipped", spec.name, load_name
        )
        return
    df = df.select(*spec.supplied_columns)
    is_valid = all_not_null(spec.checked_columns)
    if spec.identity:
        df = checkpoint(df)
        # A single pass yields both the partition sizes for ID assignment and the invalid row count.
        counts = df.groupBy(spark_partition_id(), is_valid).count().collect()
        partition_sizes = {
            partition_id: size for partition_id, valid, size in counts if valid
        }
        start_id = table.next_identity()
        valid_df = with_ids_from_partition_sizes(
            df.filter(is_valid), partition_sizes, spec.identity, start_id
        )
        has_invalid_rows = len(partition_sizes) < len(counts)
    else:
        valid_df = df.filter(is_valid)
        has_invalid_rows = (
            bool(spec.checked_columns) and not df.filter(~is_valid).isEmpty()
        )

    invalid_df = df.filter(~is_valid)
    if not has_invalid_rows:
        table.commit(load_name, valid_df)
    elif strict:
        detail = f"lack one of {', '.join(spec.checked_columns)}"
        raise MissingValuesError(spec.name, invalid_df.count(), detail)
    else:
        missing_columns = null_column_names(spec.checked_columns)
        table.commit(
            load_name,
            valid_df,
            invalid_df.withColumn("missing_columns", missing_columns),
        )


def insert_new(
    table: Table, df: DataFrame, load_name: str, compared: Sequence[str] | None = None
) -> None:
    """Insert only new rows (see :func:`filter_new_rows`), comparing all columns by default."""
    if not table.has_load(load_name):
        insert(table, filter_new_rows(table, df, compared or df.columns), load_name)


def filter_new_rows(table: Table, df: DataFrame, compared: Sequence[str]) -> DataFrame:
    """Anti-join ``df``, which must already be deduplicated, against the table on ``compared``.

    Matching rows share a date, so a date-partitioned table is read only for the dates in ``df``.
    """
    if not table.loads():
        return df
    df = checkpoint(df)
    if table.spec.dated_by is None:
        return anti_join_stored(df, table.read(), compared, df.count())
    daily_counts = _count_rows_per_day(df, table.spec.dated_by)
    existing_df = table.read_days(daily_counts.keys() - {None})
    return anti_join_stored(df, existing_df, compared, sum(daily_counts.values()))


def collect_distinct_dates(df: DataFrame, time_column: str) -> list[dt.date]:
    """Return the distinct non-null dates in a date or timestamp column, in ascending order."""
    return sorted(filter(None, _count_rows_per_day(df, time_column)))


def _count_rows_per_day(df: DataFrame, time_column: str) -> dict[dt.date | None, int]:
    # Safe to collect: the result has only one row per date.
    return dict(df.groupBy(col(time_column).cast("date")).count().collect())
