"""Consecutive surrogate ids without a global sort."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from playmart.runtime.scratch import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_sequential_ids(df: DataFrame, id_col: str, first: int = 0) -> DataFrame:
    """Prepend a column of consecutive ids starting at ``first``, preserving any sort order."""
    df = checkpoint(df)
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    return with_ids_from_partition_sizes(df, partition_sizes, id_col, first)


def with_ids_from_partition_sizes(
    df: DataFrame, partition_sizes: Mapping[int, int], id_col: str, first: int
) -> DataFrame:
    """Like :func:`with_sequential_ids`, for a DataFrame with known ``partition_sizes``.

    An id is the row's offset in its partition plus the sizes of the preceding partitions, so no
    shuffle is needed. ``df`` must be a checkpoint or a filter of one: this fixes partitioning and
    row order, so a task retried after an executor is lost assigns the same ids.
    """
    ordered_sizes = (
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=first)
    )
    offset = get(expr(f"array({offsets_sql})"), spark_partition_id())
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return df.select((offset + row_offset).alias(id_col), "*")
