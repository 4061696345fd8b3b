"""Top-k, rank and share calculations that never sort a whole group on one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, struct

from playmart.operators.joins import lookup_join
from playmart.runtime.scratch import materialize

# Number of entries in every published top-k list.
CHART_SIZE = 8


def top_k(
    df: DataFrame, measure_col: str, label_col: str, k: int = CHART_SIZE
) -> DataFrame:
    """Return the top ``k`` rows by ``measure_col``; ties go to the smallest label, nulls last."""
    return df.orderBy(desc(measure_col), asc_nulls_last(label_col)).limit(k)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = CHART_SIZE,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit on both sides of the shuffle (for ``k`` below 1000), so each task
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def rank_by_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add each row's ``share`` and rank (``place``) by descending ``count_col``; ties share a rank.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct
    values, so the window stays small for a group of any size.
    """
    df = materialize(df)
    histogram = df.groupBy(*keys, count_col).agg(count("*").alias("_rows"))
    group_window = Window.partitionBy(*keys)
    cumulative_rows = F.sum("_rows").over(group_window.orderBy(desc(count_col)))
    ranks = histogram.select(
        *keys,
        count_col,
        (
            col(count_col) / F.sum(col(count_col) * col("_rows")).over(group_window)
        ).alias("share"),
        (cumulative_rows - col("_rows") + 1).alias("place"),
    )
    return lookup_join(df, ranks, [*keys, count_col]).select(
        *df.columns, "share", "place"
    )


def with_share(df: DataFrame, key: str, amount_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the ``amount_col`` total for its ``key``; null keys form one group."""
    keyed = materialize(df).withColumn("_group", struct(key))
    totals = keyed.groupBy("_group").agg(F.sum(amount_col).alias("_total"))
    share = (col(amount_col) / col("_total")).alias(output_col)
    return lookup_join(keyed, totals, ["_group"]).select(*df.columns, share)
