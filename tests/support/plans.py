"""Helpers for inspecting Spark query plans and partition skew."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
