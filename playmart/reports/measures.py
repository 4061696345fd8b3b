"""Aggregate expressions shared by the fact table reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_distinct, count_if

from playmart.events import PAID


def play_measures() -> list[Column]:
    """Count ``plays``, ``paid_plays`` and ``listeners``, ignoring spine rows with no user."""
    return [
        count("user_id").alias("plays"),
        count_if(col("level") == PAID).alias("paid_plays"),
        count_distinct("user_id").alias("listeners"),
    ]
