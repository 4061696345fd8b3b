"""Column expressions and deduplication helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

from playmart.functions.hashes import row_fingerprint


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    # ``lower`` is much faster and gives the same result for ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def fingerprint(*cols: str) -> Column:
    """Return a 128-bit hash of the given columns, treating nulls as equal."""
    return struct(*row_fingerprint(cols))


def pack_rows_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, the fingerprint of ``key_cols``, keeping one ``row`` struct per key.

    The struct prevents name collisions between input and helper columns. Duplicates are dropped
    both before and after the shuffle, and a later join on ``key`` needs no additional shuffle.
    """
    packed = df.select(fingerprint(*key_cols).alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        packed.withColumn("place", row_number).filter(col("place") == 1).drop("place")
    )
