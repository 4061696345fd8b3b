"""Text corpus tables, each stored as a Parquet file or directory named ``<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (0 or 1), for a subset of the documents
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Rows with a null id belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
