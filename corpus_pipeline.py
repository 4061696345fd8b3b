"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage receives the previous stage's full output as ``docs``, and all but the last preserve the
input columns. ``sf_dir`` is the data directory, which supplies the labels. Every stage accepts
nulls in any column, texts of any length, duplicate rows, extra columns of any name and an empty
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from playmart.llm import bpe
from playmart.llm.corpus import read_table
from playmart.llm.exact_duplicates import drop_exact_duplicates
from playmart.llm.mixing import DataMixture
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.quality import filter_by_quality
from playmart.llm.queries import (
    MIXTURE_CONFIG,
    load_default_tokenizer,
    train_quality_model,
)
from playmart.runtime.scratch import scratch_location, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the nearest-neighbour quality classifier or contain no words."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source has its target share of words.

    A null source is treated as a separate source, and texts without words are dropped.
    """
    mixed = DataMixture(docs, MIXTURE_CONFIG).documents()
    return mixed.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the BPE token ids, token count and decoded text for each row.

    A text without words has no tokens, and extra columns are dropped.
    """
    encoded = bpe.encode_and_decode(
        docs.select("doc_id", "source", "text"), load_default_tokenizer()
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "source", n_tokens, "token_ids", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = scratch_location(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
