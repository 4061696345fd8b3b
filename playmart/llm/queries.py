"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from playmart.llm import archive_reading, archive_writing, bpe, language, quality
from playmart.llm.corpus import in_fold, read_table
from playmart.llm.exact_duplicates import find_exact_duplicates
from playmart.llm.license_templates import KEY_PHRASES, NOTICES
from playmart.llm.licenses import scan_licenses
from playmart.llm.mixing import DataMixture, MixtureConfig
from playmart.llm.near_duplicates import cluster_near_duplicates
from playmart.llm.neighbours import find_nearest_neighbours
from playmart.llm.urls import Rule, UrlPolicy, label_pages_by_content, classify_urls
from playmart.runtime.scratch import scratch_location

TOKENIZER_FILE = "word_bpe_49k.json"
MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), total=1.5, max_epochs=2)
URL_POLICY = UrlPolicy(
    rules=(
        Rule("block", "net/"),
        Rule("allow", "example.net/en/"),
        Rule("block", "example.com/de/"),
        Rule("allow", "org/fr/"),
    )
)
# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (5, 0)
# Sampling interval for query vectors, and the number of neighbours returned per query.
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document mentions, and the positions of their key phrases.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover key phrase matches only.
    ``labels`` and ``spans`` also cover aliases and modified notices, and ``score`` is the
    highest span similarity, or 0 if nothing matches.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), KEY_PHRASES + NOTICES
    )
    base_spans = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        _format_labels(base_spans["label"]).alias("base_labels"),
        _format_labels(col("spans.label")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
        to_json("spans").alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning the token count and checksums of both results."""
    tokenized = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_default_tokenizer()
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words used from each document."""
    return DataMixture(read_table(spark, data_dir, "documents"), MIXTURE_CONFIG).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a fifth of the documents held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, label_pages_by_content(pages), URL_POLICY)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty vectors with the largest inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to ZIP-packaged web archives and read back the record metadata."""
    archive_dir = scratch_location(spark, "archives")
    archive_writing.write_packages(read_table(spark, data_dir, "pages"), archive_dir)
    ranges = archive_reading.read_indexes(
        archive_reading.list_packages(spark, archive_dir)
    )
    records = archive_reading.read_records(ranges).drop("payload")
    return archive_reading.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which exact duplicate is kept for each document, ignoring ASCII case."""
    dedup_results = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality model on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.WordTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.WordTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
