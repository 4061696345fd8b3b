"""Near-duplicate clustering with locality-sensitive hashing (LSH) on DartMinHash signatures.

Two texts *match* if the weighted Jaccard similarity of their word shingles reaches the threshold,
and a cluster is a connected component of the match graph. Buckets are never expanded to all pairs:

1. Identical texts are deduplicated into one node, and nodes are bucketed by signature band.
2. Each bucket's most central node is its representative, and each node is compared with at most two
   representatives. These matches merge near duplicates into initial components of any size: *stars*.
3. A bucket is resolved if all its nodes are in one star. The nodes of all other buckets go through
   an exact prefix filter, which generates the cross-star candidate pairs that can still match.
   Texts that only share a common passage are pruned here without being paired.
4. Matching candidate pairs merge stars into clusters. This step runs on star ids, not on nodes.

Every match is verified on the full texts, so there are no false positives. Only a pair that shares
no band can be missed: with the defaults 1 in 17,000 at the threshold, and 1 in 3 million at 0.85.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from playmart.llm import darts
from playmart.llm.blocks import to_list_array, make_batched_udf, matrix_to_list_array
from playmart.llm.columns import pack_rows_by_key, fingerprint
from playmart.operators.components import find_connected_components
from playmart.operators.joins import enrich, lookup_join, prefilter_by_keys
from playmart.runtime.scratch import materialize

_KEY_COLUMNS = ("doc_id", "text")
_SIGNATURE_BATCH_SIZE = 64
# Floating-point sums depend on their order. The tolerance lets a pair at the threshold match.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, shingle size and LSH banding for near-duplicate detection.

    Words are split on ASCII whitespace and compared in lowercase.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's LSH bucket keys, one per signature band."""
        shingle_sets = darts.build_weighted_shingle_sets(texts, self.shingle_words)
        signatures = darts.compute_signatures(
            shingle_sets, self.bands * self.band_width
        )
        return matrix_to_list_array(darts.compute_band_keys(signatures, self.bands))

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct ``shingle`` hashes with their ``weight`` and its ``total``."""
        text_shingles, weights, totals = darts.build_weighted_shingle_sets(
            texts, self.shingle_words
        )
        fields = [
            text_shingles.hashes.view(np.int64),
            weights,
            totals[text_shingles.owners],
        ]
        entries = pa.StructArray.from_arrays(fields, ["shingle", "weight", "total"])
        return to_list_array(entries, np.bincount(text_shingles.owners))

    def linked(self, pairs: pa.StructArray) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        left, right = (
            darts.build_weighted_shingle_sets(texts, self.shingle_words)
            for texts in pairs.flatten()
        )
        return pa.array(
            darts.compute_weighted_jaccard(left, right)
            >= self.threshold - _FLOAT_TOLERANCE
        )


def cluster_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    A cluster's ``class_id`` is its smallest ``doc_id``, and rows with that id are kept; a null id is
    kept only if the cluster has no other id. Texts are never truncated. A text shorter than a
    shingle counts as a single shingle, so null, empty and blank texts form one cluster. Duplicate
    rows each get a result and count towards the size. Columns other than ``doc_id`` and ``text``
    are ignored, and empty input gives an empty result.
    """
    rows = _compute_lsh_buckets(docs, likeness)
    nodes = materialize(_assign_cluster_roots(rows, docs, likeness))
    clusters = nodes.groupBy("root").agg(
        F.min("first.doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    # Most clusters are singletons, which can be left out of the lookup table.
    clusters = clusters.filter(col("class_size") > 1)
    cluster_lookup = lookup_join(
        nodes.select("content", "root"), clusters, ["root"]
    ).drop("root")
    return (
        lookup_join(
            rows.select("content", "doc_id"), cluster_lookup, ["content"], "left"
        )
        .select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return exactly one ``kept`` row, unchanged, per cluster of :func:`cluster_near_duplicates`."""
    nodes = _assign_cluster_roots(_compute_lsh_buckets(docs, likeness), docs, likeness)
    keys = nodes.groupBy("root").agg(F.min("first")["key"].alias("key"))
    return (
        pack_rows_by_key(docs, _KEY_COLUMNS)
        .join(keys, "key", "left_semi")
        .select("row.*")
    )


def _compute_lsh_buckets(docs: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, LSH ``buckets``, and ``key`` and ``content`` fingerprints."""
    buckets_udf = make_batched_udf(
        docs.sparkSession, likeness.buckets, "array<bigint>", _SIGNATURE_BATCH_SIZE
    )
    key = fingerprint(*_KEY_COLUMNS).alias("key")
    return materialize(
        docs.select(
            "doc_id", buckets_udf("text").alias("buckets"), key, _content_fingerprint()
        )
    )


def _content_fingerprint() -> Column:
    return fingerprint("text").alias("content")


def _assign_cluster_roots(
    rows: DataFrame, docs: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return the ``first`` row, number of ``copies`` and cluster ``root`` for each ``content``."""
    nulls_last = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    nodes = materialize(
        rows.groupBy("content")
        .agg(
            any_value("buckets").alias("buckets"),
            F.min(nulls_last).alias("first"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_connected_components(_find_candidate_nodes(nodes), docs, likeness)
    return nodes.join(roots, "node", "left").select(
        "content", "first", "copies", coalesce("root", "node").alias("root")
    )


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``, their ``content`` and collision count (``company``)."""
    entries = _explode_buckets(nodes, "node")
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    entries = enrich(
        prefilter_by_keys(entries, shared_buckets, ["bucket"], shared_buckets.count()),
        (shared_buckets, ["bucket"]),
    )
    candidates = entries.groupBy("node").agg(
        collect_list("bucket").alias("buckets"),
        F.sum(col("count") - 1).alias("company"),
    )
    return materialize(
        candidates.join(nodes.select("node", "content").hint("merge"), "node")
    )


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(explode("buckets").alias("bucket"), *columns)


def _find_connected_components(
    candidates: DataFrame, docs: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Map each candidate ``node`` to the ``root`` of its connected component in the match graph."""
    texts = prefilter_by_keys(
        docs.select(_content_fingerprint(), "text"),
        candidates,
        ["content"],
        candidates.count(),
    )
    texts = texts.dropDuplicates(["content"]).join(candidates, "content")
    texts = materialize(texts.select("node", "text"))

    stars = find_connected_components(
        _verified(_pair_with_bucket_representatives(candidates), texts, likeness)
    )
    star = coalesce("smallest", "node").alias("star")
    node_stars = materialize(
        candidates.join(stars, "node", "left").select("node", "buckets", star)
    )

    pairs = _find_prefix_filter_pairs(
        _find_cross_star_nodes(node_stars).join(texts, "node"), likeness
    )
    star_roots = find_connected_components(
        _verified(pairs, texts, likeness).select("star", "other_star")
    )
    roots = lookup_join(
        node_stars.drop("buckets"), star_roots.toDF("star", "root"), ["star"], "left"
    )
    return roots.select("node", coalesce("root", "star").alias("root"))


def _pair_with_bucket_representatives(candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with its most central and most frequent bucket representative (``other``).

    An original shares more bands with its near duplicates than they do with each other, so it has
    the most collisions. Where groups overlap, a node's most frequent representative is its original.
    """
    entries = _explode_buckets(candidates, "node", "company")
    representatives = entries.groupBy("bucket").agg(
        F.max(struct("company", "node")).alias("head")
    )
    top_representatives = array(F.max("head"), F.max(struct("count", "head"))["head"])
    return (
        lookup_join(entries.drop("company"), representatives, ["bucket"])
        .filter(col("node") != col("head.node"))
        # A node has at most one row per band, and both aggregations reuse this shuffle.
        .repartition("node")
        .groupBy("node", "head")
        .count()
        .groupBy("node")
        .agg(array_distinct(top_representatives["node"]).alias("others"))
        .select("node", explode("others").alias("other"))
    )


def _verified(pairs: DataFrame, texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return the ``pairs`` whose ``node`` and ``other`` texts meet the similarity threshold."""
    is_match_udf = make_batched_udf(pairs.sparkSession, likeness.linked, "boolean")
    text_pairs = enrich(
        pairs, (texts, ["node"]), (texts.toDF("other", "other_text"), ["other"])
    )
    return text_pairs.filter(is_match_udf(struct("text", "other_text"))).select(
        *pairs.columns
    )


def _find_cross_star_nodes(node_stars: DataFrame) -> DataFrame:
    """Return each ``node``, with its ``star``, that shares a bucket with a node of another star."""
    entries = _explode_buckets(node_stars, "node", "star")
    cross_star_buckets = _find_cross_star_keys(entries, "bucket").select("bucket")
    return (
        lookup_join(entries, cross_star_buckets, ["bucket"], "left_semi")
        .select("node", "star")
        .distinct()
    )


def _find_prefix_filter_pairs(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return cross-star candidate pairs as ``node``, ``star``, ``other`` and ``other_star``.

    The filter has no false negatives. With shingles ordered from rare to common, the overlap of two
    texts is at most either one's suffix weight (``remaining``) at their first common shingle, and a
    match needs an overlap of at least a fixed fraction of their combined weight (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    threshold = likeness.threshold - 2 * _FLOAT_TOLERANCE
    min_overlap_ratio = threshold / (1 + threshold)
    total = col("total")
    remaining = col("remaining")
    prefixes = materialize(
        _compute_suffix_weights(texts, likeness).filter(remaining >= threshold * total)
    )

    star_stats = prefixes.groupBy("shingle", "star").agg(
        count("*").alias("holders"), F.min(total).alias("lightest")
    )
    shingle_stats = star_stats.groupBy("shingle").agg(
        count("*").alias("stars"),
        F.min("lightest").alias("lightest"),
        F.max(struct("holders", "star"))["star"].alias("main_star"),
    )
    candidates = materialize(
        lookup_join(
            prefixes, shingle_stats.filter(col("stars") > 1), ["shingle"]
        ).filter(remaining >= min_overlap_ratio * (total + col("lightest")))
    )
    # Every cross-star pair has a node outside the shingle's main star. Probing with only those
    # nodes avoids self-joining a large star.
    probes = candidates.filter(col("star") != col("main_star")).select(
        "shingle", struct("node", "star", "total", "remaining").alias("visitor")
    )
    probe = col("visitor")
    endpoints = struct("node", "star"), probe.dropFields("total", "remaining")
    return (
        lookup_join(candidates, probes, ["shingle"])
        .filter(col("star") != probe["star"])
        .filter(
            least(remaining, probe["remaining"])
            >= min_overlap_ratio * (total + probe["total"])
        )
        .select(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
        .select("low.*", "high.*")
        .toDF("node", "star", "other", "other_star")
        .distinct()
    )


def _compute_suffix_weights(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Compute suffix sums of each text's cross-star shingle weights, ordered rarest first."""
    return_type = "array<struct<shingle: bigint, weight: double, total: double>>"
    shingles_udf = make_batched_udf(texts.sparkSession, likeness.shingles, return_type)
    entries = materialize(
        texts.select("node", "star", shingles_udf("text").alias("entries"))
    ).select("node", "star", inline("entries"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return lookup_join(
        entries, _find_cross_star_keys(entries, "shingle"), ["shingle"]
    ).select(
        "shingle",
        "node",
        "star",
        "total",
        F.sum("weight").over(frequency_window).alias("remaining"),
    )


def _find_cross_star_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values found in more than one star, with their row count (``holders``)."""
    key_stats = rows.groupBy(key).agg(
        count("*").alias("holders"), (F.min("star") < F.max("star")).alias("shared")
    )
    return key_stats.filter("shared").drop("shared")
