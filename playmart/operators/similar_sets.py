"""Set similarity search using MinHash LSH, with exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playmart.functions.hashes import set_fingerprint
from playmart.operators.joins import enrich, lookup_join
from playmart.operators.pairs import generate_tiled_pairs
from playmart.runtime.scratch import materialize
from playmart.runtime.session import shuffle_partitions

CHUNK_SIZE = 4096
# False negative rate for a pair exactly at the threshold. It drops sharply at higher similarity.
MISS_PROBABILITY = 0.01

_MIN_BAND_WIDTH = 4
# Sets are treated as unrelated if their similarity is at most this fraction of the threshold.
_UNRELATED_SHARE = 0.25


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    element_cols: Sequence[str],
    *,
    threshold: float,
    min_size: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return owner pairs (``first < second``) with ``jaccard`` similarity >= ``threshold``.

    ``shared`` and ``jaccard`` are exact, and identical sets are always found. Sets are deduplicated
    before the search. Large sets are split into chunks of about ``chunk_size`` elements.
    """
    members = df.select(
        col(owner_col).alias("owner"), xxhash64(*element_cols).alias("element")
    )
    members = materialize(members.distinct())
    sets = members.groupBy("owner").agg(
        count("*").alias("size"), set_fingerprint("element").alias("content")
    )
    sets = materialize(sets.filter(col("size") >= min_size))
    unique_sets = sets.groupBy("content", "size").agg(F.min("owner").alias("owner"))

    chunk_id = pmod(col("element"), _chunk_count(col("size"), chunk_size)).alias(
        "chunk"
    )
    chunks = materialize(
        lookup_join(members, unique_sets.drop("content"), ["owner"])
        .groupBy("owner", "size", chunk_id)
        .agg(collect_list("element").alias("elements"))
    )
    overlaps = _count_intersections(
        _find_candidate_pairs(chunks, threshold), chunks, chunk_size
    )
    matches = overlaps.filter(col("jaccard") >= threshold)

    identical_pairs = generate_tiled_pairs(sets, ["content", "size"], "owner").select(
        "first", "second", col("size").alias("shared"), lit(1.0).alias("jaccard")
    )
    return _expand_duplicate_sets(matches, sets, unique_sets).unionByName(
        identical_pairs
    )


def _chunk_count(size: Column, chunk_size: int) -> Column:
    """Return a power-of-two chunk count, so a larger set's chunks nest within a smaller set's."""
    return F.pow(2, ceil(log2(greatest(size / chunk_size, lit(1))))).cast("bigint")


def choose_lsh_bands(num_sets: int, threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band for a search over ``num_sets`` sets.

    Band width grows with ``num_sets``, so each set collides with at most about one unrelated set
    per band.
    """
    unrelated_jaccard = threshold * _UNRELATED_SHARE
    width = max(
        math.ceil(math.log(max(num_sets, 1), 1 / unrelated_jaccard)), _MIN_BAND_WIDTH
    )
    collision_probability = min(threshold**width, 1 - MISS_PROBABILITY)
    return (
        math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - collision_probability)),
        width,
    )


def _find_candidate_pairs(chunks: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of similarly sized sets whose MinHash signatures match in at least one band."""
    num_bands, width = choose_lsh_bands(chunks.count(), threshold)
    min_hashes = (
        F.min(xxhash64(col("band") * width + offset, "element"))
        for offset in range(width)
    )
    buckets = (
        chunks.repartition(shuffle_partitions(chunks.sparkSession), "owner", "chunk")
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select("owner", "size", "band", explode("elements").alias("element"))
        .groupBy("owner", "size", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .select("bucket", struct("size", "owner").alias("set"))
    )
    pairs = generate_tiled_pairs(materialize(buckets), ["bucket"], "set")
    candidates = pairs.filter(col("first.size") / col("second.size") >= threshold)
    flattened = candidates.select(
        "first.owner", "first.size", "second.owner", "second.size"
    )
    return flattened.toDF("first", "first_size", "second", "second_size").distinct()


def _count_intersections(
    candidates: DataFrame, chunks: DataFrame, chunk_size: int
) -> DataFrame:
    """Count each pair's shared elements chunk by chunk. Assumes ``first_size <= second_size``."""
    second_chunks = sequence(lit(0), _chunk_count(col("second_size"), chunk_size) - 1)
    pairs = candidates.withColumn("second_chunk", explode(second_chunks)).withColumn(
        "first_chunk", col("second_chunk") % _chunk_count(col("first_size"), chunk_size)
    )
    side_cols = [
        (side, f"{side}_chunk", f"{side}_elements") for side in ("first", "second")
    ]
    pairs = enrich(
        pairs, *((chunks.drop("size").toDF(*cols), cols[:2]) for cols in side_cols)
    )
    shared = F.sum(F.size(array_intersect("first_elements", "second_elements")))
    jaccard = shared / (col("first_size") + col("second_size") - shared)
    return pairs.groupBy(*candidates.columns).agg(
        shared.alias("shared"), jaccard.alias("jaccard")
    )


def _expand_duplicate_sets(
    matches: DataFrame, sets: DataFrame, unique_sets: DataFrame
) -> DataFrame:
    """Expand each pair of deduplicated sets to all pairs of owners of those two sets."""
    canonical = unique_sets.select("content", col("owner").alias("original"))
    owners = materialize(
        lookup_join(sets, canonical, ["content"]).select("original", "owner")
    )
    pairs = matches
    # One set may have a large share of all owners (key skew), so use the pairs as the lookup side.
    for join_key, owner_col in (("first", "one"), ("second", "other")):
        pairs = lookup_join(
            owners.toDF(join_key, owner_col), materialize(pairs), [join_key]
        )
    return pairs.select(
        least("one", "other").alias("first"),
        greatest("one", "other").alias("second"),
        "shared",
        "jaccard",
    )
