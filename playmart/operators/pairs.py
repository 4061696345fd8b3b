"""Tiled pair generation within groups, for callers that have already pruned their groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.runtime.session import shuffle_partitions

TILE_SIZE = 256


def generate_tiled_pairs(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair of distinct group members once, as the ``keys`` with ``first < second``.

    Groups are hashed into tiles of about ``tile_size`` members, and each tile pair has its own join
    key, so no task holds or pairs a whole group. Members must be unique within a group.
    """
    group_sizes = df.groupBy(*keys).count().filter(col("count") > 1)
    tile_counts = group_sizes.select(
        *keys, ceil(col("count") / tile_size).alias("_tiles")
    )
    tiles = (
        lookup_join(df.select(*keys, member_col), tile_counts, keys)
        .groupBy(
            *keys, "_tiles", pmod(xxhash64(member_col), col("_tiles")).alias("_tile")
        )
        .agg(collect_list(member_col).alias("_members"))
    )
    tile_pairs = tiles.withColumn(
        "_other", explode(sequence(lit(0), col("_tiles") - 1))
    )
    join_keys = [*keys, "_tile", "_other"]
    # Pairs far outnumber tiles, so the partition count must not be derived from the input size.
    num_partitions = shuffle_partitions(df.sparkSession)
    left_tiles = tile_pairs.select(*join_keys, "_members").repartition(
        num_partitions, *join_keys
    )
    right_tiles = tile_pairs.select(*keys, "_other", "_tile", "_members").toDF(
        *join_keys, "_partners"
    )
    return (
        left_tiles.join(right_tiles.repartition(num_partitions, *join_keys), join_keys)
        .select(*keys, explode("_members").alias("first"), "_partners")
        .select(*keys, "first", explode("_partners").alias("second"))
        .filter(col("first") < col("second"))
    )
