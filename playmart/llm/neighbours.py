"""Nearest-neighbour search by inner product, with one vantage-point tree per vector shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors cause
no skew. Each (shard, block) pair is searched in a task of bounded size, and the top matches from
all shards are merged. Neither side is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from playmart.llm.blocks import list_array_to_matrix
from playmart.llm.vantage_tree import VantageTree
from playmart.operators.ranking import top_per_group
from playmart.runtime.scratch import materialize

RELAXATION = 1.25
# Approximate number of vectors and queries per task: 270 MB in total at 512 dimensions.
SHARD_ROWS = 50_000
BLOCK_ROWS = 16_000

_COGROUP_KEYS = ("dimensions", "shard", "block")
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_TASKS = 200_000


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id. The
    result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product. A ``relaxation`` of 1 is exact; larger values prune more and may miss neighbours.

    Ties go to the smaller id. Rows are dropped if the id or vector is null, or if the vector is
    empty, zero or has a null or non-finite component. Only vectors of equal dimension are compared.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. Extra columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_blocks = max(
        math.ceil(queries.count() / block_rows), math.ceil(parallelism / num_shards)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        query_indices = np.zeros(0, np.int64)
        vec_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        if shard.num_rows and block.num_rows:
            tree = VantageTree(shard["vec_id"].to_numpy(), _to_embedding_matrix(shard))
            top_k = tree.search(query_ids, _to_embedding_matrix(block), k, relaxation)
            is_valid = top_k.scores > -np.inf
            query_indices = np.nonzero(is_valid)[0]
            vec_ids = top_k.ids[is_valid]
            scores = top_k.scores[is_valid]
        return pa.table(
            {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
        )

    # The search is compute-bound, so set the task count explicitly instead of by data size.
    num_tasks = min(2 * num_shards * num_blocks, _MAX_TASKS)
    vector_shards = vectors.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).withColumn("block", _explode_partition_ids(num_blocks))
    query_blocks = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    vector_shards, query_blocks = (
        df.repartition(num_tasks, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
        for df in (vector_shards, query_blocks)
    )
    matches = vector_shards.cogroup(query_blocks).applyInArrow(
        search_shard, _MATCH_SCHEMA
    )
    ranked = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, and a null component makes this null.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return materialize(
        df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return list_array_to_matrix(table["embedding"]).astype(np.float64)
