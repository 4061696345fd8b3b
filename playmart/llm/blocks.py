"""Apply vectorized functions to a column in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

MAX_BATCH_ROWS = 256
MAX_BATCH_BYTES = 1 << 20


def make_batched_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_rows: int = MAX_BATCH_ROWS,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create a UDF from ``func``, which maps an Arrow array to another of the same length.

    ``func`` is broadcast along with any model it references. Each call receives at most
    ``max_rows`` values and ``max_bytes`` bytes; only a single-value batch may exceed ``max_bytes``.
    """
    broadcast_func = spark.sparkContext.broadcast(cloudpickle.dumps(func))

    @arrow_udf(return_type)
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_batch = cloudpickle.loads(broadcast_func.value)
        for batch in batches:
            yield from map(process_batch, _split_batches(batch, max_rows, max_bytes))
            # Workers are reused across tasks and would otherwise hold peak memory while idle.
            pa.default_memory_pool().release_unused()

    # Marked nondeterministic only so the optimizer won't re-evaluate it for a filter on its result.
    return apply_in_batches.asNondeterministic()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length Arrow lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _split_batches(
    values: pa.Array, max_rows: int, max_bytes: int
) -> Iterator[pa.Array]:
    if len(values) > max_rows or (len(values) > 1 and values.nbytes > max_bytes):
        mid = len(values) // 2
        yield from _split_batches(values.slice(0, mid), max_rows, max_bytes)
        yield from _split_batches(values.slice(mid), max_rows, max_bytes)
    elif len(values):
        yield values
