"""Skew-aware joins that keep a hot key from overloading a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playmart.runtime.scratch import materialize
from playmart.runtime.session import (
    broadcast_limit,
    fits_broadcast_limit,
    shuffle_partitions,
)

SALT_COLUMN = "_salt"
SALT_COUNT_COLUMN = "_salts"
# Limits a broadcast of key hashes to 32 MB.
MAX_PREFILTER_HASHES = 2_000_000

_KEY_HASH_COLUMN = "_key_hash"
_HASH_ROW_BYTES = 16
# Keep hot-key splits well below the average partition size, as several may hash to one task.
_SPLITS_PER_TASK = 4
_SAMPLED_ROWS_PER_SPLIT = 64
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class HotKeys:
    """Detects keys with more than ``1 / pieces`` of the rows and assigns each a salt count.

    Fewer than ``pieces`` keys can be that large, which bounds what is collected to the driver.
    Detection uses a fixed-size sample, which affects only partitioning, not the result.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], pieces: int | None = None
    ) -> None:
        pieces = pieces or _SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession)
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        self.row_count = rows.count()
        sample_size = min(self.row_count, _SAMPLED_ROWS_PER_SPLIT * pieces)
        samples_per_split = max(sample_size / pieces, 1)
        hashes = rows.selectExpr(f"{key_hash} AS {_KEY_HASH_COLUMN}")
        key_counts = (
            hashes.sample(sample_size / max(self.row_count, 1), seed=0)
            .groupBy(_KEY_HASH_COLUMN)
            .count()
        )

        # Round salt counts up to a power of two, so each row needs only a few set lookups.
        hashes_by_salt_count = defaultdict(list)
        for hash_value, count in (
            key_counts.filter(col("count") > samples_per_split).coalesce(1).collect()
        ):
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(count / samples_per_split))
            ].append(f"{hash_value}L")
        cases = (
            f"if({key_hash} IN ({', '.join(hashes_by_salt_count[salt_count])}), {salt_count}, NULL)"
            for salt_count in hashes_by_salt_count
        )
        self._salts = coalesce(*map(expr, cases), lit(1)).cast("long")

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT_COLUMN``: the number of salts for the row's key, 1 unless it is hot."""
        return rows.withColumn(SALT_COUNT_COLUMN, self._salts)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, distributing the rows of each hot key across its salt values."""
        # The partition id separates duplicate rows. A retried task gets the same id and salts.
        hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        row_hash = xxhash64(spark_partition_id(), *hashable_cols)
        return self.mark(rows).select(
            *rows.columns, pmod(row_hash, col(SALT_COUNT_COLUMN)).alias(SALT_COLUMN)
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, replicating the rows of each hot key once per salt value."""
        salts = explode(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
        return self.mark(rows).select(*rows.columns, salts.alias(SALT_COLUMN))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    If the lookup's measured size fits the broadcast limit, it is broadcast and ``rows`` is not
    shuffled. Otherwise the key columns are scanned first to find the hot keys, and only those are
    salted. ``rows`` should therefore be cheap to recompute; if it is not, use :func:`enrich`.
    """
    _validate_join(rows, lookup, keys, how)
    if fits_broadcast_limit(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, keys, how, counted=rows)


def enrich(
    rows: DataFrame, *lookups: tuple[DataFrame, Sequence[str]], how: str = "inner"
) -> DataFrame:
    """Apply one :func:`lookup_join` per ``(lookup, keys)``, computing ``rows`` only once."""
    broadcast_flags = [fits_broadcast_limit(lookup) for lookup, _ in lookups]
    if not all(broadcast_flags):
        rows = materialize(rows)
    joined = rows
    for (lookup, keys), can_broadcast in zip(lookups, broadcast_flags):
        _validate_join(rows, lookup, keys, how)
        if can_broadcast:
            joined = joined.join(F.broadcast(lookup), list(keys), how)
        else:
            joined = _salted_join(joined, lookup, keys, how, counted=rows)
    return joined.select(*rows.columns, *joined.drop(*rows.columns).columns)


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str, *, broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``rows`` to a new lookup on each iteration.

    Set ``broadcast`` only after checking that the lookups are small. Otherwise the rows are
    salted, partitioned and cached once, and only the lookups are shuffled.
    """
    if broadcast:
        yield lambda lookup: rows.join(F.broadcast(lookup), key)
        return
    hot_keys = HotKeys(rows, [key])
    salted = hot_keys.scatter(rows).repartition(
        shuffle_partitions(rows.sparkSession), key, SALT_COLUMN
    )
    salted = salted.sortWithinPartitions(key, SALT_COLUMN).persist()
    try:
        salted.count()
        yield lambda lookup: salted.join(
            hot_keys.replicate(lookup), [key, SALT_COLUMN]
        ).drop(SALT_COLUMN)
    finally:
        salted.unpersist()


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Filter ``rows`` without shuffling them, ahead of a join to ``key_count`` rows of ``keys_df``.

    Every row with matching ``keys`` is kept. If there are too many keys to broadcast, all rows are.
    """
    if key_count > MAX_PREFILTER_HASHES:
        return rows
    key_hash = xxhash64(*keys).alias(_KEY_HASH_COLUMN)
    hashes = F.broadcast(keys_df.select(key_hash).distinct())
    return (
        rows.select("*", key_hash)
        .join(hashes, _KEY_HASH_COLUMN, "left_semi")
        .drop(_KEY_HASH_COLUMN)
    )


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return the ``rows`` with no null-safe match in ``stored`` on ``keys``, which must be unique.

    The stored rows are prefiltered so that a small batch never shuffles a large table.
    """
    stored = prefilter_by_keys(stored.select(*keys), rows, keys, row_count)
    join_condition = " AND ".join(
        f"offered.`{name}` <=> stored.`{name}`" for name in keys
    )
    return rows.alias("offered").join(
        stored.alias("stored"), expr(join_condition), "left_anti"
    )


def _validate_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> None:
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup join is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    # Equal values of different types hash differently, so their salts would not match.
    if any(dict(rows.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    counted: DataFrame,
) -> DataFrame:
    hot_keys = HotKeys(counted, keys)
    if hot_keys.row_count * _HASH_ROW_BYTES <= broadcast_limit(rows.sparkSession):
        lookup = prefilter_by_keys(lookup, counted, keys, hot_keys.row_count)
    # Force a sort-merge join so that Spark does not broadcast based on its own size estimate.
    salted_lookup = hot_keys.replicate(lookup).hint("merge")
    return (
        hot_keys.scatter(rows)
        .join(salted_lookup, [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
