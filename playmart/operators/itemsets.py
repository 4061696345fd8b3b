"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few long, identical baskets would make it enumerate all
of their subsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_sequential_ids
from playmart.operators.relational import union_by_name
from playmart.runtime.scratch import checkpoint, materialize
from playmart.runtime.session import shuffle_partitions


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    *,
    max_size: int,
    min_baskets: int,
    min_share: Fraction,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that meet both ``min_baskets`` and ``min_share``.

    Returns the sorted ``items``, the number of ``baskets`` and their ``support``. Candidates are
    generated only from two frequent itemsets that differ in their last item. Items are ordered by
    ascending frequency, so each itemset is counted once and rare combinations are pruned early.
    """
    basket_items = materialize(
        df.select(*basket_cols, col(item_col).alias("item")).distinct()
    )
    basket_count = basket_items.select(*basket_cols).distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(basket_count * min_share)
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    item_codes = with_sequential_ids(
        frequent_items.orderBy("baskets", "item").select("item"), "code"
    )

    occurrences = _encode_baskets(basket_items, item_codes, basket_cols)
    prefix_cols = []
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        prefix_cols.append(f"code{size - 1}")
        candidates = _extend_itemsets(
            _materialize_extendable(occurrences), prefix_cols[-1]
        ).withColumn("last", explode("rest"))
        counts = candidates.groupBy(*prefix_cols, "last").agg(
            F.sum("copies").alias("baskets")
        )
        frequent_itemsets = materialize(counts.filter(is_frequent))
        itemsets_by_size.append(
            frequent_itemsets.select(
                array(*prefix_cols, "last").alias("codes"), "baskets"
            )
        )
        if size < max_size:
            occurrences = _prune_infrequent(
                candidates.drop("rest"), frequent_itemsets, prefix_cols
            )

    decoded = lookup_join(
        union_by_name(itemsets_by_size).withColumn("code", explode("codes")),
        item_codes,
        ["code"],
    )
    return (
        decoded.groupBy("codes", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "baskets", (col("baskets") / basket_count).alias("support"))
    )


def _encode_baskets(
    basket_items: DataFrame, item_codes: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Encode baskets as sorted arrays of item codes and deduplicate them, counting ``copies``.

    Only frequent items are collected. The minimum support bounds their number in terms of the mean
    basket size, so even a basket containing every item produces a short array.
    """
    encoded_items = lookup_join(basket_items, item_codes, ["item"])
    baskets = encoded_items.groupBy(*basket_cols).agg(
        sort_array(collect_list("code")).alias("rest")
    )
    return baskets.groupBy("rest").agg(count("*").alias("copies"))


def _materialize_extendable(occurrences: DataFrame) -> DataFrame:
    """Repartition and checkpoint the rows with at least two remaining items, and add an ``id``."""
    num_partitions = shuffle_partitions(occurrences.sparkSession)
    extendable = occurrences.filter(F.size("rest") > 1).repartition(
        num_partitions, *occurrences.columns
    )
    return checkpoint(extendable).withColumn("id", monotonically_increasing_id())


def _prune_infrequent(
    candidates: DataFrame, frequent_itemsets: DataFrame, prefix_cols: Sequence[str]
) -> DataFrame:
    """Rebuild each prefix's ``rest`` from only the items that extend it to a frequent itemset."""
    return (
        lookup_join(
            candidates,
            frequent_itemsets.drop("baskets"),
            [*prefix_cols, "last"],
            "left_semi",
        )
        .groupBy("id", "copies", *prefix_cols)
        .agg(sort_array(collect_list("last")).alias("rest"))
        .groupBy(*prefix_cols, "rest")
        .agg(F.sum("copies").alias("copies"))
    )


def _extend_itemsets(occurrences: DataFrame, output_col: str) -> DataFrame:
    """Extend the prefix with each remaining item, keeping only the items after it in ``rest``."""
    exploded = occurrences.select("*", posexplode("rest").alias("_at", output_col))
    return exploded.withColumn(
        "rest", F.slice("rest", col("_at") + 2, F.size("rest"))
    ).drop("_at")
