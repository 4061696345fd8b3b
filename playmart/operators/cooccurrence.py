"""Exact top-k item co-occurrence counts for baskets of any size.

Items that appear in only one basket are dropped, as they cannot co-occur twice. Pairs in small
baskets are counted directly. In large baskets, only the pairs that can still reach the top k are
counted (see :mod:`playmart.operators.crowds`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stack,
)

from playmart.operators.crowds import PROFILE_PAIR_COLUMNS, LargeBasketIndex
from playmart.operators.joins import enrich, lookup_join
from playmart.operators.ranking import top_per_group
from playmart.runtime.scratch import materialize
from playmart.runtime.session import shuffle_partitions

MIN_COOCCURRENCES = 2
LARGE_BASKET_THRESHOLD = 256


def top_cooccurring_items(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    k: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the ``k`` items that co-occur most often with each item, in at least two baskets.

    The columns are ``item``, ``place``, ``partner``, ``shared`` and ``cosine``; ties go to the
    smallest partner. ``large_basket_threshold`` affects only the counting strategy, not the result.
    """
    basket_items = materialize(
        df.select(*basket_cols, col(item_col).alias("item")).distinct()
    )
    item_counts = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= MIN_COOCCURRENCES)
    )
    basket_items = materialize(
        lookup_join(basket_items, item_counts.select("item"), ["item"], "left_semi")
    )
    basket_sizes = basket_items.groupBy(*basket_cols).count()
    large_baskets = materialize(
        basket_sizes.filter(col("count") > large_basket_threshold).select(*basket_cols)
    )
    if large_baskets.isEmpty():
        pair_counts = _count_small_basket_pairs(basket_items, basket_cols)
    else:
        pair_counts = _count_small_basket_pairs(
            lookup_join(basket_items, large_baskets, basket_cols, "left_anti"),
            basket_cols,
        )
        pair_counts = _add_large_basket_counts(
            pair_counts,
            lookup_join(basket_items, large_baskets, basket_cols),
            basket_cols,
            k,
        )

    frequent_pairs = pair_counts.filter(col("shared") >= MIN_COOCCURRENCES)
    top_pairs = top_per_group(frequent_pairs, ["item"], [desc("shared"), "partner"], k)
    top_pairs = top_pairs.join(item_counts.toDF("item", "own"), "item")
    top_pairs = enrich(top_pairs, (item_counts.toDF("partner", "theirs"), ["partner"]))
    cosine = col("shared") / sqrt(col("own").cast("double") * col("theirs"))
    return top_pairs.select(
        "item", "place", "partner", "shared", cosine.alias("cosine")
    )


def _count_small_basket_pairs(
    basket_items: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Count item pairs in baskets of bounded size. Only the partial counts are shuffled."""
    partitioned = basket_items.repartition(
        shuffle_partitions(basket_items.sparkSession), *basket_cols
    )
    baskets = partitioned.groupBy(*basket_cols).agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("before", "item"))
    pairs = exploded.select(
        "item", explode(F.slice("items", 1, "before")).alias("partner")
    )
    return _symmetrize_pairs(
        pairs.groupBy("item", "partner").agg(count("*").alias("shared"))
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, basket_items: DataFrame, basket_cols: Sequence[str], k: int
) -> DataFrame:
    """Add co-occurrences from large baskets for every pair that can still reach the top ``k``."""
    index = LargeBasketIndex(basket_items, basket_cols)
    profiles = index.profiles
    partner_profiles = profiles.toDF("partner", "partner_profile")

    # Pairs that also co-occur in a small basket are known, so look up their profiles' overlap.
    pair_counts = materialize(pair_counts)
    known_pairs = materialize(
        enrich(pair_counts, (profiles, ["item"]), (partner_profiles, ["partner"]))
    )
    # Any other partner must rank in the top k + 1 by overlap alone (+ 1 for the item itself).
    candidate_profile_pairs = index.contenders(k + 1, MIN_COOCCURRENCES)
    overlaps = materialize(
        index.overlaps(
            candidate_profile_pairs.union(known_pairs.select(*PROFILE_PAIR_COLUMNS))
        )
    )
    known_pairs = lookup_join(known_pairs, overlaps, PROFILE_PAIR_COLUMNS)
    known_pairs = known_pairs.select("item", "partner", col("shared") + col("overlap"))

    representative_items = top_per_group(
        partner_profiles, ["partner_profile"], ["partner"], k + 1
    ).drop("place")
    frequent_profile_pairs = overlaps.filter(col("overlap") >= MIN_COOCCURRENCES)
    candidate_partners = lookup_join(
        frequent_profile_pairs, representative_items, ["partner_profile"]
    )
    top_partners = top_per_group(
        candidate_partners, ["profile"], [desc("overlap"), "partner"], k + 1
    )
    large_basket_pairs = lookup_join(
        profiles, materialize(top_partners), ["profile"]
    ).filter("item != partner")

    candidates = pair_counts.union(known_pairs).union(
        large_basket_pairs.select("item", "partner", "overlap")
    )
    return candidates.groupBy("item", "partner").agg(F.max("shared").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    left_col, right_col, count_col = pairs.columns
    return pairs.select(
        stack(lit(2), left_col, right_col, right_col, left_col).alias(
            left_col, right_col
        ),
        count_col,
    )
