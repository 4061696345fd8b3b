"""Item overlap counts for baskets that are too large to enumerate their pairs.

Items that appear in exactly the same baskets are interchangeable and are deduplicated into one
*profile*. A basket containing the whole catalogue, or any number of copies of it, therefore costs
only a scan. For distinct profiles, a few likely partners set an overlap threshold, and three
lossless filters then prune nearly all other candidates before any overlap is counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
)

from playmart.functions.hashes import set_fingerprint
from playmart.operators.joins import enrich, lookup_join
from playmart.operators.numbering import with_sequential_ids
from playmart.operators.ranking import top_per_group
from playmart.runtime.scratch import materialize
from playmart.runtime.session import shuffle_partitions

PROFILE_PAIR_COLUMNS = ("profile", "partner_profile")

_SEEDS_PER_RANK = 4
_WORD_BITS = 64


class LargeBasketIndex:
    """An index of large baskets, built from distinct rows of ``item`` and ``basket_cols``.

    Attributes:
        profiles: Maps each ``item`` to its ``profile`` id. Ids are ordered by basket count.
    """

    def __init__(self, basket_items: DataFrame, basket_cols: Sequence[str]) -> None:
        basket_items = materialize(basket_items)
        baskets_by_size = (
            basket_items.groupBy(*basket_cols)
            .count()
            .orderBy("count", *basket_cols)
            .drop("count")
        )
        basket_items = lookup_join(
            basket_items,
            materialize(with_sequential_ids(baskets_by_size, "crowd")),
            basket_cols,
        )
        item_signatures = materialize(
            basket_items.groupBy("item").agg(
                count("*").alias("crowds"),
                set_fingerprint("crowd").alias("content"),
                bit_or(_basket_bitmask()).alias("sketch"),
            )
        )
        distinct_profiles = (
            item_signatures.drop("item").distinct().orderBy("crowds", "content")
        )
        distinct_profiles = materialize(
            with_sequential_ids(distinct_profiles, "profile")
        )
        item_profiles = materialize(
            lookup_join(
                item_signatures.select("item", "content"),
                distinct_profiles,
                ["content"],
            )
        )
        self.profiles = item_profiles.select("item", "profile")
        memberships = enrich(
            basket_items.select("item", "crowd"), (item_profiles, ["item"])
        )
        self._present = materialize(memberships.drop("item", "content").distinct())

    def contenders(self, k: int, min_overlap: int) -> DataFrame:
        """Return candidate pairs covering each profile's top ``k`` partners with ``min_overlap``.

        To reach a profile's threshold, a partner must have that many baskets (length filter), be in
        one of its smallest baskets (prefix filter), and miss few of its sketch bits (bitmap filter).
        """
        basket_count = col("crowds")
        threshold = col("bar")
        basket_rank = row_number().over(Window.partitionBy("profile").orderBy("crowd"))
        probes = (
            lookup_join(self._present, self._bars(k), ["profile"], "left")
            .withColumns(
                {"bar": greatest(threshold, lit(min_overlap)), "place": basket_rank}
            )
            .filter(col("place") <= basket_count - threshold + 1)
            .repartition(
                shuffle_partitions(self._present.sparkSession), "profile", "crowd"
            )
        )
        partners = self._present.select("crowd", struct("*").alias("partner"))
        missing_bit_count = bit_count(
            col("sketch").bitwiseAND(bitwise_not("partner.sketch"))
        )
        return (
            lookup_join(materialize(probes), partners, ["crowd"])
            .filter(
                (col("partner.crowds") >= threshold)
                & (basket_count - missing_bit_count >= threshold)
            )
            .select("profile", col("partner.profile").alias("partner_profile"))
        )

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Return each distinct profile pair with its number of shared baskets as ``overlap``."""
        word_index = floor(col("crowd") / _WORD_BITS).alias("word")
        bits = bit_or(_basket_bitmask()).alias("bits")
        bitmaps = materialize(self._present.groupBy("profile", word_index).agg(bits))
        ordered_pairs = pairs.distinct().withColumns(
            {
                "light": least(*PROFILE_PAIR_COLUMNS),
                "heavy": greatest(*PROFILE_PAIR_COLUMNS),
            }
        )
        with_smaller_bitmap = enrich(
            ordered_pairs, (bitmaps.toDF("light", "word", "bits"), ["light"])
        )
        with_both_bitmaps = enrich(
            with_smaller_bitmap,
            (bitmaps.toDF("heavy", "word", "more_bits"), ["heavy", "word"]),
        )
        shared_bit_count = bit_count(col("bits").bitwiseAND(col("more_bits")))
        return with_both_bitmaps.groupBy(*PROFILE_PAIR_COLUMNS).agg(
            F.sum(shared_bit_count).alias("overlap")
        )

    def _bars(self, k: int) -> DataFrame:
        """Return a lower bound on each profile's k-th best overlap, using the most frequent profiles."""
        order_by = [desc("profile")]
        seeds = top_per_group(self._present, ["crowd"], order_by, _SEEDS_PER_RANK * k)
        seeds = materialize(
            seeds.select("crowd", col("profile").alias("partner_profile"))
        )
        seed_overlaps = (
            lookup_join(self._present, seeds, ["crowd"])
            .groupBy(*PROFILE_PAIR_COLUMNS)
            .count()
        )
        top_overlaps = top_per_group(seed_overlaps, ["profile"], [desc("count")], k)
        kth_overlaps = top_overlaps.filter(col("place") == k)
        return materialize(kth_overlaps.select("profile", col("count").alias("bar")))


def _basket_bitmask() -> Column:
    return expr(f"shiftleft(1L, int(crowd % {_WORD_BITS}))")
