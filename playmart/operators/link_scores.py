"""Exact top-k items per user, scored by weighted links from the user's own items.

Each user block is paired with a block holding all links into a subset of the items, so a task
computes complete scores and emits only the best. Links whose weights are too low to reach a user's
minimum score on their own are deferred, and looked up only for items that can still reach it. The
functions that run on executors are nested so that they are serialized by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, size, sort_array, xxhash64

from playmart.functions.nulls import sum_or_zero
from playmart.operators.block_pairs import block_count, map_block_pairs, stored_blocks

ROWS_PER_BLOCK = 1_000_000

_LINKS_PER_STEP = 1 << 17
# Aggregate in a dense array if it has at most this many slots per link.
_DENSE_SLOTS = 8
# Upper bound on the relative rounding error of a sum of weights.
_SUM_ERROR = 1e-9


def top_linked_items(
    users: DataFrame,
    links: DataFrame,
    k: int,
    bonus: float,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return ``user_id``, ``item`` and ``score`` rows that include each user's top ``k`` new items.

    Item ids start at 1. ``users`` has ``user_id``, the user's ``items`` and ``floor``, the minimum
    score to return. ``links`` has ``source``, ``target`` and a positive ``weight``. A linked item's
    score is the total weight of its links from the user's items, plus ``bonus / item``.
    """

    def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(
            sizes.sum()
        )

    def iter_batch_bounds(costs: np.ndarray) -> Iterator[tuple[int, int]]:
        starts = np.flatnonzero(np.diff(costs.cumsum() // _LINKS_PER_STEP, prepend=-1))
        return zip(starts, [*starts[1:], len(costs)])

    def sum_by_key(
        keys: np.ndarray, weights: np.ndarray, num_slots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if num_slots > _DENSE_SLOTS * len(keys):
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            return unique_keys, np.bincount(inverse, weights)
        sums = np.bincount(keys, weights)
        unique_keys = np.flatnonzero(sums > 0)
        return unique_keys, sums[unique_keys]

    def get_kth_scores(user_idx: np.ndarray, score: np.ndarray) -> np.ndarray:
        """For rows sorted by ``user_idx``, return the user's k-th best score, or 0 if there is none."""
        sizes = np.bincount(user_idx)
        sorted_scores = score[np.lexsort((-score, user_idx))]
        kth_score = sorted_scores.take(
            (sizes.cumsum() - sizes)[user_idx] + k - 1, mode="clip"
        )
        return np.where(sizes[user_idx] >= k, kth_score, 0)

    def score_block(user_block: pa.Table, link_block: pa.Table) -> Iterator[pa.Table]:
        source, target, weight = (column.to_numpy() for column in link_block.columns)
        target_ids, target = np.unique(target, return_inverse=True)
        item_lists = user_block["items"].combine_chunks()
        min_score = user_block["floor"].to_numpy()
        owner_idx, item = (
            item_lists.value_parent_indices().to_numpy(),
            item_lists.flatten().to_numpy(),
        )
        num_targets = len(target_ids)
        key_stride = int(max(source[-1], target_ids[-1], item.max())) + 1
        owned_keys = owner_idx * key_stride + item
        link_keys = target * key_stride + source
        key_order = np.argsort(link_keys)
        link_keys, key_weight = link_keys[key_order], weight[key_order]

        out_degrees = np.bincount(source, minlength=key_stride)
        owner_idx, item = owner_idx[has_links := out_degrees[item] > 0], item[has_links]
        link_start = (out_degrees.cumsum() - out_degrees)[item]
        item_counts = np.bincount(owner_idx, None, len(min_score))
        offsets = np.concatenate([[0], item_counts.cumsum()])
        # One deferred link per item adds up to at most half of the minimum score less the bonus.
        weight_cutoff = ((min_score - bonus) / (2 * item_counts.clip(1)))[owner_idx]
        # Each item's links are sorted by weight, so binary search for the first above the cutoff.
        split_idx = link_start.copy()
        link_end = link_start + out_degrees[item]
        high = link_end.copy()
        active = np.flatnonzero(weight[link_start] <= weight_cutoff)
        while len(active):
            mid = (split_idx[active] + high[active]) // 2
            is_deferred = weight[mid] <= weight_cutoff[active]
            split_idx[active[is_deferred]], high[active[~is_deferred]] = (
                mid[is_deferred] + 1,
                mid[~is_deferred],
            )
            active = active[split_idx[active] < high[active]]
        max_deferred_score = np.bincount(
            owner_idx,
            np.where(split_idx > link_start, weight[split_idx - 1], 0),
            len(min_score),
        )
        eager_link_counts = link_end - split_idx

        def compute_exact_scores(
            user_idx: np.ndarray, target_idx: np.ndarray
        ) -> np.ndarray:
            pair_idx = np.repeat(np.arange(len(user_idx)), item_counts[user_idx])
            keys = (
                target_idx[pair_idx] * key_stride
                + item[concat_ranges(offsets[user_idx], item_counts[user_idx])]
            )
            link_idx = link_keys.searchsorted(keys).clip(max=len(link_keys) - 1)
            weights = np.where(link_keys[link_idx] == keys, key_weight[link_idx], 0)
            return np.bincount(pair_idx, weights) + bonus / target_ids[target_idx]

        for start, stop in iter_batch_bounds(
            np.bincount(owner_idx, eager_link_counts, len(min_score))
        ):
            item_slice = slice(offsets[start], offsets[stop])
            link_idx = concat_ranges(
                split_idx[item_slice], eager_link_counts[item_slice]
            )
            keys = (
                np.repeat(
                    (owner_idx[item_slice] - start) * num_targets,
                    eager_link_counts[item_slice],
                )
                + target[link_idx]
            )
            keys, lower_bound = sum_by_key(
                keys, weight[link_idx], (stop - start) * num_targets
            )
            user_idx, target_idx = keys // num_targets + start, keys % num_targets
            lower_bound = lower_bound + bonus / target_ids[target_idx]
            upper_bound = (lower_bound + max_deferred_score[user_idx]) * (
                1 + _SUM_ERROR
            )
            selected = np.flatnonzero(upper_bound >= min_score[user_idx])
            keys = user_idx[selected] * key_stride + target_ids[target_idx[selected]]
            selected = selected[
                owned_keys.take(owned_keys.searchsorted(keys), mode="clip") != keys
            ]
            if not len(selected):
                continue
            selected = selected[
                upper_bound[selected]
                >= get_kth_scores(user_idx[selected] - start, lower_bound[selected])
            ]
            user_idx, target_idx = user_idx[selected], target_idx[selected]
            score_batches = [
                compute_exact_scores(user_idx[lo:hi], target_idx[lo:hi])
                for lo, hi in iter_batch_bounds(item_counts[user_idx])
            ]
            score = np.concatenate(score_batches)
            selected = score >= np.maximum(
                min_score[user_idx], get_kth_scores(user_idx - start, score)
            )
            columns = (
                user_block["user_id"].take(user_idx[selected]),
                target_ids[target_idx[selected]],
                score[selected],
            )
            yield pa.table(list(columns), ["user_id", "item", "score"])

    spark = users.sparkSession
    num_user_blocks, num_link_blocks = (
        block_count(spark, row_count, rows_per_block)
        for row_count in (
            users.agg(sum_or_zero(size("items"))).first()[0],
            links.count(),
        )
    )
    users = users.select("user_id", sort_array("items").alias("items"), "floor")
    links = links.selectExpr("int(source) AS source", "int(target) AS target", "weight")
    return map_block_pairs(
        stored_blocks(links, col("target") % num_link_blocks, "source", "weight"),
        stored_blocks(
            users, pmod(xxhash64("user_id"), lit(num_user_blocks)), "user_id"
        ),
        lambda link_block, user_block: score_block(user_block, link_block),
        f"user_id {dict(users.dtypes)['user_id']}, item int, score double",
    )
