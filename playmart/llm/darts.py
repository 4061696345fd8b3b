"""Weighted shingle sets, weighted Jaccard similarity and DartMinHash signatures.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each shingle's hash
seeds pseudorandom points (darts) in a height-by-rank plane, averaging one per unit cell. A dart
hits a text if its height is below the shingle's weight in that text. Each dart maps to one
signature coordinate, which keeps the minimum rank among its hits. The probability that two
signatures match in a coordinate equals the weighted Jaccard similarity of their texts.

Only the lowest-rank cells of each plane need to be scanned, so a signature of k coordinates over n
shingles costs about ``n + k ln k`` steps rather than ``n k``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playmart.llm.words import (
    GOLDEN_GAMMA,
    Shingles,
    enumerate_runs,
    mix64,
    shingles,
    split_words,
)

_NO_DART = np.iinfo(np.uint64).max
# Maps 16 bits of a cell's hash to its dart count, which is Poisson-distributed with mean 1.
_DART_COUNT_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(10)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


class WeightedShingleSets(NamedTuple):
    """Shingles for a batch of texts, with their ``weights`` and the total weight per text."""

    shingles: Shingles
    weights: np.ndarray
    totals: np.ndarray


def build_weighted_shingle_sets(texts: pa.Array, width: int) -> WeightedShingleSets:
    """Build shingles of ``width`` words, weighted by ``1 + ln(count)`` within each text.

    Sublinear weighting accounts for repetition without letting one repeated line dominate a text.
    """
    words = split_words(texts)
    text_shingles = shingles(words.hashes(), words.counts, width)
    weights = 1 + np.log(text_shingles.repeats)
    return WeightedShingleSets(
        text_shingles, weights, np.bincount(text_shingles.owners, weights)
    )


def compute_weighted_jaccard(
    left: WeightedShingleSets, right: WeightedShingleSets
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of the left and right texts at each index."""
    indices = np.searchsorted(right.shingles.keys[:-1], left.shingles.keys)
    is_shared = right.shingles.keys[indices] == left.shingles.keys
    min_weights = np.minimum(left.weights, right.weights[indices]) * is_shared
    intersection = np.bincount(left.shingles.owners, min_weights)
    return intersection / (left.totals + right.totals - intersection)


def compute_signatures(sets: WeightedShingleSets, size: int) -> np.ndarray:
    """Compute DartMinHash signatures as a matrix with one row of ``size`` ranks per text."""
    min_ranks = np.full((len(sets.totals), size), _NO_DART, np.uint64)
    text_idx = sets.shingles.owners
    hashes = sets.shingles.hashes
    # This many hits fill every coordinate with probability of about 7/8.
    target_hits = size * (math.log(size) + 2)
    while (is_incomplete := (min_ranks == _NO_DART).any(axis=1)).any():
        active = np.flatnonzero(is_incomplete[text_idx])
        rank_limits = target_hits / sets.totals[text_idx[active]]
        hit_idx, darts, ranks = _generate_darts(
            hashes[active], sets.weights[active], rank_limits
        )
        coordinates = (mix64(darts) % np.uint64(size)).astype(np.int64)
        np.minimum.at(
            min_ranks.reshape(-1), text_idx[active][hit_idx] * size + coordinates, ranks
        )
        target_hits *= 2
    return min_ranks


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each to an int64 key."""
    hashed = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return hashed.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def _generate_darts(
    hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle index, hash and rank of every dart below its shingle's weight.

    Only the cells up to each shingle's rank limit are scanned.
    """
    level_counts = np.ceil(weights).astype(np.int64)
    strip_to_shingle, level = enumerate_runs(level_counts)
    strip_hashes = mix64(
        hashes[strip_to_shingle] + level.astype(np.uint64) * GOLDEN_GAMMA
    )
    cell_to_strip, cell_rank = enumerate_runs(
        np.ceil(rank_limits).astype(np.int64)[strip_to_shingle]
    )
    cell_rank = cell_rank.astype(np.uint64)
    cell_hashes = mix64(strip_hashes[cell_to_strip] + cell_rank * GOLDEN_GAMMA)

    dart_to_cell, dart_idx = enumerate_runs(
        _DART_COUNT_LOOKUP[(cell_hashes >> 48).astype(np.intp)]
    )
    darts = mix64(
        cell_hashes[dart_to_cell] + (dart_idx + 1).astype(np.uint64) * GOLDEN_GAMMA
    )
    dart_to_strip = cell_to_strip[dart_to_cell]
    # Within a cell, the low 32 bits of a dart's hash give its height and the high 32 bits its rank.
    height_limits = (weights[strip_to_shingle] - level) * (1 << 32)
    hit_idx = np.flatnonzero(darts.astype(np.uint32) < height_limits[dart_to_strip])
    ranks = (cell_rank[dart_to_cell[hit_idx]] << 32) | (darts[hit_idx] >> 32)
    return strip_to_shingle[dart_to_strip[hit_idx]], darts[hit_idx], ranks
