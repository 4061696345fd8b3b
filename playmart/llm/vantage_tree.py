"""A vantage-point tree for maximum inner product search over one shard of vectors.

Inner products do not satisfy the triangle inequality, so each vector is augmented with a
coordinate that places it on a common sphere, and each query is scaled onto that sphere with a 0 in
that coordinate. The nearest neighbours then have the largest inner products (Bachrach et al.,
2014). Each node splits its points at their median distance from a vantage point (Yianilos, 1993).
Queries traverse the tree as a batch, so each node costs one matrix product. Duplicate vectors
cannot be separated by distance, so they share one point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playmart.llm.words import enumerate_runs

LEAF_SIZE = 256

# Rounding tolerances on the unit sphere, for a matrix product and for a distance derived from it.
_PRODUCT_ERROR = 1e-12
_DISTANCE_ERROR = 1e-5


class Matches(NamedTuple):
    """The current top ``ids`` and ``scores`` for each query; unfilled slots score ``-inf``."""

    ids: np.ndarray
    scores: np.ndarray


class _Branch(NamedTuple):
    """An internal node: a vantage point, its distance range to each subtree, and both subtrees."""

    vantage: np.ndarray
    shells: np.ndarray
    halves: tuple[_Node, ...]


# A leaf is an array holding the index of the first occurrence of each of its distinct vectors.
_Node = _Branch | np.ndarray


class VantageTree:
    """An index of non-zero, finite ``vectors`` with distinct ``ids``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        order, self._copies = _group_equal_vectors(ids, vectors)
        self._ids = ids[order]
        self._vectors = vectors[order]
        norms = np.linalg.norm(self._vectors, axis=1)
        self._radius = norms.max()
        extra_coordinate = np.sqrt(1 - (norms / self._radius) ** 2)
        points = np.column_stack([self._vectors / self._radius, extra_coordinate])
        self._root = _build_tree(points, np.flatnonzero(self._copies), leaf_size)
        self._leaf_size = leaf_size
        self.comparisons = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float = 1.0,
    ) -> Matches:
        """Return the top ``k`` vectors by inner product for each query, excluding its own id.

        A subtree is pruned if the triangle inequality puts it beyond the k-th match's distance.
        ``relaxation`` divides only the variable part of that distance: its excess over the best
        match's distance, capped at the width of the subtree's distance range. The remainder is
        common to points clustered far from a query (such as short vectors indexed with a long one),
        and dividing it would prune them all. A value of 1 gives an exact search; otherwise each
        match is at most that factor further away than the true match of the same rank.
        """
        top_k = Matches(
            np.zeros((len(queries), k), np.int64), np.full((len(queries), k), -np.inf)
        )
        norms = np.linalg.norm(queries, axis=1)
        scales = norms * self._radius

        def visit(node: _Node, active: np.ndarray, visited: np.ndarray | None) -> None:
            """Search each query's nearest leaf if ``visited`` is None, else its other leaves."""
            if not isinstance(node, _Branch):
                active = active if visited is None else active[~visited]
                for candidates in self._contenders(node, k):
                    self._compare(candidates, active, query_ids, queries, scales, top_k)
                return
            dist = _cosine_to_distance(
                queries[active] @ node.vantage[:-1] / norms[active]
            )
            is_outer = dist > node.shells[0, 1]
            for side, (child, (min_dist, max_dist)) in enumerate(
                zip(node.halves, node.shells)
            ):
                mask = is_outer == side
                if visited is not None:
                    cosines = top_k.scores[active] / scales[active, None]
                    radius = _search_radius(cosines, max_dist - min_dist, relaxation)
                    mask = (
                        np.maximum(min_dist - dist, dist - max_dist)
                        <= radius + _DISTANCE_ERROR
                    )
                if mask.any():
                    child_visited = (
                        None
                        if visited is None
                        else (visited & (is_outer == side))[mask]
                    )
                    visit(child, active[mask], child_visited)

        query_indices = np.arange(len(queries))
        visit(self._root, query_indices, None)
        visit(self._root, query_indices, np.ones(len(queries), bool))
        return top_k

    def _contenders(self, leaf: np.ndarray, k: int) -> list[np.ndarray]:
        """Return the indices of a leaf's top-``k`` candidates, in batches of bounded size.

        Ties are broken by smallest id and a query excludes only its own id, so at most ``k + 1``
        copies of each vector are needed.
        """
        groups, offsets = enumerate_runs(np.minimum(self._copies[leaf], k + 1))
        indices = leaf[groups] + offsets
        return np.split(indices, range(self._leaf_size, len(indices), self._leaf_size))

    def _compare(
        self,
        leaf: np.ndarray,
        active: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scales: np.ndarray,
        top_k: Matches,
    ) -> None:
        """Score a leaf's vectors against the ``active`` queries and update ``top_k`` in place."""
        self.comparisons += len(leaf) * len(active)
        k = top_k.ids.shape[1]
        approx_scores = queries[active] @ self._vectors[leaf].T
        not_self = query_ids[active, None] != self._ids[leaf]
        cutoff = top_k.scores[active, -1]
        if len(leaf) > k and np.isinf(cutoff).any():
            cutoff = np.maximum(
                cutoff, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            )
        cutoff -= _PRODUCT_ERROR * scales[active]
        rows, columns = np.nonzero(not_self & (approx_scores >= cutoff[:, None]))
        query_indices = active[rows]
        vector_indices = leaf[columns]

        # Recompute scores: a matrix product may round equal vectors differently and break ties.
        scores = np.zeros(len(rows))
        for query_values, values in zip(queries.T, self._vectors.T):
            scores += query_values[query_indices] * values[vector_indices]

        updated = np.unique(query_indices)
        group_keys = np.concatenate([np.repeat(updated, k), query_indices])
        ids = np.concatenate([top_k.ids[updated].ravel(), self._ids[vector_indices]])
        scores = np.concatenate([top_k.scores[updated].ravel(), scores])
        order = np.lexsort((ids, -scores, group_keys))
        selected = order[
            np.searchsorted(group_keys[order], updated)[:, None] + np.arange(k)
        ]
        top_k.ids[updated], top_k.scores[updated] = ids[selected], scores[selected]


def _group_equal_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by vector and id, and each group's size stored at its first index."""
    byte_keys = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids, counts = np.unique(byte_keys, return_inverse=True, return_counts=True)
    run_lengths = np.zeros(len(ids), np.int64)
    run_lengths[np.cumsum(counts) - counts] = counts
    return np.lexsort((ids, group_ids)), run_lengths


def _build_tree(points: np.ndarray, indices: np.ndarray, leaf_size: int) -> _Node:
    if len(indices) <= leaf_size:
        return indices
    # Indices are sorted by distance from the parent's vantage point, and distant points split best.
    vantage = points[indices[-1]]
    distances = _cosine_to_distance(points[indices] @ vantage)
    halves = np.array_split(np.argsort(distances, kind="stable"), 2)
    bounds = np.array([distances[half[[0, -1]]] for half in halves])
    subtrees = tuple(_build_tree(points, indices[half], leaf_size) for half in halves)
    return _Branch(vantage, bounds, subtrees)


def _search_radius(
    cosines: np.ndarray, shell_width: float, relaxation: float
) -> np.ndarray:
    """Return each query's search radius from its match ``cosines``; infinite if a slot is empty."""
    best_dist = _cosine_to_distance(np.maximum(cosines[:, 0], -1))
    kth_dist = _cosine_to_distance(cosines[:, -1])
    return kth_dist - np.minimum(kth_dist - best_dist, shell_width) * (
        1 - 1 / relaxation
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
